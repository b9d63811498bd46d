"""Word lists used by the hand-crafted signals. Saved model weights are only valid for these exact lists."""

# Phrases typical of phishing, by theme. They are matched as substrings of lower-cased text.
PHRASES = {
    "urgency": (
        "urgent",
        "immediately",
        "asap",
        "hurry",
        "expires",
        "deadline",
        "limited time",
        "act now",
        "last chance",
        "today only",
        "expiring",
        "respond now",
    ),
    "financial": (
        "bank",
        "account",
        "credit",
        "debit",
        "paypal",
        "wire transfer",
        "payment",
        "invoice",
        "billing",
        "refund",
        "transaction",
        "social security",
        "routing number",
    ),
    "action": (
        "click here",
        "click the link",
        "verify",
        "confirm",
        "login",
        "log in",
        "sign in",
        "update your",
        "validate",
        "submit",
        "download",
        "install",
    ),
    "threat": (
        "suspended",
        "locked",
        "unauthorized",
        "security alert",
        "hacked",
        "compromised",
        "breach",
        "violation",
        "illegal",
        "lawsuit",
    ),
    "prize": (
        "winner",
        "you have won",
        "prize",
        "lottery",
        "congratulations",
        "you have been selected",
        "free gift",
        "reward",
        "million dollars",
    ),
}

# Free e-mail provider domains. Deployments can add more in the free_providers table.
FREE_MAIL_HOSTS = (
    "gmail.com",
    "yahoo.com",
    "hotmail.com",
    "outlook.com",
    "aol.com",
    "mail.com",
    "protonmail.com",
    "icloud.com",
    "live.com",
    "msn.com",
    "ymail.com",
    "inbox.com",
)
