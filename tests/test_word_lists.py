"""Snapshot tests for the word lists and signal descriptions that saved models and their consumers depend on."""

from lureline.functions.lexicon import FREE_MAIL_HOSTS, PHRASES
from lureline.operators.verdicts import SIGNAL_DESCRIPTIONS


def test_phrases():
    assert {category: ", ".join(phrases) for category, phrases in PHRASES.items()} == {
        "urgency": "urgent, immediately, asap, hurry, expires, deadline, limited time, act now, last chance, "
        "today only, expiring, respond now",
        "financial": "bank, account, credit, debit, paypal, wire transfer, payment, invoice, billing, refund, "
        "transaction, social security, routing number",
        "action": "click here, click the link, verify, confirm, login, log in, sign in, update your, validate, "
        "submit, download, install",
        "threat": "suspended, locked, unauthorized, security alert, hacked, compromised, breach, violation, "
        "illegal, lawsuit",
        "prize": "winner, you have won, prize, lottery, congratulations, you have been selected, free gift, "
        "reward, million dollars",
    }


def test_free_mail_hosts():
    assert ", ".join(FREE_MAIL_HOSTS) == (
        "gmail.com, yahoo.com, hotmail.com, outlook.com, aol.com, mail.com, protonmail.com, icloud.com, "
        "live.com, msn.com, ymail.com, inbox.com"
    )


def test_signal_descriptions():
    assert SIGNAL_DESCRIPTIONS == {
        "text_urgency_kw": "high urgency keyword count",
        "text_financial_kw": "financial-account language",
        "text_action_kw": "strong call-to-action language",
        "text_threat_kw": "threat or account-lock wording",
        "text_prize_kw": "prize/winner language",
        "subject_urgency_kw": "urgent subject wording",
        "subject_action_kw": "action-oriented subject wording",
        "subject_all_caps": "all-caps subject style",
        "subject_exclamation": "excessive subject punctuation",
        "sender_free_provider": "free email provider sender",
        "sender_domain_has_digits": "sender domain with numeric pattern",
        "url_count": "multiple URLs",
        "url_density": "elevated URL density",
        "text_has_html": "HTML-heavy message body",
        "text_caps_ratio": "unusually high all-caps ratio",
    }
