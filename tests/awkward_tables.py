"""Generators for small input tables that cover edge cases.

All email data is synthetic, including the phishing content, addresses and corrupted text.
"""

import base64
import random
from datetime import datetime, timedelta

from lureline.operators.signals import SIGNALS
from tests.support import write_table

NEUTRAL_WORDS = "the and for you with this that from a I of to café café ﬁle ＦＵＬＬ 한국어 Σοφός x_y 42 ß™".split()
PHISHING_TERMS = [
    "URGENT",
    "act now",
    "click here",
    "verify",
    "bank",
    "prize!",
    "locked?",
    "WWW.lure.test/a",
    "<b>win</b>",
]
LEGITIMATE_TERMS = [
    "meeting",
    "agenda",
    "lunch",
    "report",
    "thanks",
    "draft",
    "https://wiki.example/x",
    "riverbank",
    "AB-CD",
]
PADDING = ["", "", "", " ", "\r\n", "　", "\x1c", " \t", "\u0085"]
SENDERS = [
    *["Notices <no-reply@notify.example>"] * 8,
    None,
    "",
    "NULL",
    "<>",
    "nobody:;",
    "word",
    "ops@localhost",
    "Promo  Desk <PROMO@GMAIL.com>",
    '"Doe, Sam" <sam@post7.test>',
    '"" <x@sub.post7.test>',
    "kim@corp.example (Kim Q)",
    "Doe, Sam <sam@corp.example>",
    "a@b.example, c@d.example",
    "Ann <ann@corp.example> via relay",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "  ",
    " NaN\n",
    "Empty",
    "null.",
    "​",
    "x",
    "!?",
    'quotes "" \\" \\\\ \x00 , \r\n \r \n end\\',
    "<a " * 2000,
    "word " * 20_000,
    "🎁AB 𝐀BC ÉAB AB́ banK",
]
# Daylight saving time starts in New York on this date.
BASE_TIMESTAMP = datetime(2024, 3, 10)


def write_edge_case_tables(folder):
    """Write all input tables, splitting each large table into three part files."""
    rng = random.Random(7)
    emails = _generate_emails(rng)
    tables = {
        "raw_emails": emails,
        "inbox_messages": _generate_inbox_messages(rng),
        "message_files": _generate_message_files(rng),
        "detector_scores": _generate_scores(rng, emails),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_table(folder, table, rows[part::3], part)
    for table, rows in _model(rng).items():
        write_table(folder, table, rows)
    write_table(folder, "free_providers", [{"provider_domain": "post7.test"}])


def _words(rng, label, min_terms, max_terms):
    pool = NEUTRAL_WORDS + (
        PHISHING_TERMS * 2 + LEGITIMATE_TERMS[:4]
        if label
        else LEGITIMATE_TERMS * 2 + PHISHING_TERMS[:4]
    )
    return " ".join(rng.choices(pool, k=rng.randint(min_terms, max_terms)))


def _add_random_padding(rng, value):
    return None if value is None else rng.choice(PADDING) + value + rng.choice(PADDING)


def _content(rng, label):
    subject = rng.choice(
        [None, "", "#123!", "ACT NOW", "ﬁﬁﬁﬁ", *[_words(rng, label, 1, 4)] * 8]
    )
    return _words(rng, label, 1, 70), subject, rng.choice(SENDERS)


def _generate_emails(rng):
    contents = [(label, *_content(rng, label)) for label in rng.choices([0, 1], k=200)]
    contents += [(rng.choice([0, 1]), *rng.choice(contents)[1:]) for _ in range(30)]
    contents += [(n % 2, body, None, None) for n, body in enumerate(EDGE_CASE_BODIES)]
    contents += [
        (0, "same", "", None),
        (0, "same", None, ""),
        (0, "Same", None, None),
        (0, "same", None, None),
    ]
    contents += [(0, "c", "a:b", None), (0, "b:c", "a", None), (0, "c", "a", "b")]
    # Simulate skew: duplicates of one bulk email make up a third of the rows.
    contents += [(1, "You have won a free gift", "Winner", SENDERS[0])] * (
        len(contents) // 2
    )
    row_ids = [
        -(2**63),
        2**63 - 1,
        *rng.sample(range(-50, 900), 200),
        *range(2**60, 2**60 + 500),
    ]
    return [
        {
            "row_id": row_id,
            "text": _add_random_padding(rng, text),
            "subject": _add_random_padding(rng, subject),
            "label": rng.choices([label, 1 - label, None], [85, 10, 5])[0],
            "sender": _add_random_padding(rng, sender),
            "receiver": _add_random_padding(rng, rng.choice(SENDERS)),
            "date": rng.choice(
                [
                    None,
                    datetime(1970, 1, 1),
                    datetime(2021, 3, 14, 2, 30, 0, 7),
                    datetime(2022, 1, 1),
                ]
            ),
            "urls": rng.choice([None, 0, 0, 1, 2, 9]),
            "dataset_name": _add_random_padding(
                rng, rng.choice([*["north", "south", "o'west"] * 4, "NORTH", "", None])
            ),
            "split": rng.choice(["train", "train", "train", "test"]),
        }
        for row_id, (label, text, subject, sender) in zip(
            row_ids, rng.sample(contents, len(contents))
        )
    ]


def _generate_inbox_messages(rng):
    contents = [_content(rng, n % 2) for n in range(50)] + [
        (body, None, None) for body in EDGE_CASE_BODIES
    ]
    messages = [
        {
            "message_id": 2**40 * (n - 5),
            "received_at": BASE_TIMESTAMP + timedelta(minutes=47 * n),
            "sent_at": rng.choice(
                [
                    None,
                    BASE_TIMESTAMP + timedelta(minutes=30 * (n % 9)),
                    BASE_TIMESTAMP - timedelta(days=400),
                ]
            ),
            "body": _add_random_padding(rng, body),
            "subject": _add_random_padding(rng, subject),
            "sender": _add_random_padding(rng, sender),
        }
        for n, (body, subject, sender) in enumerate(contents + contents[:3])
    ]
    return messages + messages[:5] + [messages[7]] * 35


def _generate_message_files(rng):
    contents = {
        "empty.eml": b"",
        "empty": b"",
        "noise.EML": bytes(range(128, 256)),
        "noise.txt": bytes(range(256)),
    }
    for n in range(12):
        body = _words(rng, n % 2, 5, 80).encode()
        subject = _words(rng, n % 2, 1, 3).encode()
        charset = [b"utf-8", b"latin-1", b"x-unknown"][n % 3]
        headers = (
            b"From: Kim <kim@post7.test>\r\nSubject: =?utf-8?B?%s?=\r\n"
            % base64.b64encode(subject)
        )
        headers += b"Content-Type: text/plain; charset=%s\r\n\r\n" % charset
        contents[f"desk/day {n}/mail.eml"] = headers + body
        contents[f"desk/_{n}/[a]%20#.eml.txt"] = (
            b"subject: %s\nFROM: kim@gmail.com (Kim)\n\n%s\n" % (subject, body)
        )
    return [
        {
            "path": path,
            "modified_at": BASE_TIMESTAMP + timedelta(hours=n),
            "size_bytes": len(content),
            "content": content,
        }
        for n, (path, content) in enumerate(contents.items())
    ]


def _generate_scores(rng, emails):
    invalid_scores = [None, float("nan"), float("inf"), float("-inf")]
    detectors = {
        ("smooth", "probability"): lambda label: min(
            max(rng.gauss(0.3 + 0.4 * label, 0.3), 0.0), 1.0
        ),
        ("steps", "probability"): lambda label: rng.choice(
            [0.0, -0.0, 0.3, 0.5, 0.7, 1.0, *invalid_scores]
        ),
        ("wide", "margin"): lambda label: rng.gauss(1e6 * (label - 0.5), 1e6),
        ("zeros", "margin"): lambda label: rng.choice(
            [0.0, -0.0, -1.0, 1.0 + label, *invalid_scores]
        ),
        ("perfect", "margin"): lambda label: 1000 + label + rng.random() / 2,
        ("stuck", "margin"): lambda label: 0.1,
        ("one class", "margin"): lambda label: rng.random() if label else None,
        ("broken", "probability"): lambda label: None,
    }
    labeled_ids = [
        (email["row_id"], email["label"])
        for email in emails
        if email["split"] == "test"
    ] + [(-999, 0), (-998, 1)]
    rows = [
        {
            "row_id": row_id,
            "detector": name,
            "kind": kind,
            "score": score_fn(label or 0),
            "label": label,
        }
        for (name, kind), score_fn in detectors.items()
        for row_id, label in labeled_ids
    ]
    return rows + rng.sample(rows, 40) + [rows[0]] * 300


def _model(rng):
    """Generate stored model tables with non-contiguous feature indices and missing weights for some terms."""
    terms = [
        "the",
        "and",
        "cafe",
        "file",
        "full",
        "urgent",
        "act now",
        "click here",
        "bank",
        "meeting",
        "ßTM",
        "gone",
    ]
    field_terms = [("body", term) for term in terms] + [
        ("subject", term) for term in terms[2:9]
    ]
    feature_indices = [
        2**33 + n for n in rng.sample(range(1000), len(field_terms) + len(SIGNALS))
    ]
    folds = [("logistic", 0), ("svm", 0), ("svm", 1), ("svm", 2)]
    return {
        "model_vocabulary": [
            {"idx": idx, "field": field, "term": term, "idf": 1 + rng.random()}
            for idx, (field, term) in zip(feature_indices, field_terms)
        ],
        "model_scales": [
            {
                "idx": idx,
                "feature": name,
                "maxabs": 200.0 if name.endswith(("char_count", "len")) else 8.0,
            }
            for idx, name in zip(feature_indices[len(field_terms) :], SIGNALS)
        ],
        "model_weights": [
            {"idx": idx, "model": model, "fold": fold, "coef": rng.randint(-8, 8) / 8}
            for model, fold in folds
            for idx in feature_indices[2:]
        ],
        "model_folds": [
            {
                "model": model,
                "fold": fold,
                "intercept": -0.1 * fold,
                "calib_a": 1.0 + fold,
                "calib_b": 0.1,
            }
            for model, fold in folds
        ],
    }
