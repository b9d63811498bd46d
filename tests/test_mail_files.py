"""Tests for reading MIME messages, text files and mail folders. All emails are synthetic, some deliberately malformed."""

import hashlib
import random
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lureline.functions.mime import read_body, read_headers
from lureline.operators.cleaning import with_sender_parts
from lureline.operators.messages import describe_files, parse_files
from lureline.sources.mail_folder import read_mail_folder
from tests import brute_force
from tests.support import assert_same_rows, create_df


def build_multipart_message(*parts, boundary=b"edge", closed=True):
    header = b'Content-Type: multipart/mixed; boundary="%s"\n\n' % boundary
    return (
        header
        + b"".join(b"--%s\n%s\n" % (boundary, part) for part in parts)
        + (b"--%s--" % boundary) * closed
    )


PLAIN = b"Content-Type: text/plain\n\n"
HTML = b"Content-Type: text/html\n\n"
UNKNOWN_CHARSET_HEADER = b"Content-Type: text/plain; charset=x-unknown\n"


@pytest.mark.parametrize(
    ("content", "body"),
    [
        (b"", ""),
        (b"Subject: x\r\n\r\none\r\ntwo\rthree \xe9", "one\ntwo\nthree �"),
        (HTML + b"<p>raw</p>", "<p>raw</p>"),
        (b"Content-Type: application/pdf\n\n%PDF", ""),
        (b"Content-Transfer-Encoding: BASE64 \n\nYQ0KYg==", "a\r\nb"),
        (
            b"Content-Type: text/plain; charset=latin-1\nContent-Transfer-Encoding: quoted-printable\n\n=E9=\nt",
            "ét",
        ),
        (b"Content-Type: text/plain; charset=utf-7\n\n+2AA-", "�"),
        (UNKNOWN_CHARSET_HEADER + b"\ntext", None),
        (UNKNOWN_CHARSET_HEADER + b"\n", None),
        (
            build_multipart_message(PLAIN + b"one", HTML + b"<p>", PLAIN, b"\ntwo"),
            "one\ntwo",
        ),
        (build_multipart_message(HTML + b"<p>"), ""),
        (
            build_multipart_message(PLAIN + b"one", PLAIN + b"two", closed=False),
            "one\ntwo",
        ),
        (
            build_multipart_message(
                PLAIN + b"one",
                UNKNOWN_CHARSET_HEADER
                + b"Content-Disposition: inline; filename=ATTACHMENT\n\nx",
            ),
            "one",
        ),
        (
            build_multipart_message(PLAIN + b"one", UNKNOWN_CHARSET_HEADER + b"\nx"),
            None,
        ),
        (
            build_multipart_message(
                b"Content-Type: message/rfc822\n\n"
                + build_multipart_message(PLAIN + b"deep", boundary=b"inner")
            ),
            "deep",
        ),
        (b"Content-Type: multipart/mixed\n\nno boundary", ""),
        (b"Content-Type: message/rfc822\n\n" * 5_000 + PLAIN + b"deep", "deep"),
        (
            reduce(
                lambda inner, n: build_multipart_message(inner, boundary=b"%d" % n),
                range(2_000),
                PLAIN + b"deep",
            ),
            "deep",
        ),
        (b"Content-Type: message/delivery-status\n\nStatus: 5.0.0\n\nstray words", ""),
    ],
    ids=range(19),
)
def test_parses_body(content, body):
    assert read_body(content) == body


def test_multipart_parsing_matches_stdlib_parser():
    rng = random.Random(4)

    def generate_entity(depth):
        kind = rng.choice(
            ["leaf", "leaf", "forwarded", "multipart"]
            if depth
            else ["forwarded", "multipart"]
        )
        if kind == "leaf" or depth > 4:
            header = rng.choice(
                [
                    PLAIN,
                    HTML,
                    b"\n",
                    b"",
                    b"X: y\n",
                    b"Content-Disposition: attachment\n\n",
                ]
            )
            return header + rng.choice(
                [b"one", b"two\n\n--other\nthree", b"--b:1x\nfour"]
            )
        if kind == "forwarded":
            return b"Content-Type: message/rfc822\n\n" + generate_entity(depth + 1)
        parts = [generate_entity(depth + 1) for _ in range(rng.randint(1, 3))]
        message = build_multipart_message(*parts, boundary=b"b:%d" % depth).replace(
            b"mixed", rng.choice([b"mixed", b"digest"]), 1
        )
        return message + rng.choice([b"", b" \t\nepilogue"])

    for content in (generate_entity(0) for _ in range(2_000)):
        assert read_body(content).strip() == brute_force.parse_mime(content)["body"]


def test_parses_headers(spark):
    cases = {
        b"": ("", None, None),
        b"SUBJECT: one\r\n\t two\r\nsubject: other\r\n\r\nFrom: k@body.test": (
            "one\t two",
            None,
            None,
        ),
        b"Subject: a =?utf-8?Q?b_?=\n =?UTF-8?b?w6k=?= c \xc3\xa9\xff": (
            "a b é c é�",
            None,
            None,
        ),
        b"Subject: =?utf-8?Q?=C3?= =?utf-8?Q?=A9?= =?koi8-r?Q?=C4?=": (
            "éд",
            None,
            None,
        ),
        b"Subject: =?x-unknown?Q?plain?=": ("plain", None, None),
        b"From: =?utf-8?Q?Vale=2C_Zo=C3=AB?= <Z@corp.test>": (
            "",
            "Vale, Zoë",
            "z@corp.test",
        ),
        b'From: "=?utf-8?Q?=22Zo=C3=AB=22?=" <z@corp.test>': (
            "",
            '"Zoë"',
            "z@corp.test",
        ),
        b"From: Kim\n Q <k@corp.test>\nFrom: other@corp.test": (
            "",
            "Kim Q",
            "k@corp.test",
        ),
        b"From: k@corp.test (Kim Q)": ("", None, "k@corp.test"),
        b"From: k@corp.test (=?utf-8?Q?a=29?=)": ("", None, "k@corp.test"),
        b"From: a@corp.test, b@corp.test": ("", None, None),
        b"Subject: kept\n" + UNKNOWN_CHARSET_HEADER + b"\nx": ("kept", None, None),
    }
    files_df = create_df(
        spark,
        "message_files",
        [{"path": "a.EML", "content": content} for content in cases],
    )
    parsed_rows = with_sender_parts(parse_files(files_df)).collect()
    assert {
        bytes(row.content): (row.subject, row.sender_name, row.sender_email)
        for row in parsed_rows
    } == cases


MIME_FRAGMENTS = [
    *(
        b"Subject:",
        b"From:",
        b"Content-Type:",
        b" text/plain",
        b" multipart/mixed",
        b" message/delivery-status",
    ),
    *(
        b"; charset=",
        b"; charset*=",
        b"; boundary=b",
        b"; boundary*0*=",
        b"utf-16",
        b"idna",
        b"hex",
        b"--b",
        b"'",
    ),
    *(
        b"Content-Transfer-Encoding: base64",
        b"Content-Transfer-Encoding: uue",
        b"=?utf-8?b?",
        b"=?x?q?",
        b"?=",
    ),
    *(
        b"\n",
        b"\n",
        b"\n\n",
        b"\r",
        b" ",
        b'"',
        b"\\",
        b"\x00",
        b"\xff",
        b"A",
        b"\x1c",
        b"\xc3\xa9",
    ),
]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(MIME_FRAGMENTS), max_size=25).map(b"".join))
def test_malformed_messages_do_not_raise(content):
    for value in (read_body(content) or "", *read_headers(content).values()):
        value.encode("utf-8")


def test_text_file_parsing_matches_reference(spark):
    rng = random.Random(1)
    lines = [
        b"Subject: a: b",
        b" SUBJECT:",
        b"subject:c",
        b"From: k",
        b"from: \t",
        b"",
        b" ",
        *[b"body"] * 12,
    ]
    lines += [
        b"\xef\xbb\xbfSubject: x",
        b"Subject : x",
        b"\xe2\x82 \xed\xa0\x80\xc0\xaf\xf4\x90\xf0\x9f\x8e",
    ]
    line_endings = [
        *[b"\n"] * 8,
        b"\r\n",
        b"\r",
        b"\x0b",
        b"\x0c",
        b"\x1c",
        b"\x1f",
        b"\xc2\x85",
        b"\xe2\x80\xa8",
        b"",
    ]
    contents = [
        b"".join(
            rng.choice(lines) + rng.choice(line_endings)
            for _ in range(rng.randrange(30))
        )
        for _ in range(3_000)
    ]
    contents += [rng.randbytes(40) for _ in range(1_000)] + [
        b"x\n" * n + b"From: k\nrest\n" for n in (19, 20)
    ]
    files = [
        {"path": f"{n}.eml.txt", "content": content}
        for n, content in enumerate(contents)
    ]
    parsed_df = parse_files(create_df(spark, "message_files", files)).select(
        "path", "subject", "sender", "body"
    )
    assert_same_rows(
        parsed_df,
        [
            {"path": file["path"], **brute_force.parse_text(file["content"])}
            for file in files
        ],
    )


def test_reads_all_files_recursively_and_preserves_content(spark, tmp_path):
    root_dir = tmp_path / "drop [1] 100%"
    files = {
        "top.eml": ("eml", b"a"),
        "a/b/c/d/e/deep one.EML": ("eml", b"a"),
        "a/empty": ("text", b""),
        "_a/.hidden%20#?:.eml.txt": ("text", b"\r\n\x00\xff"),
        "a/not really.gz": ("text", b"plain"),
    }
    for path, (_, content) in files.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    (root_dir / "nothing here").mkdir()
    expected = [
        {
            "path": path,
            "file_kind": kind,
            "n_bytes": len(data),
            "content_sha256": hashlib.sha256(data).hexdigest(),
        }
        for path, (kind, data) in files.items()
    ]
    assert_same_rows(describe_files(read_mail_folder(spark, root_dir)), expected)
    assert_same_rows(
        describe_files(read_mail_folder(spark, root_dir / "top.eml")), expected[:1]
    )
    assert read_mail_folder(spark, root_dir / "nothing here").isEmpty()


def test_missing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no-such-folder"):
        read_mail_folder(spark, tmp_path / "no-such-folder")
