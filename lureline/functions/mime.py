"""Decode MIME messages. Spark has no MIME reader, so these functions wrap Python's ``email`` package.

They use the legacy (compat32) parser, which is about ten times faster than the one that builds an
object for every header. Only the Subject and From headers are decoded.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from email.errors import HeaderParseError
from email.header import decode_header
from email.message import Message
from email.parser import BytesHeaderParser, HeaderParser
from email.utils import quote

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_ENCODED_WORD = r"=\?[^?\s]+\?[bBqQ]\?[ ->@-~]*\?="
_ENCODED_RUN = re.compile(rf"{_ENCODED_WORD}(?:[ \t]*{_ENCODED_WORD})*")
# Matches a quoted string, an encoded name, an address or a comment. The last two must not be decoded.
_SENDER_TOKEN = re.compile(
    rf'(?P<quoted>"(?:[^"\\]|\\.)*"?)|(?P<encoded>{_ENCODED_RUN.pattern})|<[^<>]*>|\([^()]*\)'
)
_HEADER_LINES = re.compile(rb"(?:(?:From |[!-9;-~]*:|[\t ]).*\n?)*+")
_BOUNDARY_LINE = re.compile(rb"^--(.*)\n?", re.MULTILINE)


def _normalise_newlines(content: bytes) -> bytes:
    return content.replace(b"\r\n", b"\n").replace(b"\r", b"\n")


def _decode_bytes(data: bytes, charset: str) -> str:
    """Decode ``data``, replacing invalid bytes and lone surrogates (which UTF-7 can encode) with U+FFFD."""
    return (
        data.decode(charset, "replace")
        .encode("utf-16", "surrogatepass")
        .decode("utf-16", "replace")
    )


def _is_known_charset(charset: str) -> bool:
    try:
        return bool(codecs.lookup(charset))
    except (LookupError, ValueError):
        return False


def _decode_words(run: re.Match) -> str:
    """Decode adjacent RFC 2047 encoded words, using UTF-8 for unknown charsets. Malformed input is returned as is."""
    try:
        words = [
            (data, charset.split("*")[0]) for data, charset in decode_header(run[0])
        ]
        return "".join(
            _decode_bytes(data, charset if _is_known_charset(charset) else "utf-8")
            for data, charset in words
        )
    except (HeaderParseError, LookupError, ValueError):
        return run[0]


def _decode_name(piece: re.Match) -> str:
    """Decode a From header token, quoting it so that a decoded comma is not parsed as a delimiter."""
    if piece["encoded"]:
        return f'"{quote(_decode_words(piece))}"'
    return (
        _ENCODED_RUN.sub(lambda run: quote(_decode_words(run)), piece[0])
        if piece["quoted"]
        else piece[0]
    )


def read_headers(content: bytes) -> dict[str, str]:
    """Decode the first top-level Subject and From headers, returning '' for a missing header."""
    header_block = _normalise_newlines(content).partition(b"\n\n")[0]
    headers = HeaderParser().parsestr(header_block.decode("utf-8", "replace"))
    subject, sender = (
        headers.get(name, "").replace("\n", "") for name in ("subject", "from")
    )
    return {
        "subject": _ENCODED_RUN.sub(_decode_words, subject),
        "sender": _SENDER_TOKEN.sub(_decode_name, sender),
    }


def _is_inline_plain_text(part: Message) -> bool:
    disposition = str(part["content-disposition"]).lower()
    return part.get_content_type() == "text/plain" and "attachment" not in disposition


def _decode_part(part: Message) -> str:
    charset = part.get_content_charset() or "us-ascii"
    if not _is_known_charset(charset):
        raise LookupError(f"unknown charset: {charset}")
    encoding = part["content-transfer-encoding"]
    if encoding is not None:
        part.replace_header("content-transfer-encoding", str(encoding).strip())
    return _decode_bytes(part.get_payload(decode=True), charset)


class _MimePartParser:
    """Single-pass parser that yields MIME parts in order, outermost first, using a stack of boundaries.

    The ``email`` parser is recursive, so a sender could craft a message that exceeds the recursion limit.
    """

    def __init__(self, content: bytes) -> None:
        self._content = content
        # Maps the boundary of each enclosing multipart, outermost first, to its parts' default content type.
        self._open: dict[bytes, str] = {}

    def __iter__(self) -> Iterator[Message]:
        position, default_type = 0, "text/plain"
        while position is not None:
            end = self._next_delimiter(
                position, _HEADER_LINES.match(self._content, position).end()
            )
            part = BytesHeaderParser().parsebytes(self._content[position:end])
            part.set_default_type(default_type)
            start = end + self._content.startswith(b"\n", end)
            if (
                part.get_content_maintype() == "message"
                and part.get_content_subtype() != "delivery-status"
            ):
                position, default_type = start, "text/plain"
            else:
                if (
                    part.get_content_maintype() == "multipart"
                    and (boundary := part.get_boundary()) is not None
                ):
                    inner_type = (
                        "message/rfc822"
                        if part.get_content_subtype() == "digest"
                        else "text/plain"
                    )
                    self._open.setdefault(
                        boundary.encode("utf-8", "surrogateescape"), inner_type
                    )
                end = self._next_delimiter(start, len(self._content))
                part.set_payload(
                    self._content[start:end].removesuffix(b"\n" if self._open else b"")
                )
                position, default_type = self._next_part(end)
            yield part

    def _next_delimiter(self, start: int, limit: int) -> int:
        for line in _BOUNDARY_LINE.finditer(self._content, start, limit):
            marker = line[1].rstrip(b" \t")
            if marker in self._open or marker.removesuffix(b"--") in self._open:
                return line.start()
        return limit

    def _next_part(self, delimiter_offset: int) -> tuple[int | None, str]:
        """Close the multiparts that end here and return the next part's offset and default content type, if any."""
        while line := _BOUNDARY_LINE.match(self._content, delimiter_offset):
            marker = line[1].rstrip(b" \t")
            boundary = marker if marker in self._open else marker.removesuffix(b"--")
            while next(reversed(self._open)) != boundary:
                self._open.popitem()
            if marker == boundary:
                return line.end(), self._open[boundary]
            self._open.popitem()
            delimiter_offset = self._next_delimiter(line.end(), len(self._content))
        return None, ""


def read_body(content: bytes) -> str | None:
    """Return the body text of a message, or None if it cannot be decoded (e.g. an unknown charset).

    For multipart or forwarded messages, only inline plain-text parts are included, at any depth.
    A single-part message may have any ``text/*`` content type.
    """
    try:
        parts = iter(_MimePartParser(_normalise_newlines(content)))
        message = next(parts)
        if (
            message.get_content_maintype() == "multipart"
            or message.get_content_type() == "message/rfc822"
        ):
            return "\n".join(
                filter(None, map(_decode_part, filter(_is_inline_plain_text, parts)))
            )
        return _decode_part(message) if message.get_content_maintype() == "text" else ""
    except (LookupError, ValueError, TypeError):
        return None


def _parse_headers_batch(contents: pa.Array) -> pa.Array:
    headers = [
        None if content is None else read_headers(content)
        for content in contents.to_pylist()
    ]
    return pa.array(headers, pa.struct({"subject": pa.string(), "sender": pa.string()}))


def _bodies_of(contents: pa.Array) -> pa.Array:
    bodies = [
        None if content is None else read_body(content)
        for content in contents.to_pylist()
    ]
    return pa.array(bodies, pa.string())


def mime_headers(content: Column) -> Column:
    """Parse a binary column of messages into ``struct<subject, sender>``. Null content returns null."""
    return _apply_parser_udf(
        _parse_headers_batch, "struct<subject: string, sender: string>", content
    )


def mime_body(content: Column) -> Column:
    """Extract the body text from a binary column of messages, returning null if it cannot be decoded."""
    return _apply_parser_udf(_bodies_of, "string", content)


def _apply_parser_udf(
    parse: Callable[[pa.Array], pa.Array], return_type: str, content: Column
) -> Column:
    # Unless the UDF is marked nondeterministic, Spark inlines it into every downstream signal to try
    # to fuse it with the next Python UDF, and query planning alone takes seconds.
    return arrow_udf(parse, return_type).asNondeterministic()(content)
