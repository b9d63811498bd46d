"""Parse a From or To header into display name, address and domain, entirely in the JVM.

The patterns follow the mailbox syntax of RFC 2822, section 3.4, including its obsolete forms. A value
must contain exactly one mailbox: lists, empty groups and trailing words return null rather than a
best-effort parse. Quantifiers are possessive, so long or malicious input cannot cause backtracking or
a stack overflow. All functions expect a stripped value preprocessed with ``escape_nested_comments``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from lureline.functions.text import empty_to_null, strip

_OPTIONAL_WHITESPACE = r"[ \t\r\n]*+"
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_COMMENT_TEXT = r"(?:[^()\\]++|\\.)*+"
_ATOM_OR_DOT = (
    rf'[^ \t\r\n()<>\[\],;:@".]++|{_OPTIONAL_WHITESPACE}\.{_OPTIONAL_WHITESPACE}'
)
_LOCAL_PART = rf"(?:{_ATOM_OR_DOT}|{_QUOTED})++"
_HOST = rf"(?:{_ATOM_OR_DOT}|\[[^\[\]]*+\])++"
_PHRASE = rf'(?:[^()<>\[\],;:@"]++|{_QUOTED})*+'
_ROUTE = rf"(?:{_OPTIONAL_WHITESPACE}@[^:<>]*+:)?+"
_NULL_LITERAL = r"(?i:null|none|nan)\z"

# Group 1 is the phrase before an angle bracket, group 2 the address.
_MAILBOX = (
    rf"(?s)\A(?!{_NULL_LITERAL})(?:{_PHRASE}:)?+(?:({_PHRASE})<{_ROUTE}|){_OPTIONAL_WHITESPACE}"
    rf"({_LOCAL_PART}(?:{_OPTIONAL_WHITESPACE}@{_OPTIONAL_WHITESPACE}{_HOST})?+){_OPTIONAL_WHITESPACE}>?+{_OPTIONAL_WHITESPACE};?+\z"
)
# Group 1 is a quoted string, in which parentheses are literal; group 2 is the text of a comment. Either
# may be unterminated, which avoids rescanning to the end of the value from every opening delimiter.
_QUOTED_OR_COMMENT = rf"(?s)({_QUOTED}?)|\(({_COMMENT_TEXT})\)?"
# A valid domain is ASCII only and ends in a dot followed by two or more letters.
_DOMAIN = r"@([a-z0-9.\-]+\.[a-z]{2,})"


def escape_nested_comments(col_name: str) -> Column:
    """Escape parentheses nested inside comments, since a regex cannot track nesting depth.

    Only the rare values with nested parentheses are scanned token by token. Output is buffered in a short
    ``tail`` field to avoid copying a long value at every step.
    """
    merge_sql = r"""named_struct(
        'depth', CASE WHEN s.quoted THEN 0 WHEN piece = '(' THEN s.depth + 1
                      WHEN piece = ')' THEN greatest(s.depth - 1, 0) ELSE s.depth END,
        'quoted', s.quoted != (piece = '"' AND s.depth = 0),
        'head', if(octet_length(s.tail) > 1000, s.head || s.tail, s.head),
        'tail', if(octet_length(s.tail) > 1000, '', s.tail)
            || if(piece = '(' AND s.depth > 0 OR piece = ')' AND s.depth > 1, chr(92), '') || piece)"""
    escape_sql = rf"""aggregate(regexp_extract_all({col_name}, r'(?s)\\.?|[()"]|[^\\()"]++', 0),
        named_struct('depth', 0, 'quoted', false, 'head', '', 'tail', ''),
        (s, piece) -> {merge_sql}, s -> s.head || s.tail)"""
    header = col(col_name)
    is_nested = header.contains("(") & header.rlike(
        rf"(?s)(?<!\\)(?:\\\\)*+\({_COMMENT_TEXT}\("
    )
    return when(is_nested, expr(escape_sql)).otherwise(header)


def strip_comments(header: Column) -> Column:
    """Remove parenthesised comments from a header value."""
    return when(
        header.contains("("), regexp_replace(header, _QUOTED_OR_COMMENT, "$1")
    ).otherwise(header)


def extract_email_address(header: Column) -> Column:
    """Return the lower-cased address, or null if the header is not exactly one mailbox."""
    address = regexp_extract(strip_comments(header), _MAILBOX, 2)
    return empty_to_null(
        lower(regexp_replace(address, rf"(?s)({_QUOTED})|[ \t\r\n]++", "$1"))
    )


def extract_display_name(header: Column) -> Column:
    """Return the unquoted name before the address, falling back to the comment text, then to null."""
    without_comments = strip_comments(header)
    words = regexp_extract_all(
        regexp_extract(without_comments, _MAILBOX, 1),
        lit(rf'(?s){_QUOTED}|[^ \t\r\n"]++'),
        0,
    )
    # Backslash is an escape character only inside quotes. Double those outside so that unescaping preserves them.
    escaped = regexp_replace(array_join(words, " "), rf"(?s)({_QUOTED})|(\\)", "$1$2$2")
    phrase = regexp_replace(escaped, r'(?s)\\(.)|"', "$1")
    comments = array_remove(regexp_extract_all(header, lit(_QUOTED_OR_COMMENT), 2), "")
    comment = regexp_replace(array_join(comments, " "), r"(?s)\\(.)", "$1")
    use_comment = (
        header.contains("(") & (phrase == "") & without_comments.rlike(_MAILBOX)
    )
    return empty_to_null(strip(when(use_comment, comment).otherwise(phrase)))


def extract_domain(address: Column | str) -> Column:
    """Return the domain of a lower-cased address, or null for hosts such as ``localhost``."""
    return empty_to_null(regexp_extract(address, _DOMAIN, 1))
