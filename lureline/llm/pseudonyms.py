"""Replace PII with keyed, format-preserving pseudonyms, using only built-in Spark functions."""

from __future__ import annotations

import datetime
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from lureline.llm.columns import bind, unique_column_name
from lureline.llm.feistel import Feistel

_FIRST_DAY = datetime.date(1900, 1, 1)
# The 73,049 days from 1900 to 2099, factored into radices for the two halves of a Feistel network.
_DAY_RADICES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Supported Spark date formats and their regexes. The first format that parses to a valid date is used.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "dd-MM-yyyy": r"\d\d-\d\d-\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH} \d{{4}}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, \d{{4}}",
}
# Countries whose IBANs end in a full group of four, by length. Only the length separates them from a following word.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}


class _PiiType(NamedTuple):
    """A PII type's detection regex and its pseudonym function, which returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add ``n_replaced`` and ``replaced_kinds`` columns.

    Covers payment cards (Luhn), IBANs (mod 97), US social security numbers, phone numbers, IPv4 addresses,
    dates from 1900 to 2099 and email addresses. Matches that fail validation are left unchanged. Pseudonyms
    pass the same validation and preserve separators. They depend only on the key and the value, so equal
    values map consistently across documents and formats, and distinct values do not collide.

    No shuffle is required. Each row's full text is processed independently, so duplicate rows remain
    identical and nulls in other columns have no effect. Null or empty text is returned unchanged with no
    replacements. Empty input returns no rows.

    Derived key material is embedded in the query plan, so protect plans and event logs like the key itself.
    """
    return _replace_pii(docs, Feistel(key))


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key.

    Day-first dates with slashes may not round-trip, because their pseudonyms can also parse as month-first.
    All other dates are restored to the same day, though zero padding and month abbreviation may differ.
    """
    return _replace_pii(docs, Feistel(key, inverse=True))


def _replace_pii(docs: DataFrame, cipher: Feistel) -> DataFrame:
    def pseudonymise_match(value: Column) -> Column:
        def build_replacement(pii_type: _PiiType) -> Column:
            fields = {
                "kind": lit(pii_type.name),
                "old": value,
                "new": pii_type.pseudonym(value, cipher),
            }
            return struct(*(field.alias(name) for name, field in fields.items()))

        return coalesce(
            *(
                when(
                    value.rlike(f"^(?:{pii_type.pattern})$"),
                    build_replacement(pii_type),
                )
                for pii_type in _PII_TYPES
            )
        )

    matches_col = unique_column_name(docs, "found")
    text, matches = col("text"), col(matches_col)
    candidates = regexp_extract_all(
        when(text.rlike("[0-9@]"), text).otherwise(""), lit(_CANDIDATE_PATTERN), 0
    )
    replacements = F.filter(matches, lambda item: item.new.isNotNull())
    segments = zip_with(
        split(text, _CANDIDATE_PATTERN),
        matches,
        lambda prefix, item: concat(prefix, coalesce(item.new, item.old, lit(""))),
    )
    output_columns = {
        "text": when(size(matches) > 0, array_join(segments, "")).otherwise(text),
        "n_replaced": size(replacements).cast("long"),
        "replaced_kinds": array_sort(array_distinct(replacements["kind"])),
    }
    return (
        docs.withColumn(matches_col, transform(candidates, pseudonymise_match))
        .withColumns(output_columns)
        .drop(matches_col)
    )


def _pseudonymise_email(value: Column, cipher: Feistel) -> Column:
    """Permute an email address, preserving its top-level domain."""
    without_tld = _normalise_value(regexp_replace(value, r"[A-Za-z]+$", ""))
    return _restore_format(
        value,
        concat(
            cipher.permute_text(without_tld, "email"), substring_index(value, ".", -1)
        ),
    )


def _pseudonymise_iban(value: Column, cipher: Feistel) -> Column:
    """Permute the account number, preserving the country code and recomputing the check digits."""

    def mod97(text: Column) -> Column:
        numbers = transform(
            split(text, ""), lambda character: conv(character, 36, 10).cast("int")
        )
        return aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )

    def build_iban(new_account: Column) -> Column:
        return format_string(
            "%s%02d%s",
            country,
            98 - mod97(concat(new_account, country, lit("00"))),
            new_account,
        )

    country = substring(value, 1, 2)
    check_digits = substring(value, 3, 2)
    account = substr(_normalise_value(value), lit(5))
    is_valid = check_digits.between("02", "98") & (
        mod97(concat(account, country, check_digits)) == 1
    )
    return when(
        is_valid,
        _restore_format(value, bind(cipher.permute_text(account, "iban"), build_iban)),
    )


def _pseudonymise_card(value: Column, cipher: Feistel) -> Column:
    """Permute a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""

    def luhn_checksum(number: Column) -> Column:
        reversed_digits = split(reverse(number), "").cast("array<int>")
        terms = transform(
            reversed_digits,
            lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
        )
        return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload, pmod(-luhn_checksum(concat(payload, lit("0"))), 10).cast("string")
        )

    digits = _normalise_value(value)
    permuted = cipher.permute_text(substr(digits, lit(2), F.length(digits) - 2), "card")
    return when(
        luhn_checksum(digits) == 0,
        _restore_format(
            value, bind(concat(substring(digits, 1, 1), permuted), append_check_digit)
        ),
    )


def _pseudonymise_ssn(value: Column, cipher: Feistel) -> Column:
    """Permute an SSN within the valid ranges: area 001 to 899 excluding 666, and non-zero group and serial."""

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return when(
        is_valid, bind(cipher.permute(ranks, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymise_north_american_phone(value: Column, cipher: Feistel) -> Column:
    """Permute the ten national digits of a North American phone number.

    Area and exchange codes must start with 2 to 9, unless a plus sign or parentheses identify it as a phone number.
    """

    def get_alphabet(digit: Column, position: Column) -> Column:
        return (
            when(~position.isin(0, 3), string.digits)
            .when(digit >= "2", string.digits[2:])
            .otherwise("01")
        )

    digits = _normalise_value(value)
    country_code = left(digits, F.length(digits) - 10)
    national_number = right(digits, lit(10))
    is_valid = national_number.rlike("^[2-9]..[2-9]") | value.rlike("[+(]")
    return when(
        is_valid,
        _restore_format(
            value,
            concat(
                country_code,
                cipher.permute_text(national_number, "phone", get_alphabet),
            ),
        ),
    )


def _pseudonymise_international_phone(value: Column, cipher: Feistel) -> Column:
    """Permute a phone number of 8 to 15 digits, preserving the first two, which identify the region."""
    digits = _normalise_value(value)
    new_digits = concat(
        substring(digits, 1, 2),
        cipher.permute_text(substr(digits, lit(3)), "international"),
    )
    return when(F.length(digits).between(8, 15), _restore_format(value, new_digits))


def _pseudonymise_ip_address(value: Column, cipher: Feistel) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def select_by_width(*choices: int) -> Column:
        return transform(
            octets, lambda octet: lit(list(choices))[F.length(octet.cast("string")) - 1]
        )

    octets = split(value, r"\.").cast("array<int>")
    lower_bounds = select_by_width(0, 10, 100)
    permuted = cipher.permute(
        zip_with(octets, lower_bounds, lambda octet, low: octet - low),
        select_by_width(10, 90, 156),
        "ip",
    )
    new_address = array_join(
        zip_with(permuted, lower_bounds, lambda rank, low: (rank + low).cast("string")),
        ".",
    )
    return when((array_max(octets) <= 255) & ~value.rlike(r"\b0\d"), new_address)


def _pseudonymise_date(value: Column, cipher: Feistel) -> Column:
    """Permute the parsed date rather than its text, so the same date maps consistently across formats."""
    high_radix, low_radix = _DAY_RADICES

    def parse_date(fmt: str, pattern: str) -> Column:
        day_offset = when(
            value.rlike(f"^{pattern}$"),
            datediff(try_to_date(value, fmt), lit(_FIRST_DAY)),
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            struct(day_offset.alias("day"), lit(fmt).alias("layout")),
        )

    def format_date(date: Column, fmt: Column) -> Column:
        return coalesce(
            *(
                when(fmt == known_fmt, date_format(date, known_fmt))
                for known_fmt in _DATE_FORMATS
            )
        )

    def permute_date(parsed: Column) -> Column:
        permuted = cipher.permute(
            array(floor(parsed.day / low_radix), parsed.day % low_radix),
            lit([high_radix, low_radix]),
            "date",
        )
        new_date = bind(
            permuted,
            lambda halves: date_add(
                lit(_FIRST_DAY), (halves[0] * low_radix + halves[1]).cast("int")
            ),
        )
        return when(
            parsed.isNotNull(),
            bind(new_date, lambda date: format_date(date, parsed.layout)),
        )

    return bind(
        coalesce(*(parse_date(fmt, pattern) for fmt, pattern in _DATE_FORMATS.items())),
        permute_date,
    )


def _normalise_value(value: Column) -> Column:
    """Reduce a value to its canonical form: lowercase ASCII letters and digits only."""
    return lower(regexp_replace(value, "[^0-9A-Za-z]", ""))


def _restore_format(original: Column, replacement: Column) -> Column:
    """Apply the separators and letter case of ``original`` to the letters and digits in ``replacement``."""

    def replace_character(segment: Column, character: Column) -> Column:
        cased = when(segment.rlike("[A-Z]"), upper(character)).otherwise(
            lower(character)
        )
        return regexp_replace(segment, "[0-9A-Za-z]", cased)

    segments = regexp_extract_all(original, lit("[^0-9A-Za-z]*[0-9A-Za-z]"), 0)
    return array_join(zip_with(segments, split(replacement, ""), replace_character), "")


_MAILBOX_CHARACTER = r"[\p{L}0-9._%+-]"
# A domain name has at most 127 labels.
_EMAIL = _PiiType(
    "email",
    _MAILBOX_CHARACTER + r"++@(?:[\p{L}0-9-]++\.){1,126}[A-Za-z]{2,}+",
    _pseudonymise_email,
)
_IBAN_PATTERNS = (
    *(
        rf"(?:{codes})\d\d(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, codes in _FULL_GROUP_IBANS.items()
    ),
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
)
_NUMERIC_PII_TYPES = (
    _PiiType("iban", "|".join(_IBAN_PATTERNS), _pseudonymise_iban),
    _PiiType(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    _PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    _PiiType(
        "phone",
        r"\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymise_north_american_phone,
    ),
    _PiiType(
        "phone",
        r"\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){5,12}",
        _pseudonymise_international_phone,
    ),
    _PiiType("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    _PiiType(
        "date", "|".join(dict.fromkeys(_DATE_FORMATS.values())), _pseudonymise_date
    ),
)
_PII_TYPES = (_EMAIL, *_NUMERIC_PII_TYPES)

# Do not match numbers inside a word or a longer dotted number. A trailing time of day is allowed.
_NUMBER_END = r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:\d\d))"
_CANDIDATE_PATTERN = (
    rf"(?<!{_MAILBOX_CHARACTER}){_EMAIL.pattern}"
    rf"|(?=[0-9A-Z+(])(?<![0-9A-Za-z])(?<!\d\.)(?:{'|'.join(pii_type.pattern for pii_type in _NUMERIC_PII_TYPES)}){_NUMBER_END}"
)
