"""Parsers that convert JSON scalar text to typed values.

Spark's casts accept input that is invalid in a feed (a bare year as a date, trailing text,
non-ASCII digits), so each parser validates the format first. Unparseable text returns null; wrap a
parser with ``make_strict`` to fail the job instead.

Parsers accept and return Spark SQL expressions, so they work in both DataFrames and catalog views.
"""

from __future__ import annotations

from collections.abc import Callable

Parser = Callable[[str], str]

PRICE_TYPE = "decimal(12,4)"

# Patterns for the formats used by the feeds. Year 0000 is not a valid calendar year.
_DECIMAL = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_INTEGER = r"\s*+[+-]?\d++\s*+"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_DAY_FIRST_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_ISO_DATETIME_MINUTES = rf"{_YEAR}-\d\d-\d\dT\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_FILENAME_SUFFIX = rf"_{_YEAR}\d{{4}}_\d{{6}}\.json"

# Stricter patterns whose matches always parse. They exclude values that need a cast to validate,
# such as exponents, 29 February, and prices that could round up to a ninth digit.
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_SHORT_MONTH = r"(?:0[2469]|11)"
_VALID_PRICE = r"-?(?!9{8})\d{1,8}+(?:\.\d{1,20}+)?"
_VALID_ISO_DATE = rf"{_YEAR}-(?!02-29|02-30|{_SHORT_MONTH}-31){_MONTH}-{_DAY}"
_VALID_DAY_FIRST_DATE = rf"(?!29/02|30/02|31/{_SHORT_MONTH}){_DAY}/{_MONTH}/{_YEAR}"
_VALID_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9}+)?)?"
_VALID_ZONE = r"(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)"


def read_price(text: str) -> str:
    """Parse a price, rounded to four decimal places.

    Surrounding whitespace, sign, decimal point and exponent are optional. The decimal cast rejects
    extreme exponents, so a double cast detects values that round to zero.
    """
    is_plain = _matches_pattern(text, rf"{_DECIMAL}\s*+")
    is_scientific = _matches_pattern(text, rf"{_DECIMAL}[eE][+-]?\d++\s*+")
    decimal_value = f"try_cast({text} AS {PRICE_TYPE})"
    magnitude = f"abs(try_cast({text} AS double))"
    return (
        f"CASE WHEN {is_plain} THEN {decimal_value} WHEN {is_scientific} THEN "
        f"CASE WHEN {magnitude} < 1e-5 THEN 0.0 WHEN {magnitude} < 1e9 THEN {decimal_value} END END"
    )


def read_int(text: str) -> str:
    """Parse a 32-bit integer with no decimal point or exponent."""
    return (
        f"CASE WHEN {_matches_pattern(text, _INTEGER)} THEN try_cast({text} AS int) END"
    )


def read_iso_date(text: str) -> str:
    """Parse a valid date in YYYY-MM-DD format."""
    return f"CASE WHEN {_matches_pattern(text, _ISO_DATE)} THEN try_cast({text} AS date) END"


def read_day_first_date(text: str) -> str:
    """Parse a valid date in DD/MM/YYYY format, allowing single-digit days and months."""
    day, day_and_month, year = (
        f"substring_index({text}, '/', {count})" for count in (1, 2, -1)
    )
    year_first = (
        f"concat_ws('-', {year}, substring_index({day_and_month}, '/', -1), {day})"
    )
    return f"CASE WHEN {_matches_pattern(text, _DAY_FIRST_DATE)} THEN try_cast({year_first} AS date) END"


def read_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp, defaulting to UTC regardless of the session time zone."""
    with_seconds = rf"regexp_replace({text}, r'(T\d\d:\d\d)', '$1:00')"
    normalized_by_suffix = {
        _SECONDS + _ZONE: text,
        _SECONDS: f"{text} || 'Z'",
        _ZONE: with_seconds,
        "": f"{with_seconds} || 'Z'",
    }
    cases = (
        f"WHEN {_matches_pattern(text, _ISO_DATETIME_MINUTES + suffix)} THEN {normalized}"
        for suffix, normalized in normalized_by_suffix.items()
    )
    return f"try_cast(CASE {' '.join(cases)} END AS timestamp_ltz)"


def read_file_stamp(name: str) -> str:
    """Parse the UTC timestamp from a file name ending in _YYYYMMDD_HHMMSS.json."""
    suffix = f"right({name}, {len('_YYYYMMDD_HHMMSS.json')})"
    fields = (
        (2, 4, "-"),
        (6, 2, "-"),
        (8, 2, "T"),
        (11, 2, ":"),
        (13, 2, ":"),
        (15, 2, "Z"),
    )
    iso_string = " || ".join(
        f"substr({suffix}, {start}, {length}) || '{delimiter}'"
        for start, length, delimiter in fields
    )
    timestamp = f"try_cast({iso_string} AS timestamp_ltz)"
    return (
        f"CASE WHEN {_matches_pattern(suffix, _FILENAME_SUFFIX)} THEN {timestamp} END"
    )


def get_valid_pattern(parser: Parser) -> str:
    """Return a regex for common date or price values that ``parser`` is guaranteed to accept."""
    return {
        read_price: _VALID_PRICE,
        read_iso_date: _VALID_ISO_DATE,
        read_day_first_date: _VALID_DAY_FIRST_DATE,
        read_instant: f"{_VALID_ISO_DATE}T{_VALID_TIME}{_VALID_ZONE}?",
    }[parser]


def is_unparseable(text: str, parser: Parser) -> str:
    """Check whether ``text`` is non-null but cannot be parsed by ``parser``."""
    return f"({text} IS NOT NULL AND {parser(text)} IS NULL)"


def make_strict(parser: Parser, context: str) -> Parser:
    """Wrap ``parser`` to fail the job on unparseable text, including ``context`` in the error."""

    def parse_or_raise(text: str) -> str:
        message = rf"format_string('unreadable value \'%s\' in %s', {text}, {context})"
        return f"coalesce({parser(text)}, if({text} IS NULL, NULL, raise_error({message})))"

    return parse_or_raise


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"rlike({text}, r'\A{pattern}\z')"
