"""JSON validation, parsing and search expressions.

By default ``from_json`` is too permissive for a raw layer: it ignores content after the first
value, wraps a single object when the schema declares an array, and nulls an entire array if one
element has the wrong type. These functions handle those cases while still parsing a conforming
document only once.

Unless annotated otherwise, they accept and return Spark SQL expression strings, so they can be used
in both DataFrames and catalog views.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quotemill.functions.binding import let

# Sentinel key, randomized like a multipart boundary to prevent accidental or crafted collisions.
_BOUNDARY = f"boundary_{uuid.uuid4().hex}"

_RFC_8259 = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_NO_LIMIT = 2**31 - 1
_UNLIMITED_LENGTH_OPTIONS = {"maxNumLen": _NO_LIMIT, "maxStringLen": _NO_LIMIT}
# Only safe for skipping values. Parsing recurses, and the default limit prevents stack overflow.
_UNLIMITED_DEPTH_OPTIONS = {"maxNestingDepth": _NO_LIMIT}
_MAX_SEARCH_DEPTH = 500
_SCALAR_PREFIX = "_"

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make VARIANT keep the last duplicate object key, as ``from_json`` does, instead of failing.

    Spark exposes this only as a session setting. Required by ``verbatim_variant`` and
    ``contains_fragment``.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json(text: str) -> str:
    """Check that ``text`` is exactly one RFC 8259 value of any type; false if null or empty.

    Only a single value can be skipped both as an object member and as the contents of an array.
    """
    schema = f"{_BOUNDARY} int"
    options = _json_options_sql(_UNLIMITED_LENGTH_OPTIONS | _UNLIMITED_DEPTH_OPTIONS)
    envelopes = (
        f"""concat('{{"value":{opening}', {text}, '{closing},"{_BOUNDARY}":1}}')"""
        for opening, closing in (("", ""), ("[", "]"))
    )
    sentinel_checks = (
        f"from_json({envelope}, '{schema}', {options}).{_BOUNDARY} <=> 1"
        for envelope in envelopes
    )
    return f"({' AND '.join(sentinel_checks)})"


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of ``text``, for use where only equality matters."""
    return F.unhex(F.sha2(text, 256))


def parse_document(
    text: str, schema: str, *, quote_if: str = "false", verbatim_if: str = "false"
) -> str:
    """Parse ``text`` using ``schema`` (a DDL type string).

    Malformed JSON returns null. A value of the wrong type becomes null without affecting its
    siblings. A slower fallback parse runs only for such documents, those exceeding the parser's
    default limits and those where ``verbatim_if`` is true. It parses one level at a time and
    preserves the original text of numbers and of anything nested deeper than the schema. Where
    ``quote_if`` is true, the fast path also preserves the original text of numbers.
    """
    depth = max(accumulate((char == "<") - (char == ">") for char in schema))
    prefixed_json = _quote_numbers(_stringify_below_depth(text, depth), _SCALAR_PREFIX)
    parsed_by_level = _parse_by_level("root", DataType.fromDDL(schema))
    fallback = rf"transform(array(btrim({prefixed_json}, ' \t\r\n')), root -> {parsed_by_level})[0]"
    quoted_json = f"if({quote_if}, {_quote_numbers(text)}, {text})"
    fast_path = f"if({verbatim_if}, NULL, {_validate_json(quoted_json, schema, {})})"
    return f"coalesce({fast_path}, if({is_json(text)}, {fallback}, NULL))"


def verbatim_variant(text: str, max_depth: int) -> str:
    """Parse ``max_depth`` levels as a VARIANT, keeping numbers and deeper values as raw strings."""
    depth_limited_json = _quote_numbers(_stringify_below_depth(text, max_depth))
    return f"if({is_json(text)}, {_validate_json(depth_limited_json, 'variant', _UNLIMITED_LENGTH_OPTIONS)}, NULL)"


def may_lose_precision(text: str) -> str:
    """Check whether ``text`` may contain a number that only rounds correctly from its raw text.

    The parser converts unquoted numbers to doubles. This affects rounding only for values just
    below a tie, such as 1.00004999999999999999. With a negative exponent, the decimal point can
    appear among those digits.
    """
    substring_checks = " OR ".join(
        f"contains({text}, '{substring}')" for substring in ("4999", "e-", "E-")
    )
    return f"(contains({text}, '999') AND ({substring_checks}))"


def may_have_nested_value(text: str, keys: Iterable[str]) -> str:
    """Check whether ``text`` may have an array or object under ``keys``, or an escaped letter."""
    return _may_have_value_prefix(text, dict.fromkeys(keys, r"[\[{]"))


def may_violate_patterns(text: str, patterns: Mapping[str, str]) -> str:
    """Check whether ``text`` may contain a non-null value that does not match its key's pattern.

    Each regex in ``patterns`` must match the entire raw text of a number or of a string's content.
    """
    mismatch_patterns = {
        key: rf'(?!"(?:{pattern})"|(?:{pattern})[\s,}}]|null)'
        for key, pattern in patterns.items()
    }
    return _may_have_value_prefix(text, mismatch_patterns)


def shape(text: str) -> str:
    """Normalize valid JSON: strip whitespace, empty all string values and set numbers to 0."""
    key_or_string_pattern = (
        rf'("{_STRING_BODY_PATTERN}")\s*+(:)|("){_STRING_BODY_PATTERN}(")|\s++'
    )
    stripped_json = f"regexp_replace({text}, r'{key_or_string_pattern}', '$1$2$3$4')"
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}")*+){_NUMBER_PATTERN}'
    )
    return rf"regexp_replace({stripped_json}, r'{next_number_pattern}', r'$1\0')"


def contains_fragment(text: str, fragment: str) -> Column:
    """Check whether the document ``text`` contains the JSON ``fragment``.

    Matching starts at the document root. The fragment may omit object members and array elements,
    and element order is ignored. Everything it includes must match in both type and value, so "1"
    does not match 1 and a missing key does not match null. Malformed JSON never matches.

    A substring prefilter eliminates most documents before parsing.
    """
    expected = json.loads(fragment, parse_float=Decimal, parse_int=Decimal)
    passes_prefilter = reduce(
        and_, _substring_prefilters(F.expr(text), expected), F.lit(True)
    )
    full_variant, depth_limited_variant = (
        _validate_json(json_expr, "variant", _UNLIMITED_LENGTH_OPTIONS)
        for json_expr in (text, _stringify_below_depth(text, _MAX_SEARCH_DEPTH))
    )
    document = F.expr(
        f"coalesce({full_variant}, if({is_json(text)}, {depth_limited_variant}, NULL))"
    )
    is_match = let(document, lambda root: _contains(root, expected))
    return F.coalesce(F.when(passes_prefilter, is_match), F.lit(False))


def _may_have_value_prefix(text: str, prefix_patterns: Mapping[str, str]) -> str:
    """Check whether a value matches its key's prefix pattern, or a Unicode escape may hide a key.

    Each key uses a separate regex, because one with a literal prefix can skip most characters.
    """
    key_checks = (
        rf"""rlike({text}, r'"{key}"\s*+:\s*+{prefix}')"""
        for key, prefix in prefix_patterns.items()
    )
    has_escaped_letter = rf"contains({text}, r'\u00') AND rlike({text}, r'\\u00[4-7]')"
    return f"({' OR '.join(key_checks)} OR ({has_escaped_letter}))"


def _json_options_sql(limits: dict[str, int]) -> str:
    pairs = ", ".join(
        f"'{name}', '{value}'" for name, value in (_RFC_8259 | limits).items()
    )
    return f"map({pairs})"


def _validate_json(text: str, schema: str, limits: dict[str, int]) -> str:
    """Parse ``text``, returning null unless it is a single value that fully matches ``schema``.

    The text is wrapped in an envelope object and followed by a sentinel key. The sentinel is parsed
    as the only other member if and only if ``text`` is a single value.
    """
    envelope = (
        f"""concat('{{"{_BOUNDARY}":{{"value":', {text}, ',"{_BOUNDARY}":null}}}}')"""
    )
    envelope_schema = f"{_BOUNDARY} map<string,{schema}>, misfit string"
    members = f"frame.{_BOUNDARY}"
    is_valid = f"frame.misfit IS NULL AND map_keys({members}) <=> array('value', '{_BOUNDARY}')"
    parsed_envelope = (
        f"from_json({envelope}, '{envelope_schema}', {_json_options_sql(limits)})"
    )
    return f"transform(array({parsed_envelope}), frame -> if({is_valid}, {members}['value'], NULL))[0]"


def _parse_by_level(value: str, data_type: DataType) -> str:
    """Recursively parse ``value`` as ``data_type``, returning null on a type mismatch.

    ``value`` is the JSON text of an array or object, or a scalar identified by ``_SCALAR_PREFIX``.
    """

    def parse_container(bracket: str, schema: str) -> str:
        container = f"if(startswith({value}, '{bracket}'), {value}, NULL)"
        return f"from_json({container}, '{schema}', map('maxStringLen', '{_NO_LIMIT}'))"

    if isinstance(data_type, ArrayType):
        element = _parse_by_level("element", data_type.elementType)
        return (
            f"transform({parse_container('[', 'array<string>')}, element -> {element})"
        )
    if not isinstance(data_type, StructType):
        return f"substr({value}, 1 + int(startswith({value}, '{_SCALAR_PREFIX}')))"
    fields_ddl = ", ".join(f"{_SCALAR_PREFIX}{name}:string" for name in data_type.names)
    fields = ", ".join(
        f"'{field.name}', {_parse_by_level(f'members.{_SCALAR_PREFIX}{field.name}', field.dataType)}"
        for field in data_type
    )
    members = parse_container("{", f"struct<{fields_ddl}>")
    return f"transform(array({members}), members -> nvl2(members, named_struct({fields}), NULL))[0]"


def _quote_numbers(text: str, prefix: str = "") -> str:
    """Quote all numbers so that parsing preserves their original text.

    ``prefix`` is prepended to every string, including keys and the newly quoted numbers.
    """
    string_or_number_pattern = (
        rf'"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?=\s*+(?:[,\]}}]|\z))'
    )
    return (
        f"""regexp_replace({text}, r'{string_or_number_pattern}', '"{prefix}$1$2"')"""
    )


def _stringify_below_depth(text: str, max_depth: int) -> str:
    """Convert arrays and objects nested deeper than ``max_depth`` in valid JSON to strings.

    A single pass over the brackets records the split points, then every second segment is quoted.
    """
    tokens = rf"""regexp_extract_all({text}, r'(?:"{_STRING_BODY_PATTERN}"|[^\[\]{{}}"]++)++|.', 0)"""
    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    segment = "array_join(slice(tokens, cut, coalesce(get(walk.cuts, nth + 1), walk.next) - cut), '')"
    return f"""transform(array({tokens}), tokens -> aggregate(
        tokens,
        named_struct('depth', 0, 'next', 1, 'cuts', array(1)),
        (walk, token) -> named_struct(
            'depth', walk.depth + int({is_opening}) - int({is_closing}),
            'next', walk.next + 1,
            'cuts', CASE
                WHEN {is_opening} AND walk.depth = {max_depth} THEN walk.cuts || array(walk.next)
                WHEN {is_closing} AND walk.depth = {max_depth + 1} THEN walk.cuts || array(walk.next + 1)
                ELSE walk.cuts
            END
        ),
        walk -> array_join(transform(walk.cuts, (cut, nth) ->
            if(nth % 2 = 0, {segment}, btrim(to_json(array({segment})), '[]'))
        ), '')
    ))[0]"""


def _contains(value: Column, expected: Any) -> Column:
    if isinstance(expected, dict):
        return let(
            value.try_cast("map<string,variant>"),
            lambda members: reduce(
                and_,
                (_contains(members[key], child) for key, child in expected.items()),
                members.isNotNull(),
            ),
        )
    if isinstance(expected, list):
        return let(
            value.try_cast("array<variant>"),
            lambda elements: reduce(
                and_,
                (_any_contains(elements, child) for child in expected),
                elements.isNotNull(),
            ),
        )
    if expected is None:
        return F.is_variant_null(value)
    variant_type = F.schema_of_variant(value)
    if isinstance(expected, bool):
        return (variant_type == "BOOLEAN") & (value.try_cast("boolean") == expected)
    if isinstance(expected, str):
        return (variant_type == "STRING") & (value.try_cast("string") == expected)
    return F.when(
        variant_type == "DOUBLE", value.try_cast("double") == float(expected)
    ).when(
        (variant_type == "BIGINT") | variant_type.startswith("DECIMAL"),
        value.try_cast("string") == _format_plain_number(expected),
    )


def _any_contains(elements: Column, expected: Any) -> Column:
    return F.exists(elements, lambda element: _contains(element, expected))


def _format_plain_number(number: Decimal) -> str:
    """Format a number as VARIANT does: no exponent, trailing zeros or negative zero."""
    digits = f"{number:f}"
    if "." in digits:
        digits = digits.rstrip("0").rstrip(".")
    return digits if number else "0"


def _substring_prefilters(text: Column, expected: Any) -> Iterator[Column]:
    """Yield substring predicates that every match must satisfy, allowing for escaped strings."""
    if isinstance(expected, (dict, list)):
        for child in expected.values() if isinstance(expected, dict) else expected:
            yield from _substring_prefilters(text, child)
    elif isinstance(expected, str):
        yield text.contains(f'"{expected}"') | text.contains("\\")
    elif expected is None or isinstance(expected, bool):
        yield text.contains(json.dumps(expected))
