"""Parsers for JSON fields that distinguish between the original JSON types.

Spark can read any JSON value into a string column, but 5 and "5" then become indistinguishable. To
preserve the type, each string value is marked with a leading space before parsing; no other value's
text starts with one. The parsers below expect fields from a document marked this way.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    when,
)

from riskweir.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

# JSON has no non-finite numbers, so topic messages serialize these amounts as strings.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

_STRING_MARKER = " "


def mark_strings(document: Column) -> Column:
    """Prefix the value of every string field with the string marker.

    If the quote after a colon is a closing quote, the marker is just insignificant whitespace, so
    the result is valid JSON if and only if the input is.
    """
    return regexp_replace(document, r':\s*+"', f"$0{_STRING_MARKER}")


def mark_nulls(document: Column) -> Column:
    """Replace nulls with empty arrays so numeric parsing can distinguish null from missing."""
    return regexp_replace(document, r"(:\s*+)null", "$1[]")


def _is_string(value: Column) -> Column:
    return value.startswith(_STRING_MARKER)


def _parse_number(value: Column) -> Column:
    # The JSON parser returns a number that overflows a double as "Infinity", including the quotes.
    return btrim(value, lit('"')).try_cast("double")


def any_text(value: Column) -> Column:
    """Return the original string, or compact JSON with escaped surrogate pairs for other types."""
    unmarked_json = replace(value, lit(f':"{_STRING_MARKER}'), lit(':"'))
    return when(_is_string(value), substr(value, lit(2))).otherwise(unmarked_json)


def parse_strict_number(value: Column) -> Column:
    """Parse a JSON number as a double; anything else, including a quoted number, yields null."""
    return when(~_is_string(value), _parse_number(value))


def strict_amount(value: Column) -> Column:
    """Parse a JSON number or the string "NaN", "Infinity" or "-Infinity" as a double."""
    is_non_finite = value.isin(
        [_STRING_MARKER + literal for literal in _NON_FINITE_LITERALS]
    )
    return when(~_is_string(value) | is_non_finite, _parse_number(value))


def strict_long(value: Column) -> Column:
    """Parse a 64-bit integer literal; 1.0, 1e3 and "1" yield null."""
    return when(~_is_string(value), value.try_cast("long"))


def strict_boolean(value: Column) -> Column:
    """Parse a JSON boolean; 1 and "true" yield null."""
    return when(value == "true", True).when(value == "false", False)


def _parse_lenient_number(value: Column, pattern: str) -> Column:
    numeric_text = (
        when(_is_string(value), regexp_extract(value, pattern, 1))
        .when(value == "true", "1")
        .when(value == "false", "0")
        .otherwise(value)
    )
    return numeric_text.try_cast("double")


def lenient_double(value: Column) -> Column:
    """Coerce a number, boolean (1 or 0) or decimal string to a double; other values yield null."""
    return _parse_lenient_number(value, DECIMAL_PATTERN)


def lenient_int(value: Column) -> Column:
    """Coerce a number, boolean (1 or 0) or integer string to a 32-bit integer.

    Numbers are truncated toward zero, and out-of-range values yield null.
    """
    return _parse_lenient_number(value, INTEGER_PATTERN).try_cast("int")
