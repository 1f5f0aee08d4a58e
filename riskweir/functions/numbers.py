"""Finiteness checks, rounding and number parsing that never raise, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    regexp_extract,
    rint,
    try_divide,
    when,
)

# Accepted numeric string formats. The capture group excludes surrounding whitespace.
INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*$"
DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
# Below this many cents, floating-point multiplication error is well under 0.01 cents.
_EXACT_CENTS_LIMIT = 1e12


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Spark sorts NaN above every number."""
    if isinstance(value, str):
        return expr(
            f"{value} IS NOT NULL AND abs(double({value})) < double('Infinity')"
        )
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def to_cents(amount: Column) -> Column:
    """Round the amount's shortest decimal representation to two places, ties away from zero.

    `round` converts through a decimal string, so it is only a fallback for amounts that are near a
    half cent or very large. Adding zero normalizes negative zero.
    """
    cents = amount * 100.0
    use_fast_path = (F.abs(cents - rint(cents)) < 0.49) & (
        F.abs(cents) < _EXACT_CENTS_LIMIT
    )
    return when(use_fast_path, rint(cents) / 100.0 + 0.0).otherwise(F.round(amount, 2))


def round_score(score: Column) -> Column:
    """Round the score to four decimal places, ties to even."""
    return rint(score * 10_000.0) / 10_000.0


def to_two_decimals(score: Column) -> Column:
    """Round the score half up to two decimal places in double arithmetic, so 0.285 gives 0.28."""
    shifted = score * 100.0 + 0.5
    return when(
        F.abs(shifted) < _INTEGRAL_DOUBLE_THRESHOLD, floor(shifted) / 100.0
    ).otherwise(score)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0.0))


def int_from_text(text: Column) -> Column:
    """Parse trimmed text as a 32-bit integer, or return null. Accepts "3" but not "3.5"."""
    return regexp_extract(text, INTEGER_PATTERN, 1).try_cast("int")


def double_from_text(text: Column) -> Column:
    """Parse trimmed decimal text as a finite double, or return null. Accepts "1e3", not "NaN"."""
    number = regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double")
    return when(is_finite(number), number)
