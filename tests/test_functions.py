"""Edge-case tests for column functions."""

import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import array, col

from riskweir import schemas
from riskweir.functions import event_time, features, numbers, risk
from riskweir.operators.frames import create_local_df
from riskweir.session import session_settings
from tests.support import DAY_MS, HOUR_MS, MONDAY_MS, millis_to_datetime, collect_tuples


def apply_to_values(spark, column_fn, values, data_type=schemas.DOUBLE):
    df = create_local_df(
        spark, [(value,) for value in values], schemas.struct(x=data_type)
    )
    return [result for (result,) in collect_tuples(df.select(column_fn(col("x"))))]


def test_rule_score_bands_have_exclusive_lower_bounds(spark):
    scores = {-1: 0.15, 0: 0.15, 2000: 0.15, 2000.01: 0.45, 5000: 0.45, 5000.01: 0.75}
    assert apply_to_values(spark, risk.rule_score, scores) == list(scores.values())


def test_rule_score_is_null_for_null_or_non_finite_amounts(spark):
    assert (
        apply_to_values(spark, risk.rule_score, [None, math.nan, math.inf, -math.inf])
        == [None] * 4
    )


def test_table_rounding_flags_scores_just_below_service_threshold(spark):
    def build_flags(raw_score):
        score = numbers.round_score(raw_score)
        return array(
            risk.is_anomaly(score), risk.is_anomaly(numbers.to_two_decimals(score))
        )

    expected = [[False, False], [False, True], [False, True], [True, True]]
    assert (
        apply_to_values(spark, build_flags, [0.49494, 0.49496, 0.49994, 0.49996])
        == expected
    )


def test_table_scores_round_in_double_precision(spark):
    assert apply_to_values(spark, numbers.to_two_decimals, [0.285, 0.495, 1e300]) == [
        0.28,
        0.5,
        1e300,
    ]


def test_to_cents_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    rng = random.Random(1)
    amounts = [thousandths / 1000 for thousandths in range(-3000, 3000)]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(18), 3) for _ in range(5000)
    ]
    amounts += [amount * 0.8 for amount in amounts] + [5e-324, 1e300, 1.7e308]
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [
        float(context.quantize(Decimal(repr(a)), Decimal("0.01"))) + 0.0
        for a in amounts
    ]
    assert list(map(repr, apply_to_values(spark, numbers.to_cents, amounts))) == list(
        map(repr, expected)
    )


def test_calendar_fields_are_in_utc(spark):
    timestamps = [
        0,
        4_102_444_799_999,
        *range(MONDAY_MS - DAY_MS - 1, MONDAY_MS + 7 * DAY_MS, 5 * HOUR_MS),
        MONDAY_MS,
    ]
    for column_fn, reference_fn in (
        (event_time.hour_of_day, lambda dt: dt.hour),
        (event_time.day_of_week, lambda dt: dt.isoweekday() % 7),
        (event_time.utc_date, lambda dt: dt.date()),
    ):
        expected = [
            reference_fn(millis_to_datetime(timestamp)) for timestamp in timestamps
        ]
        assert apply_to_values(spark, column_fn, timestamps, schemas.LONG) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_derived_features(spark, ansi):
    cases = {
        (8500.0, 3, 0, 9, 150.0): (8500 / 151, 1, 1),
        (100.0, 6, 0, 5, 99.0): (1.0, 0, 0),
        (100.0, 23, 0, 6, 0.0): (100.0, 1, 1),
        (100.0, 24, 0, 1, -1.0): (None, 0, 0),
        (100.0, None, 0, None, math.inf): (None, None, None),
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = create_local_df(spark, list(cases), schemas.MODEL_INPUT)
        assert collect_tuples(
            input_df.select(*features.derived_features().values())
        ) == list(cases.values())
