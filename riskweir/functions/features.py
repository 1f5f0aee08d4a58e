"""The model's eight features: five inputs and three values derived from them."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, try_divide, when

from riskweir.functions.event_time import day_of_week, hour_of_day
from riskweir.functions.numbers import is_finite, to_cents
from riskweir.schemas import FEATURES, MODEL_INPUT

# Night hours, and the hourly transaction count above which a user is high-frequency.
NIGHT_HOURS = (0, 1, 2, 3, 4, 5, 23)
HIGH_FREQUENCY_ABOVE = 5

# Defaults used when an event is scored without user history.
PLACEHOLDER_HOURLY_COUNT = 1
PLACEHOLDER_AVERAGE_FACTOR = 0.8

# Computed averages accumulate floating-point error, so treat values this close to -1 as -1.
COMPUTED_AVERAGE_TOLERANCE = 1e-9


def is_night(hour: Column) -> Column:
    """Return 1 if `hour` is in `NIGHT_HOURS`, otherwise 0."""
    return hour.isin(*NIGHT_HOURS).cast("int")


def derived_features(
    inputs: dict[str, Column] | None = None, tolerance: float = 0.0
) -> dict[str, Column]:
    """Compute the three derived features from `inputs`, which defaults to the model input columns.

    The ratio is null unless both amounts are finite and the divisor's absolute value exceeds
    `tolerance`.
    """
    inputs = inputs or {name: col(name) for name in MODEL_INPUT.names}
    amount = inputs["amount"]
    divisor = inputs["avg_amount_last_24h"] + 1.0
    is_ratio_defined = (
        is_finite(amount) & is_finite(divisor) & (F.abs(divisor) > tolerance)
    )
    return {
        "amount_to_avg_ratio": when(is_ratio_defined, try_divide(amount, divisor)),
        "is_night": is_night(inputs["hour"]),
        "high_frequency": (inputs["tx_per_user_last_1h"] > HIGH_FREQUENCY_ABOVE).cast(
            "int"
        ),
    }


def calendar_inputs() -> dict[str, Column]:
    """Derive the hour and weekday from event time (`timestamp`) so replays score identically."""
    return {"hour": hour_of_day("timestamp"), "day_of_week": day_of_week("timestamp")}


def placeholder_inputs() -> dict[str, Column]:
    """Build the five model inputs for an event when user history is unavailable."""
    amount = col("amount")
    return {
        "amount": to_cents(amount),
        **calendar_inputs(),
        "tx_per_user_last_1h": lit(PLACEHOLDER_HOURLY_COUNT),
        "avg_amount_last_24h": to_cents(amount * PLACEHOLDER_AVERAGE_FACTOR),
    }


def has_finite_features() -> Column:
    """Return true if all eight feature columns are finite."""
    return reduce(and_, map(is_finite, FEATURES))


def feature_vector() -> Column:
    """Assemble the eight feature columns into an array of doubles."""
    return array(*FEATURES).cast("array<double>")


def build_feature_vector(inputs: dict[str, Column]) -> Column:
    """Build the feature vector from the five model inputs."""
    features = inputs | derived_features(inputs)
    return array(*(features[name] for name in FEATURES)).cast("array<double>")


def placeholder_feature_vector() -> Column:
    """Build an event's feature vector from only its `amount` and `timestamp`."""
    return build_feature_vector(placeholder_inputs())
