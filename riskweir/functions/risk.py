"""Risk policy: the amount rule, the ensemble of the two forests and the anomaly threshold."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from riskweir.functions.numbers import is_finite, round_score


class RiskBand(NamedTuple):
    """An amount range and its risk score.

    `above` is the exclusive lower bound, or None for the lowest band. The highest match applies.
    """

    name: str
    above: float | None
    score: float


# Fallback rule for events the model cannot score, ordered from highest band to lowest.
RISK_BANDS = (
    RiskBand("high", 5000.0, 0.75),
    RiskBand("medium", 2000.0, 0.45),
    RiskBand("low", None, 0.15),
)

# Ensemble weights for the two forests, and the minimum score at which an event is flagged.
FOREST_WEIGHT = 0.7
ISOLATION_WEIGHT = 0.3
ANOMALY_THRESHOLD = 0.5


def _map_amount_to_band(
    amount: Column, get_value: Callable[[RiskBand], object]
) -> Column:
    *upper_bands, lowest_band = RISK_BANDS
    cases = [when(amount > band.above, get_value(band)) for band in upper_bands]
    return when(is_finite(amount), coalesce(*cases, lit(get_value(lowest_band))))


def rule_score(amount: Column) -> Column:
    """Return the score of the amount's risk band, or null if the amount is not finite."""
    return _map_amount_to_band(amount, lambda band: band.score)


def rule_band(amount: Column) -> Column:
    """Return the name of the amount's risk band, or null if the amount is not finite."""
    return _map_amount_to_band(amount, lambda band: band.name)


def blend_scores(
    fraud_probability: Column,
    isolation_score: Column,
    weights: tuple[float, float] = (FOREST_WEIGHT, ISOLATION_WEIGHT),
) -> Column:
    """Compute the risk score as the weighted sum of both forests' outputs, to four decimals."""
    return round_score(fraud_probability * weights[0] + isolation_score * weights[1])


def is_anomaly(score: Column) -> Column:
    """Return true if the score is at or above the anomaly threshold."""
    return score >= ANOMALY_THRESHOLD


def predicted_label(fraud_probability: Column) -> Column:
    """Return the predicted class: 1 for fraud, 0 for normal. A probability of 0.5 is normal."""
    return (fraud_probability > 0.5).cast("int")
