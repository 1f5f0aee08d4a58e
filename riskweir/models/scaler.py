"""Standard scaler using the population standard deviation (Spark ML uses the sample version)."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr

from riskweir.schemas import FEATURES


@dataclass(frozen=True)
class Scaler:
    """A mean and a positive scale for each feature, in `FEATURES` order."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    n_rows: int | None = None

    @classmethod
    def fit(cls, rows: DataFrame) -> Self | None:
        """Fit in one pass, returning None for empty input. Constant features get a scale of 1."""
        scales = (
            f"if(min({name}) = max({name}), 1, stddev_pop({name}))" for name in FEATURES
        )
        means, scales, n_rows = rows.agg(
            array(*map(avg, FEATURES)), array(*map(expr, scales)), count("*")
        ).first()
        return cls(tuple(means), tuple(scales), n_rows) if n_rows else None

    def scaled_features(self) -> list[Column]:
        """Return the eight standardised feature columns with their original names."""
        feature_stats = zip(FEATURES, self.means, self.scales)
        return [
            ((col(name) - mean) / scale).alias(name)
            for name, mean, scale in feature_stats
        ]

    def scaled_vector(self) -> Column:
        """Return the standardised features as a single array column."""
        return array(*self.scaled_features())


IDENTITY_SCALER = Scaler(means=(0.0,) * len(FEATURES), scales=(1.0,) * len(FEATURES))
