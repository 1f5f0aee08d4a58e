"""Synthetic events and labelled training data for running the jobs without real data.

Random values are derived from a hash of the seed and the row's sequence number, so the output is
deterministic regardless of partitioning or task retries.
"""

import math
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    cos,
    exp,
    floor,
    get,
    lit,
    log1p,
    md5,
    regexp_replace,
    shiftrightunsigned,
    size,
    sqrt,
    when,
    xxhash64,
)

from riskweir.functions.numbers import to_cents

# Synthetic feed parameters: event interval, users, fraud and failure rates, amounts and categories.
INTERVAL_MS = 500
N_USERS = 1000
FRAUD_RATE = 0.05
FAILURE_RATE = 0.05
MAX_EVENT_AMOUNT = 100.0
MAX_PAYMENT_AMOUNT = 10_000.0
CATEGORIES = ("retail", "food", "travel", "tech", "health", "finance", "entertainment")


class SpendingProfile(NamedTuple):
    """Spending distributions for one class. Amounts are log-normal, given as (mu, sigma)."""

    is_fraud: int
    amount: tuple[float, float]
    hours: tuple[int, ...]
    mean_hourly_count: float
    daily_average: tuple[float, float]


# Synthetic fraud consists of large, frequent, night-time transactions.
NORMAL_PROFILE = SpendingProfile(0, (3.5, 1.0), tuple(range(6, 23)), 2.0, (3.5, 0.8))
FRAUD_PROFILE = SpendingProfile(1, (6.5, 1.5), (0, 1, 2, 3, 4, 5, 23), 8.0, (3.0, 0.5))
N_NORMAL, N_FRAUD = 10_000, 500


class _RandomColumns:
    """Deterministic random columns derived from `seq`. Each name gives an independent column."""

    def __init__(self, seed: int, feed: str):
        self._salt = f"{seed}/{feed}"

    def uniform(self, name: str) -> Column:
        return (
            shiftrightunsigned(xxhash64(lit(f"{self._salt}/{name}"), "seq"), 11)
            / 2.0**53
        )

    def below(self, name: str, upper_bound: int) -> Column:
        return floor(self.uniform(name) * upper_bound).cast("int")

    def one_of(self, name: str, choices: tuple) -> Column:
        return get(lit(list(choices)), self.below(name, len(choices)))

    def log_normal(self, name: str, mu: float, sigma: float) -> Column:
        radius = sqrt(log1p(-self.uniform(f"{name}/radius")) * -2.0)
        return exp(radius * cos(self.uniform(f"{name}/angle") * math.tau) * sigma + mu)

    def poisson(self, name: str, mean: float) -> Column:
        counts = range(math.ceil(mean + 12 * math.sqrt(mean)))
        cdf = accumulate(math.exp(-mean) * mean**k / math.factorial(k) for k in counts)
        return size(F.filter(lit(list(cdf)), lambda prob: prob <= self.uniform(name)))

    def uuid(self) -> Column:
        digest = md5(concat_ws("/", lit(self._salt), "seq"))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )

    def user(self) -> Column:
        return concat(lit("user_"), self.below("user", N_USERS).cast("string"))


def generate_ticks(
    spark: SparkSession, n_rows: int, start_ms: int, interval_ms: float = INTERVAL_MS
) -> DataFrame:
    """Generate `n_rows` rows of `seq` and `timestamp`, evenly spaced starting at `start_ms`."""
    timestamp = start_ms + floor(col("id") * interval_ms)
    return spark.range(n_rows).select(
        col("id").alias("seq"), timestamp.alias("timestamp")
    )


def stream_ticks(spark: SparkSession, interval_ms: float = INTERVAL_MS) -> DataFrame:
    """Return an unbounded stream of `seq` and wall-clock `timestamp` from the rate source."""
    rate, stride = (
        Fraction(1000 / interval_ms).limit_denominator(100_000).as_integer_ratio()
    )
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    ticks_df = rate_df.filter(rate_df.value % stride == 0)
    return ticks_df.selectExpr(
        f"value DIV {stride} AS seq", "unix_millis(timestamp) AS timestamp"
    )


def fraud_events(ticks: DataFrame, seed: int = 42) -> DataFrame:
    """Generate one fraud feed event per tick. Extra columns in `ticks` are kept and come first."""
    rng = _RandomColumns(seed, "fraud")
    return ticks.select(
        *ticks.drop("seq", "timestamp").columns,
        rng.uuid().alias("transaction_id"),
        rng.user().alias("user_id"),
        to_cents(rng.uniform("amount") * MAX_EVENT_AMOUNT).alias("amount"),
        "timestamp",
        (rng.uniform("label") < FRAUD_RATE).alias("is_fraud"),
    )


def payments(ticks: DataFrame, seed: int = 42) -> DataFrame:
    """Generate one payment per tick."""
    rng = _RandomColumns(seed, "payments")
    is_failed = rng.uniform("status") < FAILURE_RATE
    return ticks.select(
        rng.uuid().alias("id"),
        "seq",
        "timestamp",
        to_cents(rng.uniform("amount") * MAX_PAYMENT_AMOUNT).alias("amount"),
        rng.one_of("category", CATEGORIES).alias("category"),
        rng.user().alias("user_id"),
        lit("USD").alias("currency"),
        when(is_failed, "failed").otherwise("completed").alias("status"),
    )


def training_rows(
    spark: SparkSession,
    n_normal: int = N_NORMAL,
    n_fraud: int = N_FRAUD,
    seed: int = 42,
) -> DataFrame:
    """Generate labelled rows. `hour` alone separates the classes, so metrics are optimistic."""
    rng = _RandomColumns(seed, "training")

    def generate_samples(
        start_id: int, n_rows: int, profile: SpendingProfile
    ) -> DataFrame:
        seq_df = spark.range(start_id, start_id + n_rows).withColumnRenamed("id", "seq")
        return seq_df.select(
            col("seq").alias("row_id"),
            rng.log_normal("amount", *profile.amount).alias("amount"),
            rng.one_of("hour", profile.hours).alias("hour"),
            rng.below("weekday", 7).alias("day_of_week"),
            rng.poisson("count", profile.mean_hourly_count).alias(
                "tx_per_user_last_1h"
            ),
            rng.log_normal("average", *profile.daily_average).alias(
                "avg_amount_last_24h"
            ),
            lit(profile.is_fraud).alias("is_fraud"),
        )

    return generate_samples(0, n_normal, NORMAL_PROFILE).unionByName(
        generate_samples(n_normal, n_fraud, FRAUD_PROFILE)
    )
