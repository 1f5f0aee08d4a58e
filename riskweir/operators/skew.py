"""Handle data skew by salting hot keys or processing them separately."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

# Eight megabytes of 64-bit key hashes.
MAX_BROADCAST_KEYS = 1_000_000

# Row counts are estimated from a sample in which a key at the threshold has this many rows. A key
# at three times the threshold is then misclassified as light with probability below 1e-18.
_SAMPLE_ROWS_AT_LIMIT = 50

# A salted join counts rows in at most 65,536 hash buckets, which bounds what the driver collects.
_MAX_SHARES = 8192
_BUCKETS_PER_SHARE = 8
_MIN_ROWS_PER_SALT = 200

Route = Callable[[DataFrame], DataFrame]


def route_by_key_skew(
    rows: DataFrame,
    key: str,
    threshold: int,
    light: Route,
    heavy: Route,
    per: Sequence[Column] = (),
) -> DataFrame:
    """Apply `heavy` to rows with hot keys and `light` to the rest.

    A key is hot if its estimated row count exceeds `threshold` in any `per` group. Each row takes
    exactly one route and both routes must be exact for any key, so the estimate only affects
    performance. If there are too many hot keys to broadcast, all rows go to `heavy`.
    """
    key_hash = xxhash64(key)
    fraction = min(_SAMPLE_ROWS_AT_LIMIT / max(threshold, 1), 1.0)
    sample_counts = (
        rows.sample(fraction, seed=0).groupBy(key_hash.alias("busy_key"), *per).count()
    )
    over_threshold = sample_counts.filter(col("count") > threshold * fraction)
    hot_keys = over_threshold.select("busy_key").limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if hot_keys.num_rows > MAX_BROADCAST_KEYS:
        return heavy(rows)
    if not hot_keys.num_rows:
        return light(rows)
    hot_keys = broadcast(
        rows.sparkSession.createDataFrame(hot_keys.group_by("busy_key").aggregate([]))
    )
    is_hot = key_hash == col("busy_key")
    light_rows, heavy_rows = (
        rows.join(hot_keys, is_hot, how) for how in ("left_anti", "left_semi")
    )
    return light(light_rows).unionByName(heavy(heavy_rows))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed `rows` to a `table` with few rows per join key.

    A histogram of key hashes identifies buckets that would fill over half a shuffle partition.
    Rows in those buckets are salted by a hash of `salt_by`, and the matching `table` rows are
    replicated for each salt. `rows` is read twice, so it should be a scan. `how` must be a join
    type that drops unmatched `table` rows.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_splits = min(2 * n_partitions, _MAX_SHARES)
    n_buckets = n_splits * _BUCKETS_PER_SHARE
    bucket = pmod(xxhash64(*on), lit(n_buckets)).cast("int")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    rows_per_salt = max(sum(bucket_sizes.values()) / n_splits, _MIN_ROWS_PER_SALT)
    salt_counts = [
        math.ceil(bucket_sizes.get(i, 1) / rows_per_salt) for i in range(n_buckets)
    ]
    if max(salt_counts) == 1:
        return rows.join(table, list(on), how)

    # Splitting one string literal gives a single array constant instead of an expression per bucket.
    n_salts = get(
        split(lit(",".join(map(str, salt_counts))), ",").cast("array<long>"), bucket
    )
    rows = rows.withColumn("salt", pmod(xxhash64(lit("salt"), salt_by), n_salts))
    table = table.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return rows.join(table, [*on, "salt"], how).drop("salt")
