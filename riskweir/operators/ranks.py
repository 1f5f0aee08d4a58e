"""Exact ranking of large tables without putting a whole table or class in one window partition."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from riskweir.sources.scratch import materialize

_HISTOGRAM_BITS = 12
_MAX_BUCKET_BITS = 20

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def random_key(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit key that is independent for each salt.

    For a fixed seed and salt the hash permutes the 64-bit ids, so distinct ids never collide.
    """
    return xxhash64(lit(f"{salt}/{seed}"), row_id)


def key_to_fraction(key: Column) -> Column:
    """Scale a `random_key` to the range 0 to 1, preserving order."""
    return key / 2.0**64 + 0.5


def with_random_position(df: DataFrame, key: Column) -> DataFrame:
    """Add a zero-based `position` column, ordered by a `random_key`.

    The key's leading bits split the rows into evenly sized buckets, and rows are numbered per bucket.
    Only the bucket counts (about a million at most) are summed in a single partition and broadcast.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(n_partitions.bit_length() + 5, _MAX_BUCKET_BITS)
    df = df.withColumn("bucket", shiftright(key, 64 - bucket_bits))
    offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    bucket_offsets = (
        df.groupBy("bucket").count().select("bucket", offset.alias("offset"))
    )
    position_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy(key)) - 1
    )
    return (
        df.withColumn("position", position_in_bucket)
        .join(broadcast(bucket_offsets), "bucket")
        .withColumn("position", col("offset") + col("position"))
        .drop("bucket", "offset")
    )


def with_sorted_position(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a zero-based `position` in `sort_cols` order, materializing the sort in shared storage.

    Only the row counts of the sorted partitions are summed in a single partition and broadcast.
    """
    # The first id is only a tiebreaker that lets the sort split skewed keys across partitions.
    sorted_df = df.withColumn("position", monotonically_increasing_id()).sort(
        *sort_cols, "position"
    )
    sorted_df = sorted_df.withColumn("position", monotonically_increasing_id())
    sorted_df = materialize(sorted_df, "sorted").withColumn(
        "part", shiftright("position", _ROW_BITS)
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        sorted_df.groupBy("part").count().select("part", offset.alias("offset"))
    )
    position = col("offset") + col("position") % (1 << _ROW_BITS)
    joined = sorted_df.join(broadcast(partition_offsets), "part")
    return joined.select(*df.columns, position.alias("position"))


class _ValueRange(NamedTuple):
    """An inclusive range of values, `low` to `high`, within one stratum."""

    stratum: int
    low: int = -(2**63)
    high: int = 2**63 - 1


def values_at_ranks(
    df: DataFrame,
    value: Column,
    get_ranks: Callable[[int], Sequence[int]],
    strata: Sequence[Column],
) -> list[list[int | None]]:
    """Return the exact k-th smallest integer `value` for k in `get_ranks(n)`, per stratum of n rows.

    Ranks are one-based, and rank 0 returns None. Each pass narrows every search to one of about
    4,096 buckets, so there are at most six passes, and only histograms are shuffled.
    """
    ranges = [_ValueRange(stratum) for stratum in range(len(strata))]
    histograms = _compute_histograms(df, value, strata, ranges)
    searches = [
        [(bounds, rank) for rank in get_ranks(int(histograms[bounds][:, 2].sum()))]
        for bounds in ranges
    ]
    while True:
        searches = [
            [_narrow_range(*search, histograms) for search in group]
            for group in searches
        ]
        ranges = {
            bounds
            for group in searches
            for bounds, rank in group
            if rank and bounds.low < bounds.high
        }
        if not ranges:
            return [
                [bounds.low if rank else None for bounds, rank in group]
                for group in searches
            ]
        histograms = _compute_histograms(df, value, strata, sorted(ranges))


def _narrow_range(
    bounds: _ValueRange, rank: int, histograms: dict[_ValueRange, np.ndarray]
) -> tuple[_ValueRange, int]:
    if not rank or bounds not in histograms:
        return bounds, rank
    cumulative_counts = np.cumsum(histograms[bounds][:, 2])
    bucket = np.searchsorted(cumulative_counts, rank)
    low, high, count = histograms[bounds][bucket].tolist()
    return (
        _ValueRange(bounds.stratum, low, high),
        rank - int(cumulative_counts[bucket]) + count,
    )


def _compute_histograms(
    df: DataFrame,
    value: Column,
    strata: Sequence[Column],
    ranges: Sequence[_ValueRange],
) -> dict[_ValueRange, np.ndarray]:
    """Return a histogram for each range, as (min, max, count) rows in bucket order."""
    bucket_keys = []
    for index, bounds in enumerate(ranges):
        shift = max((bounds.high - bounds.low).bit_length() - _HISTOGRAM_BITS, 0)
        in_range = strata[bounds.stratum] & col("ranked").between(
            bounds.low, bounds.high
        )
        bucket_key = struct(
            lit(index).alias("span"), shiftright("ranked", shift).alias("bucket")
        )
        bucket_keys.append(when(in_range, bucket_key))
    buckets = (
        df.withColumn("ranked", value.cast("long"))
        .select("ranked", inline(array(*bucket_keys)))
        .filter(col("span").isNotNull())
        .groupBy("span", "bucket")
        .agg(F.min("ranked"), F.max("ranked"), F.count("*"))
        .toArrow()
        .sort_by("bucket")
    )
    stats = np.column_stack([column.to_numpy() for column in buckets.columns])
    return {
        bounds: stats[stats[:, 0] == index, 2:] for index, bounds in enumerate(ranges)
    }
