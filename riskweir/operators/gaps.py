"""Gap detection for sequences of 64-bit integers that avoids a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lag,
    lit,
    shiftright,
    try_subtract,
    when,
)

# Runs are linked to their predecessors within blocks that share all bits above these, then globally.
# Only a block's first and last run reach the next level, limiting each window to about 2^22 rows.
_BLOCK_BITS = (22, 43)


def missing_ranges(df: DataFrame, seq_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each maximal range of missing integers between two `seq_col` values, per `by` group."""
    runs = _contiguous_runs(df.filter(col(seq_col).isNotNull()), seq_col, by)
    runs = runs.withColumn("before", lit(None).cast("long"))
    for block in (*(shiftright("first", bits) for bits in _BLOCK_BITS), lit(0)):
        runs = _link_runs_within_block(runs, by, block)
    first_missing = col("before") + 1
    last_missing = col("first") - 1
    return runs.filter(col("before").isNotNull()).select(
        *by,
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        try_subtract(col("first"), first_missing).alias("n_missing"),
    )


def _contiguous_runs(df: DataFrame, seq_col: str, by: Sequence[str]) -> DataFrame:
    """Return `first` and `last` of each run within a 64-bit bitmap. Only the bitmaps are shuffled."""
    bitmaps = df.groupBy(*by, expr(f"{seq_col} & ~63").alias("base")).agg(
        expr(f"bit_or(shiftleft(1L, int({seq_col} & 63)))").alias("bits")
    )

    def decode_bitmap(bitmap_expr: str) -> Column:
        return expr(
            f"filter(sequence(base, base + 63), (n, i) -> bit_get({bitmap_expr}, i) = 1)"
        )

    runs = arrays_zip(
        decode_bitmap("bits & ~shiftleft(bits, 1)").alias("first"),
        decode_bitmap("bits & ~shiftrightunsigned(bits, 1)").alias("last"),
    )
    return bitmaps.select(*by, inline(runs))


def _link_runs_within_block(
    runs: DataFrame, by: Sequence[str], block: Column
) -> DataFrame:
    """Set `before` to the previous run's end in the block, and extend the first run to cover them all.

    Runs that are already linked pass through, each in its own window partition.
    """
    is_linked = col("before").isNotNull()
    block_window = Window.partitionBy(
        *by, is_linked, when(is_linked, col("first")).otherwise(block)
    )
    ordered_window = block_window.orderBy("first")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = runs.select(
        *by,
        "first",
        F.max("last").over(full_window).alias("last"),
        coalesce("before", lag("last").over(ordered_window)).alias("before"),
    )
    return runs.filter(~is_linked | (col("before") + 1 < col("first")))
