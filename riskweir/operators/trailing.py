"""Exact trailing one-hour and 24-hour totals per user, robust to data skew.

A range window processes all of a user's rows in one task and re-aggregates the frame for each row.
This is the cheapest plan for most users but does not scale to hot keys. A narrow first pass detects
the hot keys, and only those use a multi-stage plan with linear cost and group sizes bounded by time
range rather than data volume.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from riskweir.functions.event_time import DAY_MS, HOUR_MS, epoch_day, epoch_hour
from riskweir.operators.skew import MAX_BROADCAST_KEYS, route_by_key_skew, salted_join

# Approximate number of rows in a single day above which a user is treated as a hot key.
BUSY_ROWS_PER_DAY = 1000

TOTAL_COLUMNS = ("count_1h", "count_24h", "amount_24h")

# An epoch day in the year 2106. Later timestamps are clamped to this day when pruning history.
_LAST_DAY = 50_000
_MAX_DAY_RANGES = 16


def with_trailing_totals(rows: DataFrame) -> DataFrame:
    """Add `count_1h`, `count_24h` and `amount_24h` per `user_id`.

    The windows end at the row's `timestamp` and include both bounds, ties and the current row. If
    the user or timestamp is null, the totals cover only that row.
    """
    has_user_and_time = col("user_id").isNotNull() & col("timestamp").isNotNull()
    totals = route_by_key_skew(
        rows.filter(has_user_and_time),
        "user_id",
        BUSY_ROWS_PER_DAY,
        light=_with_range_window_totals,
        heavy=totals_by_hour_slices,
        per=[epoch_day("timestamp")],
    )
    return totals.unionByName(with_single_row_totals(rows.filter(~has_user_and_time)))


def with_single_row_totals(rows: DataFrame) -> DataFrame:
    """Add trailing totals for rows that have no history."""
    row_count = lit(1).cast("long")
    return rows.withColumns(
        dict(zip(TOTAL_COLUMNS, (row_count, row_count, col("amount"))))
    )


def _sum_over(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(window), lit(0))


def _with_range_window_totals(rows: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("timestamp")
    last_1h = user_window.rangeBetween(-HOUR_MS, 0)
    last_24h = user_window.rangeBetween(-DAY_MS, 0)
    totals = (
        F.count("amount").over(last_1h),
        F.count("amount").over(last_24h),
        _sum_over("amount", last_24h),
    )
    return rows.withColumns(dict(zip(TOTAL_COLUMNS, totals)))


def totals_by_hour_slices(
    rows: DataFrame, key: Sequence[str] = ("user_id",), weight: Column | int = 1
) -> DataFrame:
    """Add trailing totals per `key`, partitioning by key and hour to bound group size.

    The 24 hours ending at 14:20 consist of 14:20 to 15:00 yesterday, 23 full hours, and 14:00 to
    14:20 today. The 14:00 slice therefore gets copies of the slices 24 hours and one hour earlier,
    which are summed in reverse time order, plus one summary row for the full hours.

    Rows are pre-aggregated per millisecond, so a slice has at most 3.6 million rows, excluding
    copies. No subtraction is used, so a huge amount cannot cause precision loss in windows that
    exclude it. Rows with a null `amount` receive totals but do not contribute to them; all other
    rows are counted `weight` times.
    """
    n_events = F.sum(when(col("amount").isNotNull(), weight))
    ms_totals = (
        rows.groupBy(*key, "timestamp")
        .agg(n_events.alias("n"), F.sum("amount").alias("total"))
        .withColumn("hour_no", epoch_hour("timestamp"))
        .withColumn("ms", pmod("timestamp", lit(HOUR_MS)))
    )
    replicated = ms_totals.withColumn("age", explode(lit([0, 1, 24])))
    slices = replicated.withColumn("hour_no", col("hour_no") + col("age")).unionByName(
        _preceding_hour_totals(ms_totals, key), allowMissingColumns=True
    )

    def running_sum(value: str, age: int, *order_by: Column) -> Column:
        slice_window = Window.partitionBy("hour_no", *key).orderBy(*order_by)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return _sum_over(when(col("age") == age, col(value)), running_window)

    agg_specs = list(zip(TOTAL_COLUMNS, ("n", "n", "total"), (1, 24, 24)))
    desc_order = (desc("ms"), desc("age"))
    asc_order = asc("ms")
    prior_sums = {
        name: running_sum(value, age, *desc_order) for name, value, age in agg_specs
    }
    final_sums = {
        name: col(name) + running_sum(value, 0, asc_order)
        for name, value, _ in agg_specs
    }
    totals = (
        slices.withColumns(prior_sums).filter(col("age") == 0).withColumns(final_sums)
    )
    # Include the source partition ID so that identical rows can get different salts.
    salt_by = struct(spark_partition_id(), *rows.columns)
    join_keys = ["timestamp", *key]
    joined = salted_join(
        rows, totals.select(*join_keys, *TOTAL_COLUMNS), join_keys, salt_by
    )
    return joined.select(*rows.columns, *TOTAL_COLUMNS)


def _preceding_hour_totals(ms_totals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the 23 hours before each slice into one row at the end of its previous-day copy."""
    preceding_window = Window.partitionBy(*key).orderBy("hour_no").rangeBetween(-23, -1)
    return (
        ms_totals.groupBy(*key, "hour_no")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .withColumns(
            {name: _sum_over(name, preceding_window) for name in ("n", "total")}
        )
        .withColumns({"age": lit(24), "ms": lit(HOUR_MS)})
    )


def history_near(history: DataFrame, events: DataFrame) -> DataFrame:
    """Prune `history` to the users and days covered by the trailing windows of `events`.

    A broadcast semi join avoids shuffling the history. To bound the broadcast size, the days with
    the most events use a single key for all users, until the remaining days fit the limit. Range
    filters on `event_date`, or on `timestamp` if that column is absent, let the scan skip files.
    """

    def clamped_day(offset: int = 0) -> Column:
        return least(greatest(epoch_day("timestamp") + offset, lit(0)), lit(_LAST_DAY))

    user_days = events.select(
        "user_id", explode(array(clamped_day(), clamped_day(-1))).alias("day")
    )
    day_counts = sorted(
        user_days.groupBy("day").count().select("count", "day").collect()
    )
    running_counts = accumulate(count for count, _ in day_counts)
    hot_days = [
        row.day
        for row, n_keys in zip(day_counts, running_counts)
        if n_keys > MAX_BROADCAST_KEYS
    ]

    def join_key(day: Column) -> Column:
        return xxhash64(day, when(~day.isin(hot_days), col("user_id")))

    required_keys = user_days.select(join_key(col("day")).alias("wanted")).distinct()
    history = history.filter(
        _day_range_filter(history, sorted(row.day for row in day_counts))
    )
    return history.join(
        broadcast(required_keys), join_key(clamped_day()) == col("wanted"), "left_semi"
    )


def _day_range_filter(history: DataFrame, days: Sequence[int]) -> Column:
    """Build a predicate that covers the sorted `days` in a few ranges, skipping the widest gaps."""

    def on_or_after(day: int) -> Column:
        if "event_date" in history.columns:
            return col("event_date") >= date_from_unix_date(lit(day))
        return col("timestamp") >= day * DAY_MS

    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1])
    starts = [*days[:1], *(day for _, day in gaps)]
    ends = [*(day for day, _ in gaps), *days[-1:]]
    range_filters = (
        (on_or_after(start) | lit(start == 0))
        & (~on_or_after(end + 1) | lit(end == _LAST_DAY))
        for start, end in zip(starts, ends)
    )
    return reduce(or_, range_filters, lit(False))
