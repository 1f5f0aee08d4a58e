"""Recent event history per user, persisted across micro-batches.

Keyed streaming state would store a hot user's entire history in one value and route all of that
user's messages through one task. Instead, the history is stored in two tables partitioned by event
hour: raw events and per-user hourly totals. A batch reads raw events only for the hours in which
its windows start or end, and totals for the hours in between.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis

from riskweir.functions.event_time import (
    DAY_MS,
    HOUR_MS,
    epoch_hour,
    hour_start,
    is_on_time,
)
from riskweir.operators.arrival_order import totals_in_arrival_order
from riskweir.operators.event_features import features_from_totals
from riskweir.operators.frames import collect_at_most, run_concurrently
from riskweir.operators.trailing import history_near, with_single_row_totals
from riskweir.sources.tables import BY_HOUR, FolderTable

# One day of allowed lateness plus a one-day lookback window.
RETENTION_MS = 2 * DAY_MS

# Exceeds the number of hours between 1970 and 2100.
_MAX_HOURS = 2_000_000


class LiveFeatures:
    """Computes features from each event and the same user's previously arrived events.

    Batches must be in arrival order, as emitted by `ArrivalOrderBuffer`. Messages that are not on
    time or have no user id neither use nor update the history.
    """

    def __init__(self, events: FolderTable, hourly_totals: FolderTable):
        self._events = events
        self._totals = hourly_totals

    @contextmanager
    def __call__(self, events: DataFrame, commit_id: str) -> Iterator[DataFrame]:
        is_tracked = col("user_id").isNotNull() & is_on_time()
        tracked = events.filter(is_tracked)
        untracked = with_single_row_totals(events.filter(~is_tracked))
        by_hour = tracked.groupBy(epoch_hour("timestamp")).agg(
            F.min(unix_millis("arrived_at"))
        )
        first_arrivals = dict(collect_at_most(by_hour, _MAX_HOURS, "event hours"))
        if not first_arrivals:
            yield features_from_totals(untracked)
            return

        self._tidy(min(first_arrivals.values()))
        history = self._earlier(tracked, set(first_arrivals))
        with totals_in_arrival_order(tracked, history) as totals:
            yield features_from_totals(totals.unionByName(untracked))

        # Update the history only after the output is committed, so a batch that still has to be
        # written never finds its own events in the history.
        is_retained = epoch_hour("timestamp") >= _earliest_window_hour(
            max(first_arrivals.values())
        )
        retained = tracked.filter(is_retained).withColumn("n_events", lit(1))
        run_concurrently(
            events.sparkSession,
            partial(self._events.append, retained, commit_id),
            partial(self._totals.append, _aggregate_by_hour(retained), commit_id),
        )

    def _earlier(self, events: DataFrame, hours: set[int]) -> DataFrame | None:
        """Read the history in these events' windows. Full hours are pre-aggregated, with `n_events`."""
        stored_hours = set(map(int, self._events.partitions()))
        boundary_hours = stored_hours & {
            hour - lag for hour in hours for lag in (0, 1, 24)
        }
        interior_hours = (
            stored_hours
            & {hour - lag for hour in hours for lag in range(2, 24)} - boundary_hours
        )
        if not boundary_hours | interior_hours:
            return None
        raw_events, hourly_totals = (
            table.read(col(BY_HOUR.column).isin(list(partitions)))
            for table, partitions in (
                (self._events, boundary_hours),
                (self._totals, interior_hours),
            )
        )
        return history_near(
            hourly_totals.unionByName(raw_events, allowMissingColumns=True), events
        )

    def _tidy(self, first_arrival_ms: int) -> None:
        """Expire partitions past the retention period and compact those with many commits."""
        for table, compact in (
            (self._events, lambda rows: rows),
            (self._totals, _aggregate_by_hour),
        ):
            table.finish_pending()
            table.expire(before=_earliest_window_hour(first_arrival_ms))
            if fragmented := table.crowded_partitions():
                table.replace(
                    compact(table.read(BY_HOUR.among(fragmented))), fragmented
                )
                table.drop_own_old_generations()


def _earliest_window_hour(arrival_ms: int) -> int:
    """Return the earliest event hour in the windows of messages arriving at or after `arrival_ms`."""
    return (arrival_ms - RETENTION_MS) // HOUR_MS


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    by_hour = rows.groupBy("user_id", hour_start("timestamp").alias("timestamp"))
    return by_hour.agg(
        F.sum("amount").alias("amount"), F.sum("n_events").alias("n_events")
    )
