"""Emit a stream's events in arrival order, regardless of micro-batch boundaries.

A batch can contain a message while earlier ones, in another partition or file, are still unread.
Messages are therefore buffered in a table until the watermark passes them. The watermark is the
arrival time before which all messages have been read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from riskweir.functions.event_time import HOUR_MS
from riskweir.operators.frames import collect_at_most
from riskweir.sources.tables import BY_ARRIVAL, FolderTable
from riskweir.sources.topics import FolderTopic

# Computes the new watermark from the pending messages (read but not yet emitted) and the previous
# watermark. Watermarks are in epoch microseconds.
WatermarkFn = Callable[[DataFrame, int], int]

_MIN_WATERMARK_US = -(2**55)
_MAX_HOURS = 1_000_000


def _arrival_time_us() -> Column:
    return unix_micros("arrived_at")


def _arrived_since(watermark_us: int) -> Column:
    return col("arrived_at") >= timestamp_micros(lit(watermark_us))


@dataclass(frozen=True)
class PartitionWatermark:
    """Watermark for a topic with ordered partitions: the slowest partition's latest arrival time.

    An idle partition stalls the watermark until its next message.
    """

    n_partitions: int

    def __call__(self, pending: DataFrame, previous_us: int) -> int:
        progress = pending.groupBy("topic_partition").agg(
            F.max(_arrival_time_us()).alias("latest_us")
        )
        n_active, slowest_us = progress.agg(count("*"), F.min("latest_us")).first()
        return slowest_us if n_active >= max(self.n_partitions, 1) else previous_us


class FolderWatermark:
    """Watermark for a folder topic, whose files may contain messages in any order.

    A single scan counts the folder's messages per arrival hour. The watermark is the first arrival
    in the earliest hour not yet fully read. The folder is rescanned once all hours are complete.
    """

    def __init__(self, topic: FolderTopic):
        self._topic = topic
        self._incomplete: list[Row] = []

    def __call__(self, pending: DataFrame, previous_us: int) -> int:
        read_stats = _collect_hourly_stats(pending, previous_us)
        read_counts = {hour.number: hour.size for hour in read_stats}

        def filter_incomplete(hours: list[Row]) -> list[Row]:
            return [
                hour for hour in hours if read_counts.get(hour.number, 0) < hour.size
            ]

        self._incomplete = filter_incomplete(self._incomplete) or filter_incomplete(
            _collect_hourly_stats(self._topic.read(pending.sparkSession), previous_us)
        )
        if self._incomplete:
            return min(hour.first_us for hour in self._incomplete)
        return max((hour.last_us + 1 for hour in read_stats), default=previous_us)


def _collect_hourly_stats(messages: DataFrame, from_us: int) -> list[Row]:
    by_hour = messages.filter(_arrived_since(from_us)).groupBy(
        BY_ARRIVAL.value().alias("number")
    )
    first_us = F.min(_arrival_time_us()).alias("first_us")
    last_us = F.max(_arrival_time_us()).alias("last_us")
    return collect_at_most(
        by_hour.agg(count("*").alias("size"), first_us, last_us), _MAX_HOURS, "hours"
    )


class ArrivalOrderBuffer:
    """Buffers validated messages across batches and emits those the watermark has passed.

    Before emitting anything, each batch commits its buffered messages together with a marker row
    recording its watermark, so a retried batch emits the same messages.
    """

    def __init__(self, buffer_table: FolderTable, watermark_fn: WatermarkFn):
        self._held = buffer_table
        self._horizon = watermark_fn

    def __call__(self, validated: DataFrame, commit_id: str) -> DataFrame:
        self._held.finish_pending()
        is_current_batch = col("batch") == commit_id
        is_marker = col("message_id").isNull()
        watermarks = (
            F.max(when(cond, _arrival_time_us()))
            for cond in (~is_current_batch, is_current_batch)
        )
        previous_us, watermark_us = self._held.read(is_marker).agg(*watermarks).first()
        previous_us = _MIN_WATERMARK_US if previous_us is None else previous_us
        self._held.expire(before=previous_us // (1000 * HOUR_MS))

        incoming = validated.withColumn("batch", lit(commit_id)).to(self._held.schema)
        pending = incoming.union(
            self._held.read(
                _arrived_since(previous_us) & ~is_marker & ~is_current_batch
            )
        )
        if watermark_us is None:
            watermark_us = max(self._horizon(pending, previous_us), previous_us)
            marker = validated.sparkSession.range(1, numPartitions=1).select(
                lit(commit_id).alias("batch"),
                timestamp_micros(lit(watermark_us)).alias("arrived_at"),
            )
            self._held.append(
                incoming.filter(_arrived_since(watermark_us)).unionByName(marker, True),
                commit_id,
            )
        return pending.filter(~_arrived_since(watermark_us)).drop("batch")
