"""Helpers for running streaming queries and mapping micro-batches to table commits."""

import time
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskweir.session import session_settings
from riskweir.sources.tables import Table, batch_commit_id

DEFAULT_TRIGGER_SECONDS = 10

_POLL_SECONDS = 0.2
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a single streaming query.

    The query runs a micro-batch every `trigger_seconds` until stopped. If None, it processes the
    currently available data and then terminates.
    """

    checkpoint: str
    trigger_seconds: int | None = DEFAULT_TRIGGER_SECONDS

    def for_part(self, name: str) -> Self:
        """Return settings for one of a job's queries, with a checkpoint nested under the job's."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def writer_of(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint location and trigger."""
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.trigger_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.trigger_seconds} seconds")


def start_foreach_batch(
    df: DataFrame,
    settings: StreamSettings,
    write_fn: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream and call `write_fn(batch, commit_id)` for each micro-batch.

    Commit ids are stable across retries and unique across checkpoints.
    """
    stream_id: Future[str] = Future()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_fn(batch, batch_commit_id(stream_id.result(), batch_id))

    query = (
        settings.writer_of(df).outputMode(output_mode).foreachBatch(write_batch).start()
    )
    stream_id.set_result(query.id.replace("-", ""))
    return query


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured."""
    return session_settings(
        spark,
        (
            _ROCKSDB_CONF
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
            else {}
        ),
    )


def start_aggregation(
    totals: DataFrame, table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Start a streaming aggregation and write each batch's updated groups to the table."""

    def write_batch(updates: DataFrame, commit_id: str) -> None:
        if not table.append(updates, commit_id):
            # The batch is already committed, but it must still execute for the state to advance.
            updates.write.format("noop").mode("append").save()

    return start_foreach_batch(totals, settings, write_batch, "update")


def process_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all data currently in its topics."""
    # The first call can return early because of a source poll that was already in progress.
    query.processAllAvailable()
    query.processAllAvailable()


def await_streams(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. A failure in any query, or an interrupt, stops them all."""
    try:
        while any(q.isActive for q in queries) and not any(
            q.exception() for q in queries
        ):
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()
