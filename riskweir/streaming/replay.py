"""Replay stored messages to a stream in batches."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskweir.sources.scratch import scratch_folder
from riskweir.sources.topics import FolderTopic


def replay_in_batches(
    messages: DataFrame, count: int, batch_index: Column | None = None
) -> Iterator[FolderTopic]:
    """Yield the same topic `count` times, adding the next batch of messages each time.

    `batch_index` assigns each message to a zero-based batch and defaults to a hash of the message
    id. Messages are copied once, without a shuffle or sort.
    """
    batch_index = (
        pmod(xxhash64("message_id"), lit(count)) if batch_index is None else batch_index
    )
    with scratch_folder(messages.sparkSession, "replay") as folder:
        messages.withColumn("delivery", batch_index).write.partitionBy(
            "delivery"
        ).parquet(folder.uri)
        for index in range(count):
            folder.rename_child(f"delivery={index}", f"delivered-{index}")
            yield FolderTopic(f"{folder.uri}/delivered-*")
