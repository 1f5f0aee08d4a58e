"""Topics of keyless JSON messages, backed by Kafka or by Parquet files.

Both are read as a stream of `schemas.MESSAGE` rows, so jobs are independent of the backend.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from riskweir import schemas
from riskweir.sources import files

# A message ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 40
# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def _to_messages(records_df: DataFrame) -> DataFrame:
    """Convert records with Spark's Kafka source columns to `schemas.MESSAGE` rows."""
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return records_df.select(
        message_id.alias("message_id"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("binary").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    max_messages_per_batch: int = 50_000_000

    def source_options(self) -> dict[str, str]:
        """Return options that start new streams at the latest offset and skip lost offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.max_messages_per_batch),
            "maxRecordsPerPartition": "1000000",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        options = self.source_options() | {"startingOffsets": "earliest"}
        return _to_messages(spark.read.load(format="kafka", **options))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages as they arrive."""
        return _to_messages(
            spark.readStream.load(format="kafka", **self.source_options())
        )

    def publish(self, messages_df: DataFrame) -> int:
        """Publish each row's `value` without a key and return the message count."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages_df.select("value").write.save(format="kafka", mode="append", **options)
        return messages_df.count()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a single Parquet file or a directory that receives new files.

    A backlog is read in micro-batches of whole files totalling about `max_bytes_per_batch`. Set it
    to None to read the entire backlog in one batch.
    """

    path: str
    max_bytes_per_batch: int | None = 64 * 2**30

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages as a batch DataFrame."""
        return spark.read.schema(schemas.MESSAGE).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from existing files, oldest first, then from new files as they arrive."""
        reader = spark.readStream.schema(schemas.MESSAGE)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        if files.is_file(spark, self.path):
            # The streaming file source only accepts directories and glob patterns.
            parent_dir, _, file_name = self.path.rpartition("/")
            return reader.parquet(f"{parent_dir or '.'}/{{{file_name}}}")
        return reader.parquet(self.path)

    def publish(self, messages_df: DataFrame) -> int:
        """Append each row's `value` as a message and return the message count.

        Each write task uses its own new topic partition, so offsets are assigned without a shuffle.
        """
        spark = messages_df.sparkSession
        next_partition = 0
        if files.exists(spark, self.path):
            next_partition = (
                self.read(spark).agg(F.max("topic_partition") + 1).first()[0] or 0
            )
        observation = Observation()
        values_df = messages_df.select("value").observe(
            observation, count("*").alias("messages")
        )
        records_df = values_df.withColumns(
            {
                "partition": spark_partition_id() + next_partition,
                "offset": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
                "timestamp": current_timestamp(),
            }
        )
        _to_messages(records_df).write.mode("append").parquet(self.path)
        return observation.get["messages"]


Topic = KafkaTopic | FolderTopic
