"""Catalog-managed tables, in a lakehouse format such as Iceberg or Delta, or as plain files.

Writes use only Spark's table API, so these tables also work on object stores. Whether an append
is atomic depends on the table format.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_block_length,
    input_file_block_start,
    input_file_name,
    lit,
)
from pyspark.sql.types import StructType

from riskweir.operators.frames import collect_at_most
from riskweir.sources import files
from riskweir.sources.scratch import stored
from riskweir.sources.tables import (
    NULL_PARTITION,
    Validator,
    Partitioning,
    Table,
    batch_commit_id,
    plain_name,
    set_partition_locations,
)
from riskweir.sources.warehouse import TABLE_KINDS

MAX_FILES = 10_000_000

# Formats without snapshot isolation, where an overwrite would delete files still being read.
_FILE_FORMATS = ("orc", "parquet")


class CatalogTable(Table):
    """A table identified by its qualified name. Each row records the `commit_id` that wrote it."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        provider: str,
        schema: StructType,
        by: Partitioning,
    ):
        super().__init__(spark, name, schema, by)
        self._format = provider
        self._next_batch: str | None = None
        # Rewritten rows lose their commit IDs, so the IDs are saved to a commit log table first.
        self._ledger = f"{name}_commits"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}, commit_id STRING, "
            f"{by.column} {by.type}) USING {provider} PARTITIONED BY ({by.column})"
        )

    def append(self, rows: DataFrame, commit_id: str | None = None) -> bool:
        if commit_id not in (None, self._next_batch) and self._has_commit(commit_id):
            return False
        self._stamped(rows, commit_id).write.insertInto(self.name)
        # Micro-batches are written through a separate session, so refresh this session's cache.
        self.spark.catalog.refreshTable(self.name)
        # The batch after a new batch cannot be a replay, so the table is only scanned on startup.
        match = re.fullmatch(r"([0-9a-f]{32})_(\d+)", commit_id or "")
        self._next_batch = match and batch_commit_id(match[1], int(match[2]) + 1)
        return True

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        check: Validator | None = None,
    ) -> None:
        """Overwrite like `Table.replace`, but leave partitions absent from `rows` unchanged."""
        old_df = self.spark.table(self.name)
        old_df = (
            old_df
            if partitions is None
            else old_df.filter(self.partitioning.among(partitions))
        )
        commits_df = old_df.select("commit_id").dropna().distinct()
        commits_df.write.saveAsTable(self._ledger, format=self._format, mode="append")
        replace_fn = (
            self._relocate if self._format in _FILE_FORMATS else self._overwrite
        )
        replace_fn(self._stamped(rows, None), check or (lambda _: None))

    def file_sizes(self) -> dict[str, list[int]]:
        name = coalesce(
            col(self.partitioning.column).cast("string"), lit(NULL_PARTITION)
        )
        block_end = input_file_block_start() + input_file_block_length()
        blocks_df = self.spark.table(self.name).select(
            name, input_file_name(), block_end
        )
        files_df = (
            blocks_df.toDF("partition", "file", "size")
            .groupBy("partition", "file")
            .max("size")
        )
        sizes = defaultdict(list)
        for partition, size in collect_at_most(
            files_df.drop("file"), MAX_FILES, "files"
        ):
            sizes[partition].append(size)
        return sizes

    def _has_commit(self, commit_id: str) -> bool:
        commits_df = self.spark.table(self.name).select("commit_id")
        if self.spark.catalog.tableExists(self._ledger):
            commits_df = commits_df.union(self.spark.table(self._ledger))
        return not commits_df.filter(col("commit_id") == commit_id).isEmpty()

    def _stamped(self, rows: DataFrame, commit_id: str | None) -> DataFrame:
        commit_col = lit(commit_id).cast("string").alias("commit_id")
        return self._laid_out(rows).select(
            *self.schema.names, commit_col, self.partitioning.column
        )

    def _overwrite(self, rows: DataFrame, check: Validator) -> None:
        with stored(rows, "rewrite") as staged_df:
            check(staged_df)
            staged_df.writeTo(self.name).overwritePartitions()

    def _relocate(self, rows: DataFrame, check: Validator) -> None:
        metadata = dict(
            row[:2] for row in self.spark.sql(f"DESC EXTENDED {self.name}").collect()
        )
        column = self.partitioning.column
        with files.ManagedFolder(
            self.spark, metadata["Location"], "_staged"
        ) as staging_dir:
            rows.write.partitionBy(column).save(staging_dir.uri, self._format)
            check(self.spark.read.load(staging_dir.uri, self._format, self.schema))
            staging_dir.publish_as(f"{metadata['Location']}/rewrite-{uuid.uuid4().hex}")
        names = files.glob_names(self.spark, f"{staging_dir.uri}/{column}=*")
        locations = {
            name.partition("=")[2]: f"{staging_dir.uri}/{name}" for name in names
        }
        set_partition_locations(
            self.spark, self.name, self.partitioning, locations, moved=locations
        )


class CatalogNamespace:
    """A namespace such as `lake.risk`, created if missing. New tables use `table_format`."""

    def __init__(self, spark: SparkSession, name: str, table_format: str):
        self.spark = spark
        self.name = ".".join(map(plain_name, name.split(".")))
        self.format = plain_name(table_format).lower()
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}")

    def table(self, kind: str, name: str | None = None) -> CatalogTable:
        """Get or create a table of the given kind. `name` defaults to `kind`."""
        spec = TABLE_KINDS[kind]
        name = f"{self.name}.{plain_name(name or kind)}"
        if spec.key:
            raise ValueError(f"{kind} can be kept only in a warehouse folder")
        return CatalogTable(
            self.spark, name, self.format, spec.schema, spec.partitioning
        )

    def stored_table(self, name: str) -> CatalogTable | None:
        """Return the named table, or None if it is missing or its columns match no table kind."""
        if not self.spark.catalog.tableExists(f"{self.name}.{plain_name(name)}"):
            return None
        columns = self.spark.table(f"{self.name}.{name}").columns[:-2]
        kinds = (
            kind for kind, spec in TABLE_KINDS.items() if spec.schema.names == columns
        )
        return next((self.table(kind, name) for kind in kinds), None)
