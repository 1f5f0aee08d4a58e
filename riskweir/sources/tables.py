"""Named Parquet tables whose writes are safe across job interruptions, retries and reruns.

Plain Parquet has no transactions, so commits use renames. Data is written to a staging directory
and committed by renaming it to `_pending/<commit id>`. The files are then moved into their
partitions; if the writer is interrupted, the next writer completes the move. Rewriting a partition
creates a new generation and updates its catalog location, so readers see either the old rows or
the new ones:

    <table>/event_date=2024-03-04/generation=0/part-*.parquet
    <table>/_commits/<commit id>

Like streaming checkpoints, this requires atomic directory renames and a single writer per table.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, unix_millis
from pyspark.sql.types import StructType

from riskweir.functions.event_time import epoch_hour, utc_date
from riskweir.sources import files

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of commits at which a partition of a job's internal table becomes eligible for compaction.
FOLD_AFTER_COMMITS = 64

Validator = Callable[[DataFrame], None]


def plain_name(name: str) -> str:
    """Validate that `name` is safe to use in paths and SQL, and return it."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores")
    return name


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def batch_commit_id(stream_id: str, batch_id: int) -> str:
    """Return the commit ID for a streaming micro-batch."""
    return f"{stream_id}_{batch_id:09d}"


class Partitioning(NamedTuple):
    """A partition column and the expression that derives it. Partitions are named by value."""

    column: str
    type: str
    value: Callable[[], Column]

    def among(self, partitions: Collection[str]) -> Column:
        """Return a filter on the given partitions that allows partition pruning."""
        column = col(self.column)
        values = [
            lit(name).cast(self.type) for name in partitions if name != NULL_PARTITION
        ]
        return column.isin(values) | (
            column.isNull() & lit(NULL_PARTITION in partitions)
        )

    def clause(self, partition: str) -> str:
        """Return the SQL PARTITION clause for a partition."""
        value = "NULL" if partition == NULL_PARTITION else quote_sql_string(partition)
        return f"PARTITION ({self.column} = {value})"


SINGLE_PARTITION = Partitioning("part", "INT", lambda: lit(0))
BY_DATE = Partitioning("event_date", "DATE", lambda: utc_date("timestamp"))
BY_HOUR = Partitioning("event_hour", "BIGINT", lambda: epoch_hour("timestamp"))
BY_ARRIVAL = Partitioning(
    "arrival_hour", "BIGINT", lambda: epoch_hour(unix_millis("arrived_at"))
)


class Table(ABC):
    """Table interface used by jobs. Opening a table creates it if missing and modifies no rows."""

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, by: Partitioning
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partitioning = by

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current rows by table name. `where` may reference the partition column."""
        df = self.spark.table(self.name)
        return (df if where is None else df.filter(where)).select(self.schema.names)

    @abstractmethod
    def append(self, rows: DataFrame, commit_id: str | None = None) -> bool:
        """Append `rows` and return True, or skip and return False if `commit_id` already exists."""

    @abstractmethod
    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        check: Validator | None = None,
    ) -> None:
        """Overwrite the given partitions (default: all) with `rows`, which may derive from them.

        `check` validates the staged rows and may raise to abort. The old files are retained.
        """

    @abstractmethod
    def file_sizes(self) -> dict[str, list[int]]:
        """Return the sizes in bytes of the current data files, grouped by partition."""

    def finish_pending(self) -> None:
        """Complete any write that was interrupted after it committed."""

    def missing(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` is not already in the table."""
        return rows.join(self.read().select(key).distinct(), key, "left_anti")

    def insert_missing(self, rows: DataFrame, key: str) -> None:
        """Insert the rows whose `key` is not already in the table."""
        self.append(self.missing(rows, key))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the table schema and add the partition column.

        The rebalance hint coalesces small partitions into one task and splits large ones.
        """
        by = self.partitioning
        rows = (
            rows.select(self.schema.names)
            .to(self.schema)
            .withColumn(by.column, by.value())
        )
        return rows if by is SINGLE_PARTITION else rows.hint("rebalance", by.column)


class FolderTable(Table):
    """A directory-backed table that any session can open without a metastore."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        by: Partitioning,
    ):
        super().__init__(spark, name, schema, by)
        self.location = location
        self._backing = f"{name}_files"
        self._own: dict[str, list[files.ManagedFolder]] = defaultdict(list)
        files.make_folder(spark, location)
        is_registered = spark.catalog.tableExists(self._backing)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._backing} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({by.column} {by.type}) LOCATION {quote_sql_string(location)}"
        )
        self._point_at(self._generations(), may_have_moved=is_registered)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {self._current_rows()}")

    def has_commit(self, commit_id: str) -> bool:
        """Return True if a pending or completed commit has this ID."""
        pattern = f"{self.location}/{{_pending,_commits}}/{plain_name(commit_id)}"
        return bool(files.glob_names(self.spark, pattern))

    def append(self, rows: DataFrame, commit_id: str | None = None) -> bool:
        self.finish_pending()
        commit_id = commit_id or uuid.uuid4().hex
        if self.has_commit(commit_id):
            return False
        with files.ManagedFolder(self.spark, self.location, "_staged") as staging_dir:
            self._write(rows, staging_dir, generation=0)
            self._commit(staging_dir, commit_id)
        return True

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        check: Validator | None = None,
    ) -> None:
        self.finish_pending()
        old_files = self._files(partitions)
        generation = max(self._generations().values(), default=0) + 1
        with files.ManagedFolder(self.spark, self.location, "_staged") as staging_dir:
            self._write(rows, staging_dir, generation)
            for partition in old_files:
                files.make_folder(
                    self.spark, self._folder(staging_dir.uri, partition, generation)
                )
            if check:
                check(self.spark.read.schema(self.schema).parquet(staging_dir.uri))
            if self._files(partitions) != old_files:
                raise RuntimeError(
                    f"{self.name} was appended to by another job; try again"
                )
            self._commit(staging_dir, f"rewrite_{uuid.uuid4().hex}")

    def file_sizes(self) -> dict[str, list[int]]:
        return {
            partition: [*sizes.values()] for partition, sizes in self._files().items()
        }

    def partitions(self) -> list[str]:
        """Return the names of the partitions that have been written to."""
        return list(self._generations())

    def crowded_partitions(self) -> list[str]:
        """Return the partitions that need compaction.

        A partition qualifies if it has at least `FOLD_AFTER_COMMITS` commits and none of them holds
        more than two thirds of its bytes. This limits write amplification to a few rewrites per
        row, regardless of table size.
        """
        to_compact = []
        for partition, sizes in self._files().items():
            bytes_by_commit = defaultdict(int)
            for name, size in sizes.items():
                # Spark's output file names include the ID of the write job.
                bytes_by_commit[name.split("-")[2]] += size
            has_enough_commits = len(bytes_by_commit) >= FOLD_AFTER_COMMITS
            if has_enough_commits and 3 * max(bytes_by_commit.values()) <= 2 * sum(
                sizes.values()
            ):
                to_compact.append(partition)
        return to_compact

    def expire(self, before: int) -> None:
        """Drop partitions with values below `before`, moving other runs' files to `_expired`."""
        for partition in [value for value in self.partitions() if int(value) < before]:
            clause = self.partitioning.clause(partition)
            self.spark.sql(f"ALTER TABLE {self._backing} DROP IF EXISTS {clause}")
            for owned_dir in self._own.pop(partition, ()):
                owned_dir.remove()
            name = f"{self.partitioning.column}={partition}"
            if files.exists(self.spark, f"{self.location}/{name}"):
                expired_path = f"{self.location}/_expired/{name}-{uuid.uuid4().hex}"
                files.move(self.spark, f"{self.location}/{name}", expired_path)

    def drop_own_old_generations(self) -> None:
        """Delete generations written by this instance, keeping the latest two per partition."""
        for owned_dirs in self._own.values():
            for stale_dir in [d for d in owned_dirs if "/generation=" in d.uri][:-2]:
                owned_dirs.remove(stale_dir)
                stale_dir.remove()

    def finish_pending(self) -> None:
        for commit_id in files.glob_names(self.spark, f"{self.location}/_pending/*"):
            self._move_in(commit_id)

    def _current_rows(self) -> str:
        columns = (
            f"* EXCEPT ({SINGLE_PARTITION.column})"
            if self.partitioning is SINGLE_PARTITION
            else "*"
        )
        return f"SELECT {columns} FROM {self._backing}"

    def _folder(self, root: str, partition: str, generation: int | str) -> str:
        return f"{root}/{self.partitioning.column}={partition}/generation={generation}"

    def _generations(
        self, root: str | None = None, partition: str = "*"
    ) -> dict[str, int]:
        """Return the latest generation of each partition."""
        paths = files.glob_sizes(
            self.spark, self._folder(root or self.location, partition, "*")
        )
        pairs = (
            [name.partition("=")[2] for name in path.split("/")[-2:]] for path in paths
        )
        return dict(
            sorted((partition, int(generation)) for partition, generation in pairs)
        )

    def _files(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, dict[str, int]]:
        """Return the name and size of each current data file, grouped by partition."""
        partition_files = {}
        for partition, generation in self._generations().items():
            if partitions is None or partition in partitions:
                pattern = (
                    f"{self._folder(self.location, partition, generation)}/*.parquet"
                )
                sizes = files.glob_sizes(self.spark, pattern).items()
                partition_files[partition] = {
                    path.rpartition("/")[2]: size for path, size in sizes
                }
        return partition_files

    def _write(
        self, rows: DataFrame, staging_dir: files.ManagedFolder, generation: int
    ) -> None:
        rows = self._laid_out(rows).withColumn("generation", lit(generation))
        rows.write.partitionBy(self.partitioning.column, "generation").parquet(
            staging_dir.uri
        )

    def _commit(self, staging_dir: files.ManagedFolder, commit_id: str) -> None:
        staging_dir.publish_as(f"{self.location}/_pending/{commit_id}")
        self._move_in(commit_id, staging_dir)

    def _move_in(
        self, commit_id: str, owned_dir: files.ManagedFolder | None = None
    ) -> None:
        """Apply a pending commit. Safe to retry after an interruption at any point."""
        pending_dir = f"{self.location}/_pending/{commit_id}"
        generations = {}
        for partition, generation in self._generations(pending_dir).items():
            previous_generation = self._generations(partition=partition).get(partition)
            generations[partition] = generation or previous_generation or 0
            source = self._folder(pending_dir, partition, generation)
            target = self._folder(self.location, partition, generations[partition])
            if previous_generation is None:
                source = source.rpartition("/")[0]
                target = target.rpartition("/")[0]
            if previous_generation == generations[partition]:
                for name in files.glob_names(self.spark, f"{source}/*.parquet"):
                    files.move(self.spark, f"{source}/{name}", f"{target}/{name}")
            elif owned_dir:
                self._own[partition].append(owned_dir.move_out(source, target))
            else:
                files.move(self.spark, source, target)
        self._point_at(
            generations if owned_dir else self._generations(),
            commit_id.startswith("rewrite_"),
        )
        files.move(self.spark, pending_dir, f"{self.location}/_commits/{commit_id}")

    def _point_at(self, generations: dict[str, int], may_have_moved: bool) -> None:
        locations = {
            p: self._folder(self.location, p, gen) for p, gen in generations.items()
        }
        moved = [p for p, gen in generations.items() if gen and may_have_moved]
        set_partition_locations(
            self.spark, self._backing, self.partitioning, locations, moved
        )


def set_partition_locations(
    spark: SparkSession,
    table: str,
    by: Partitioning,
    places: dict[str, str],
    moved: Iterable[str],
) -> None:
    """Register new partitions in the catalog and update the locations of those in `moved`."""
    if places:
        clauses = (
            f"{by.clause(p)} LOCATION {quote_sql_string(path)}"
            for p, path in places.items()
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")
    for p in moved:
        spark.sql(
            f"ALTER TABLE {table} {by.clause(p)} SET LOCATION {quote_sql_string(places[p])}"
        )
    spark.catalog.refreshTable(table)


class KeyedTable(FolderTable):
    """A merge-on-read table with one current row per key, where appends act as upserts.

    Only new rows are written. The table's view deduplicates by key, keeping the row with the
    highest `order` value and breaking ties on the other columns. Periodic compaction removes
    superseded rows to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        key: Sequence[str],
        order: str,
    ):
        self._key, self._order = key, order
        super().__init__(spark, name, location, schema, SINGLE_PARTITION)

    def append(self, rows: DataFrame, commit_id: str | None = None) -> bool:
        appended = super().append(rows, commit_id)
        if self.crowded_partitions():
            self.replace(self.read())
            self.drop_own_old_generations()
        return appended

    def latest(self, rows: DataFrame) -> DataFrame:
        """Deduplicate `rows` by key as the table's view does. Requires the table's columns."""
        return rows.groupBy(*self._key).agg(expr(self._greatest())).select("greatest.*")

    def _greatest(self) -> str:
        row_struct = f"struct({', '.join(self.schema.names)}) AS content"
        return f"max(struct({self._order}, {row_struct})).content AS greatest"

    def _current_rows(self) -> str:
        key_cols = ", ".join(self._key)
        columns = (
            name if name in self._key else f"greatest.{name}"
            for name in self.schema.names
        )
        subquery = f"SELECT {key_cols}, {self._greatest()} FROM {self._backing} GROUP BY {key_cols}"
        return f"SELECT {', '.join(columns)} FROM ({subquery})"
