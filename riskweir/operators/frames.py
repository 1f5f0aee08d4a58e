"""General DataFrame helpers for bounded collects and execution control."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small number of in-memory rows."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising `ValueError` instead of truncating if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def collect_arrow_at_most(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Like `collect_at_most`, but return an Arrow table."""
    table = rows.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(f"more than {limit} {description}")
    return table


def with_pushdown_barrier(rows: DataFrame, *expensive_cols: str) -> DataFrame:
    """Ensure the named columns are evaluated once per row, and move them to the end.

    Predicate pushdown inlines the expression of each column a filter references, so a JSON parse
    or model call would run once per reference. Emitting the columns from a generator prevents this.
    """
    other_cols = [
        _quote_identifier(name) for name in rows.columns if name not in expensive_cols
    ]
    return rows.select(*other_cols, inline(array(struct(*expensive_cols))))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def repartition_if_needed(rows: DataFrame, by_size: bool = False) -> DataFrame:
    """Repartition before expensive per-row work if the input would leave most cores idle.

    Large inputs already have more splits than cores and are not shuffled. With `by_size`, adaptive
    query execution picks the number of tasks, so a small input stays in a single task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * rows.rdd.getNumPartitions() > cores:
        return rows
    return rows.hint("rebalance") if by_size else rows.repartition(cores)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in parallel threads to keep executors busy between jobs."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
