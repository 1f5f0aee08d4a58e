"""Shared conventions for corpus operators: rows, keys, tokenization and intermediate tables.

An operator takes a table of documents and returns each input row exactly once, with result columns
added. These replace input columns of the same name; all others pass through, regardless of name.
Each row is treated as a separate document, even if its ID is null or the row is a duplicate.
"""

from collections.abc import Callable
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from riskweir.llm.kernels.text import CHUNK_BYTES, chunk_slices
from riskweir.operators.ranks import with_sorted_position, random_key
from riskweir.session import session_settings
from riskweir.sources.scratch import materialize, stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is written to the shared folder.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process one chunk at a time, so larger batches would only occupy off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
}


class Corpus:
    """A table with fixed internal column names, so input and helper columns cannot collide.

    Each keyword maps an internal name to an input column, as in `text="body"`. Passing `id` also
    adds `key`: a unique integer for each row, ordered by ID with nulls last.
    """

    def __init__(self, docs: DataFrame, **columns: str):
        self._outer = docs.columns
        aliases = {self._outer.index(name): alias for alias, name in columns.items()}
        self._inner = [aliases.get(i, f"column_{i}") for i in range(len(self._outer))]
        rows = docs.toDF(*self._inner)
        rows = (
            rows.withColumn("text", col("text").cast("string"))
            if "text" in columns
            else rows
        )
        rows = _with_key(rows) if "id" in columns else rows
        self.rows = _ensure_min_partitions(rows)

    def joined(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join the corpus with `results`, a narrow table that has at most one row per `key`.

        Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids
        sorting the texts.
        """
        return self.rows.join(results.hint("shuffle_hash"), "key", how)

    def result(self, rows: DataFrame, **new_columns: Column) -> DataFrame:
        """Select the input columns of `rows` under their original names, then `new_columns`."""
        name_pairs = zip(self._inner, self._outer, strict=True)
        passthrough = [
            col(internal).alias(name)
            for internal, name in name_pairs
            if name.lower() not in new_columns
        ]
        return rows.select(
            *passthrough, *(value.alias(name) for name, value in new_columns.items())
        )

    def text_bytes(self) -> int:
        """Return the total size of all texts in bytes."""
        return self.rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def _ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition if there are too few non-empty partitions to use the available cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_nonempty = rows.select(spark_partition_id()).distinct().count()
    return rows if 2 * n_nonempty > parallelism else rows.repartition(parallelism)


def _with_key(rows: DataFrame) -> DataFrame:
    """Add `key`, using the IDs if they are unique integers and sorted row numbers otherwise."""
    if isinstance(rows.schema["id"].dataType, IntegralType):
        n_rows, n_ids = rows.agg(count("*"), count_distinct("id")).first()
        if n_rows == n_ids:
            return rows.withColumn("key", col("id").cast("long"))
    row_hash = xxhash64(struct(*rows.columns).cast("string"))
    return with_sorted_position(rows, asc_nulls_last("id"), row_hash).withColumnRenamed(
        "position", "key"
    )


def keep(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows that a result depends on in the shared folder, and read them back."""
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows, purpose)


class ScratchSpace(ExitStack):
    """Context manager for intermediate tables in the shared folder, which are deleted on exit."""

    def store(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Write the rows to an intermediate table and read them back."""
        with session_settings(rows.sparkSession, _STEP_SETTINGS):
            return self.enter_context(stored(rows, purpose))


def extract_words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, as defined by `extract_words`."""
    return size(extract_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), body)[0]


def uniform(seed: int, purpose: str) -> Column:
    """Return a deterministic uniform random value for each `key`, strictly between 0 and 1."""
    return (shiftrightunsigned(random_key("key", seed, purpose), 12) + 0.5) / 2.0**52


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs `kernel` in chunks bounded by its first argument's bytes."""

    @arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in slices]
        )

    return apply_in_chunks
