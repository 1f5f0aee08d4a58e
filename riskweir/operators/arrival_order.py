"""Compute trailing totals over only the rows that have arrived, as a streaming consumer would.

Rows for a non-skewed user are processed in a single task, in arrival order. Rows for a skewed user
are range-partitioned by arrival into evenly sized chunks, and totals within each chunk are computed
the same way. All rows in the history and in earlier chunks have already arrived, so their
contribution depends only on event time, as in a batch job.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from riskweir import schemas
from riskweir.functions.event_time import DAY_MS, HOUR_MS
from riskweir.kernels.range_sums import trailing_window_sums, rebatch_by_key
from riskweir.operators.skew import route_by_key_skew
from riskweir.operators.trailing import TOTAL_COLUMNS, totals_by_hour_slices
from riskweir.sources.scratch import stored

# A task can process this many rows for one user in a few seconds.
ROWS_PER_CHUNK = 500_000

_SORT_COLUMNS = ("user_id", "arrived_at", "message_id")
_TOTALS_SCHEMA = schemas.struct(
    count_1h=schemas.LONG, count_24h=schemas.LONG, amount_24h=schemas.DOUBLE
)


@contextmanager
def totals_in_arrival_order(
    messages: DataFrame, history: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield messages with trailing totals over each message, earlier arrivals and all of `history`.

    Every row requires a `user_id`, a `timestamp` and an `amount`. A history row may aggregate
    `n_events` events, with their total amount. The result is only valid inside the `with` block.
    """
    # History rows have a null arrival time, so they sort first.
    events = messages.withColumn("n_events", lit(None).cast("long"))
    events = (
        events
        if history is None
        else events.unionByName(history, allowMissingColumns=True)
    )
    events = events.fillna(1, "n_events")
    with ExitStack() as stack:

        def sum_by_user(rows: DataFrame) -> DataFrame:
            return _with_partition_totals(rows.repartition("user_id"))

        def sum_by_chunk(rows: DataFrame) -> DataFrame:
            new_rows = rows.filter(_is_message())
            history_rows = rows.filter(~_is_message())
            chunks = new_rows.repartitionByRange(
                new_rows.count() // ROWS_PER_CHUNK + 1, *_SORT_COLUMNS
            )
            chunks = _with_partition_totals(chunks).withColumn(
                "chunk", spark_partition_id()
            )
            return _add_prior_totals(
                stack.enter_context(stored(chunks, "chunks")), history_rows
            )

        totals = route_by_key_skew(
            events, "user_id", ROWS_PER_CHUNK, light=sum_by_user, heavy=sum_by_chunk
        )
        yield totals.filter(_is_message()).drop("n_events")


def _is_message() -> Column:
    return col("message_id").isNotNull()


def _with_partition_totals(rows: DataFrame) -> DataFrame:
    column_names = _TOTALS_SCHEMA.names
    window_sizes_ms = (HOUR_MS, DAY_MS)

    def add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "user_id"):
            user_codes = (
                table["user_id"].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            columns = (
                table[name].to_numpy() for name in ("timestamp", "n_events", "amount")
            )
            counts, amounts = trailing_window_sums(
                user_codes, *columns, window_sizes_ms
            )
            for name, values in zip(column_names, (*counts, amounts[-1])):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches()

    sorted_rows = rows.sortWithinPartitions(*_SORT_COLUMNS)
    return sorted_rows.mapInArrow(
        add_totals, schemas.struct(rows.schema, _TOTALS_SCHEMA)
    )


def _add_prior_totals(chunks: DataFrame, history: DataFrame) -> DataFrame:
    """Add the contributions from the history and earlier chunks to each message's totals."""
    query_rows = chunks.select("user_id", "timestamp", "message_id")
    with_history = query_rows.unionByName(history.select(schemas.USER_HOUR.names), True)
    spans = _pair_with_earlier_chunks(chunks).unionByName(
        with_history.withColumn("span", lit(0))
    )
    prior_totals = (
        totals_by_hour_slices(spans, ("user_id", "span"), col("n_events"))
        .filter(_is_message() & (col("count_24h") > 0))
        .groupBy("message_id")
        .agg(struct(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS)).alias("seen"))
    )
    totals = {
        name: col(name) + coalesce(f"seen.{name}", lit(0)) for name in TOTAL_COLUMNS
    }
    return (
        chunks.join(prior_totals, "message_id", "left")
        .withColumns(totals)
        .drop("seen", "chunk")
    )


def _pair_with_earlier_chunks(chunks: DataFrame) -> DataFrame:
    """Replicate rows into groups that pair each chunk with every earlier chunk exactly once.

    A user's chunks are recursively split in half. Within each `span`, rows in the first half
    contribute their `amount`, and rows in the second half keep their `message_id` to query the
    totals. For c chunks, this needs log2(c) copies of each row instead of one per later chunk.
    """
    # One row per skewed user. AQE broadcasts this once it knows the size at runtime.
    chunk_trees = chunks.groupBy("user_id").agg(
        F.min("chunk").alias("first_chunk"),
        expr("length(bin(max(chunk) - min(chunk)))").alias("height"),
    )
    leaf_index_sql = "shiftleft(1, height) + chunk - first_chunk"
    is_query = col("half") % 2 == 1
    return (
        chunks.join(chunk_trees, "user_id")
        .withColumn("level", explode(sequence(lit(0), col("height") - 1)))
        .withColumn("half", expr(f"shiftright({leaf_index_sql}, level)"))
        .select(
            "user_id",
            "timestamp",
            "n_events",
            shiftright("half", 1).alias("span"),
            when(~is_query, col("amount")).alias("amount"),
            when(is_query, col("message_id")).alias("message_id"),
        )
        .dropna(how="all", subset=["amount", "message_id"])
    )
