"""Generate candidate duplicate windows by finding anchors that occur more than once.

An anchor is a hashed piece of text that represents a range of window start positions. Both exact
deduplicators choose anchors so that identical windows are guaranteed to share one. They then
verify the candidates and report only the false positives, so that a passage with millions of
copies never has to be joined with those copies.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    collect_list,
    lit,
    struct,
)

from riskweir.llm.kernels.arrays import mix64, find_first_indices, run_starts
from riskweir.llm.kernels.spans import covered_by_windows, read_spans
from riskweir.llm.kernels.text import rebatch_by_size
from riskweir.llm.parcels import (
    Batches,
    Chunks,
    Parcels,
    to_records,
    concat_and_sort_by_key,
)

RANGES_SCHEMA = "key long, start int, end int"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_ANCHOR_DTYPE = np.dtype(
    [("key", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("length", "<i4")]
)
_INDEXED, _PROBE, _HIT = range(3)

# Number of anchor hash bits shuffled in addition to the bucket bits. A hash collision only adds a
# false positive, which is filtered out later.
_BITS_IN_BUCKET = 30


class Anchors(NamedTuple):
    """The anchors of a batch of texts. Those that are not `indexed` only probe the index."""

    hashes: np.ndarray
    indexed: np.ndarray
    rows: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray


def candidate_windows(
    texts: DataFrame,
    extract_anchors: Callable[[pa.Array], Anchors],
    expected_anchors: float,
) -> DataFrame:
    """Return the window start ranges of anchors involved in a hit, as `candidates` per `key`.

    A hit is a pair of equal anchors of which at least one is indexed. Anchors are matched and
    deduplicated within each chunk before the shuffle, so common passages don't cause bucket skew.
    """
    shuffle = Parcels(texts.sparkSession, _ANCHOR_DTYPE, expected_anchors)
    dropped_bits = 64 - shuffle.bits - _BITS_IN_BUCKET

    def emit_anchor_records(batches: Batches) -> Chunks:
        for batch in rebatch_by_size(batches):
            anchors = extract_anchors(batch["text"])
            keys = anchors.hashes >> dropped_bits << dropped_bits
            doc_keys = batch["key"].to_numpy()[anchors.rows]
            records = to_records(
                _ANCHOR_DTYPE, keys, doc_keys, anchors.first_window, anchors.n_windows
            )
            order = np.argsort(keys)
            first_idx, duplicate_idx = _first_and_duplicate_indices(keys[order])
            is_indexed = np.logical_or.reduceat(anchors.indexed[order], first_idx)
            yield _INDEXED, records.take(order[first_idx[is_indexed]])
            yield _PROBE, records.take(order[first_idx[~is_indexed]])
            hits = records.take(order[duplicate_idx])
            hits["key"] = mix64(hits["doc"])
            yield _HIT, concat_and_sort_by_key(hits)

    # Deduplication depends on which rows share a chunk, so task retries need a deterministic order.
    shuffled = shuffle.send(
        texts.select("key", "text").sortWithinPartitions("key"), emit_anchor_records
    )
    hits = _collect_ranges_by_document(
        shuffle.per_bucket(shuffled, _find_anchor_matches, RANGES_SCHEMA), "hits"
    )
    return hits.select(
        "key", arrow_udf(_merge_ranges, SPANS_TYPE)("hits").alias("candidates")
    )


def _merge_ranges(ranges: pa.Array) -> pa.Array:
    return read_spans(ranges).to_lists(len(ranges))


def _first_and_duplicate_indices(
    sorted_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each key, and all indices of keys that occur more than once."""
    first_idx = run_starts(sorted_keys)
    run_lengths = np.diff(first_idx, append=len(sorted_keys))
    return first_idx, np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))


def _find_anchor_matches(bucket: Chunks) -> Batches:
    """Index the bucket's distinct anchors, then stream the probes against it and yield matches."""
    index = np.empty(0, _ANCHOR_DTYPE)
    for kind, records in bucket:
        if kind == _INDEXED:
            records = concat_and_sort_by_key(index, records)
            index, records = map(
                records.take, _first_and_duplicate_indices(records["key"])
            )
        elif kind == _PROBE:
            entries = find_first_indices(index["key"], records["key"])
            matched = np.flatnonzero(entries >= 0)
            records = np.concatenate(
                (records.take(matched), index.take(np.unique(entries[matched])))
            )
        yield build_range_batch(records["doc"], records["start"], records["length"])


def build_range_batch(
    keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.RecordBatch:
    """Build a record batch matching `RANGES_SCHEMA`."""
    columns = [keys, starts.astype(np.int32), (starts + lengths).astype(np.int32)]
    return pa.record_batch(columns, ["key", "start", "end"])


def _collect_ranges_by_document(ranges: DataFrame, output_column: str) -> DataFrame:
    return ranges.groupBy("key").agg(
        collect_list(struct("start", "end")).alias(output_column)
    )


def repeated_spans(
    candidates: DataFrame, false_positives: DataFrame, window_size: int
) -> DataFrame:
    """Return each `key`'s maximal `spans` covered by candidates not in `false_positives`."""

    @arrow_udf(SPANS_TYPE)
    def compute_spans(
        candidate_starts: pa.Array, false_positive_starts: pa.Array
    ) -> pa.Array:
        return covered_by_windows(candidate_starts, false_positive_starts, window_size)

    joined = candidates.join(
        _collect_ranges_by_document(false_positives, "cleared"), "key", "left"
    )
    return joined.select("key", compute_spans("candidates", "cleared").alias("spans"))


def spans_or_empty() -> Column:
    """Return `spans` after a left join with `repeated_spans`, or an empty array if unmatched."""
    return coalesce("spans", array().cast(SPANS_TYPE))


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
