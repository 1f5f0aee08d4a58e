"""Remove long duplicate byte substrings using a depth-limited radix sort of all suffixes.

Suffixes only need to be sorted by their first `min_bytes` bytes: the groups still tied at that
depth are exactly the duplicate windows. The sort starts at the most significant digit and drops a
suffix as soon as it is known to be unique.

1. The leading digit is the minimizer of the suffix's window. Adjacent suffixes share it, so they
   are shuffled as one run. The bytes of a run in a singleton bucket are never shuffled.
2. Bytes are fetched for the remaining runs, and identical runs are deduplicated and counted.
3. Skewed buckets are split recursively by the minimizer of longer substrings.
4. Each task sorts its buckets by the raw bytes, so hash collisions cannot affect the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from riskweir.llm import anchors
from riskweir.llm.anchors import RANGES_SCHEMA, Anchors, build_range_batch
from riskweir.llm.corpus import Corpus, ScratchSpace, keep, text_udf
from riskweir.llm.kernels.arrays import expand_ranges, run_starts, rebatch_by_key
from riskweir.llm.kernels.spans import Spans, read_spans
from riskweir.llm.kernels.suffixes import (
    SuffixRuns,
    bucket_runs,
    find_duplicate_suffixes,
)
from riskweir.llm.kernels.text import TextBytes, rebatch_by_size
from riskweir.llm.parcels import Batches
from riskweir.operators.skew import route_by_key_skew

# Approximate number of distinct runs above which a bucket is split before sorting.
RUNS_PER_BUCKET = 2_000

_RUNS_SCHEMA = "bucket long, text binary, copies long, key long, start long"


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of `min_bytes` UTF-8 bytes.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. Adds:

    - `n_bytes`, `n_removed` and `removed_spans`, the maximal removed ranges as byte offsets;
    - `kept_bytes`, the exact remaining bytes;
    - `clean_text`, the remaining text with partially removed characters dropped.

    Null text is treated as empty and its `clean_text` stays null. Texts shorter than `min_bytes`
    are unchanged, and long texts are searched in full. Duplicate rows otherwise all become empty.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    corpus = Corpus(docs, id=id_column, text=text_column)
    choices = max(min_bytes * 3 // 5, 1)

    def compute_minimizers(texts: pa.Array) -> Anchors:
        text_bytes = TextBytes(texts)
        runs = bucket_runs(text_bytes, min_bytes, choices)
        # Emit a run twice if it may contain an internal repeat, so that it matches itself.
        runs = SuffixRuns(*(np.repeat(column, 1 + runs.recurs) for column in runs))
        indexed = np.ones(len(runs.rows), bool)
        starts = runs.starts - text_bytes.offsets[runs.rows]
        return Anchors(runs.buckets, indexed, runs.rows, starts, runs.n_suffixes)

    with ScratchSpace() as scratch:
        expected_anchors = 2 * corpus.text_bytes() / choices
        candidates = anchors.candidate_windows(
            corpus.rows, compute_minimizers, expected_anchors
        )
        candidates = scratch.store(candidates, "candidates")
        runs = _candidate_runs(corpus.joined(candidates, "inner"), min_bytes, choices)
        unique_ranges = _unique_suffixes(runs, min_bytes, choices, scratch)
        spans = keep(
            anchors.repeated_spans(candidates, unique_ranges, min_bytes),
            "repeated-bytes",
        )

    removed_spans = anchors.spans_or_empty()
    clean_text = text_udf(_remove_character_spans, "string")("text", removed_spans)
    return corpus.result(
        corpus.joined(spans),
        n_bytes=coalesce(octet_length("text"), lit(0)).cast("long"),
        n_removed=anchors.total_length(removed_spans),
        removed_spans=removed_spans,
        kept_bytes=text_udf(_remove_byte_spans, "binary")("text", removed_spans),
        clean_text=when(col("text").isNotNull(), clean_text),
    )


def _candidate_runs(docs: DataFrame, depth: int, choices: int) -> DataFrame:
    """Return runs of candidate suffixes with their bytes, in `_RUNS_SCHEMA`."""

    def fetch_runs(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            texts = TextBytes(batch["text"])
            rows, starts, ends = read_spans(batch["candidates"])
            segments = {
                "text": _slice_bytes(
                    texts, texts.offsets[rows] + starts, ends - starts + depth - 1
                ),
                "copies": np.ones(len(rows), np.int64),
                "key": batch["key"].take(rows),
                "start": starts,
            }
            yield _split_into_runs(pa.record_batch(segments), depth, choices)

    return docs.select("key", "text", "candidates").mapInArrow(fetch_runs, _RUNS_SCHEMA)


def _slice_bytes(texts: TextBytes, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array([texts.data[start:end] for start, end in bounds], pa.binary())


def _split_into_runs(
    segments: pa.RecordBatch, depth: int, choices: int
) -> pa.RecordBatch:
    texts = TextBytes(segments["text"])
    runs = bucket_runs(texts, depth, choices)
    offset_deltas = segments["start"].to_numpy() - texts.offsets[:-1]
    return pa.record_batch(
        {
            "bucket": runs.buckets.view(np.int64),
            "text": _slice_bytes(texts, runs.starts, runs.n_suffixes + depth - 1),
            "copies": segments["copies"].take(runs.rows),
            "key": segments["key"].take(runs.rows),
            "start": runs.starts + offset_deltas[runs.rows],
        }
    )


def _unique_suffixes(
    runs: DataFrame, depth: int, choices: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the suffixes whose first `depth` bytes are unique, in `RANGES_SCHEMA`.

    A duplicated run has no unique suffixes, so positions only matter for runs that occur once.
    """
    position_aggs = [F.min(name).alias(name) for name in ("key", "start")]
    deduped = runs.groupBy("bucket", "text").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )
    deduped = scratch.store(deduped, "runs")
    next_choices = max(choices // 4, 1)

    def sort_buckets(batches: Batches) -> Batches:
        for batch in rebatch_by_key(rebatch_by_size(batches), "bucket"):
            yield _unique_in_buckets(batch, depth)

    def split_buckets(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            yield _split_into_runs(batch, depth, next_choices)

    def sort_and_find_unique(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("bucket").sortWithinPartitions("bucket")
        return sorted_df.mapInArrow(sort_buckets, RANGES_SCHEMA)

    def split_and_recurse(df: DataFrame) -> DataFrame:
        sub_runs = df.mapInArrow(split_buckets, _RUNS_SCHEMA)
        return _unique_suffixes(sub_runs, depth, next_choices, scratch)

    if choices == 1:
        return sort_and_find_unique(deduped)
    return route_by_key_skew(
        deduped, "bucket", RUNS_PER_BUCKET, sort_and_find_unique, split_and_recurse
    )


def _unique_in_buckets(runs: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    texts = TextBytes(runs["text"])
    occurs_once = runs["copies"].to_numpy() == 1
    group_starts = run_starts(runs["bucket"].to_numpy())
    buckets = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(runs))
    )
    needs_check = np.logical_or.reduceat(occurs_once, group_starts)[buckets]
    n_suffixes = np.where(needs_check, np.diff(texts.offsets) - depth + 1, 0)
    rows = np.repeat(np.arange(len(runs)), n_suffixes)
    starts = expand_ranges(texts.offsets[:-1], n_suffixes)

    is_unique = occurs_once[rows]
    is_unique[find_duplicate_suffixes(texts, starts, buckets[rows], depth)] = False
    rows, starts = rows[is_unique], starts[is_unique]
    group_starts = run_starts(rows, starts - np.arange(len(starts)))
    rows = rows[group_starts]
    lengths = np.diff(group_starts, append=len(starts))
    starts = starts[group_starts] - texts.offsets[rows] + runs["start"].to_numpy()[rows]
    return build_range_batch(runs["key"].to_numpy()[rows], starts, lengths)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    text_bytes = TextBytes(texts)
    return text_bytes.without(*read_spans(spans).flat(text_bytes.offsets))


def _remove_character_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    text_bytes = TextBytes(texts)
    is_continuation = np.frombuffer(text_bytes.data + b"\0", np.uint8) >> 6 == 0b10
    is_continuation[text_bytes.offsets] = False
    ranges = read_spans(spans)
    # A UTF-8 character has up to three continuation bytes.
    for _ in range(3):
        starts, ends = ranges.flat(text_bytes.offsets)
        ranges = Spans(
            ranges.rows,
            ranges.starts - is_continuation[starts],
            ranges.ends + is_continuation[ends],
        )
    return text_bytes.without(*ranges.merged().flat(text_bytes.offsets)).view(
        pa.string()
    )
