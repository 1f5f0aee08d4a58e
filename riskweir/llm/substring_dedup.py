"""Deduplicate word sequences using fixed-block anchors, keeping the first occurrence.

Each text is split into blocks of half a window, so every window contains a complete block. Only
these blocks are indexed, and every rolling position probes the index. A duplicate window therefore
matches the block inside its first occurrence.

Both sides of a match are then extended to the full windows around them. Pairwise extension would be
quadratic in the number of copies of a passage, so the windows are instead grouped by their 128-bit
fingerprint and the earliest in each group is kept. The rest are merged into maximal repeated spans.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from riskweir.llm import anchors
from riskweir.llm.anchors import RANGES_SCHEMA, Anchors, build_range_batch
from riskweir.llm.corpus import Corpus, ScratchSpace, keep, text_udf
from riskweir.llm.kernels.arrays import (
    HASH_BASES,
    mix64,
    expand_ranges,
    run_starts,
    window_hashes,
)
from riskweir.llm.kernels.spans import read_spans
from riskweir.llm.kernels.text import (
    BYTES_PER_WORD,
    TextWords,
    rebatch_by_size,
    window_starts,
)
from riskweir.llm.parcels import Batches, Chunks, Parcels, to_records

_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("check", "<u8"), ("doc", "<i8"), ("start", "<i4")]
)


def remove_repeated_words(
    docs: DataFrame,
    *,
    min_words: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that has an earlier occurrence.

    Occurrences are ordered by document ID and then by start position, so the first one is kept.
    Words are compared exactly, ignoring the whitespace between them. Adds these columns:

    - `n_words`, `n_removed` and `removed_spans`, the maximal removed spans as word offsets;
    - `clean_text`, the text without the removed words and their trailing whitespace.

    A null text has no words and its `clean_text` stays null. Texts shorter than `min_words` are
    unchanged, and long texts are searched in full. Among duplicate rows, one keeps its text.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    corpus = Corpus(docs, id=id_column, text=text_column)
    block_size = (min_words + 1) // 2

    def extract_anchors(texts: pa.Array) -> Anchors:
        words = TextWords(texts)
        rows, positions = window_starts(words.offsets, block_size)
        block_starts = positions - words.offsets[rows]
        first_window = np.maximum(block_starts - (min_words - block_size), 0)
        last_window = np.minimum(
            block_starts, (np.diff(words.offsets) - min_words)[rows]
        )
        n_windows = np.maximum(last_window - first_window + 1, 0)
        hashes = window_hashes(words.hashes(), block_size)[positions]
        return Anchors(
            hashes, block_starts % block_size == 0, rows, first_window, n_windows
        )

    with ScratchSpace() as scratch:
        expected_words = corpus.text_bytes() / BYTES_PER_WORD
        candidates = anchors.candidate_windows(
            corpus.rows, extract_anchors, expected_words
        )
        candidates = scratch.store(candidates, "candidates")
        first_occurrences = _first_occurrences(
            corpus.joined(candidates, "inner"), min_words, expected_words
        )
        spans = keep(
            anchors.repeated_spans(candidates, first_occurrences, min_words),
            "repeated-words",
        )

    removed_spans = anchors.spans_or_empty()
    cleaned = text_udf(_remove_word_spans, "n_words long, text string")(
        "text", removed_spans
    )
    return corpus.result(
        corpus.joined(spans),
        n_words=cleaned.n_words,
        n_removed=anchors.total_length(removed_spans),
        removed_spans=removed_spans,
        clean_text=when(col("text").isNotNull(), cleaned.text),
    )


def _first_occurrences(
    texts: DataFrame, window_size: int, expected_windows: float
) -> DataFrame:
    """Return the first occurrence of each distinct candidate window as `RANGES_SCHEMA` rows."""
    parcels = Parcels(texts.sparkSession, _WINDOW_DTYPE, expected_windows)

    def fingerprint_windows(batches: Batches) -> Chunks:
        for batch in rebatch_by_size(batches):
            words = TextWords(batch["text"])
            rows, starts, ends = read_spans(batch["candidates"])
            rows = np.repeat(rows, ends - starts)
            starts = expand_ranges(starts, ends - starts)
            hashes = words.hashes()
            positions = words.offsets[rows] + starts
            keys = window_hashes(hashes, window_size)[positions]
            checksums = window_hashes(mix64(hashes), window_size, HASH_BASES[1])[
                positions
            ]
            doc_keys = batch["key"].to_numpy()[rows]
            yield 0, _deduplicate_windows(
                to_records(_WINDOW_DTYPE, keys, checksums, doc_keys, starts)
            )

    def deduplicate_bucket(bucket: Chunks) -> Batches:
        earliest = np.empty(0, _WINDOW_DTYPE)
        for _, windows in bucket:
            earliest = _deduplicate_windows(np.concatenate((earliest, windows)))
        yield build_range_batch(earliest["doc"], earliest["start"], 1)

    window_parcels = parcels.send(
        texts.select("key", "text", "candidates"), fingerprint_windows
    )
    return parcels.per_bucket(window_parcels, deduplicate_bucket, RANGES_SCHEMA)


def _deduplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Return the earliest window for each fingerprint, sorted by key."""
    windows = windows.take(
        np.lexsort([windows[name] for name in reversed(_WINDOW_DTYPE.names)])
    )
    return windows.take(run_starts(windows["key"], windows["check"]))


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TextWords(texts)
    removed_spans = read_spans(spans)
    span_starts, span_ends = removed_spans.flat(words.offsets)
    byte_starts = np.append(words.starts, len(words.bytes.data))
    byte_ends = np.minimum(
        byte_starts[span_ends], words.bytes.offsets[removed_spans.rows + 1]
    )
    clean_texts = words.bytes.without(byte_starts[span_starts], byte_ends).view(
        pa.string()
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), clean_texts], ["n_words", "text"]
    )
