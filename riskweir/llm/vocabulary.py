"""Encode texts as 32-bit token IDs, so they are tokenized only once and are cheap to shuffle.

The vocabulary grows with the corpus, so it stays in a distributed table. Each block of texts emits
lookup requests for its distinct words, and the resulting token IDs are shuffled back to the block.
"""

from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, isnotnull, isnull, when

from riskweir.llm.corpus import ScratchSpace, keep
from riskweir.llm.kernels.arrays import distinct, lengths_to_offsets, run_starts
from riskweir.llm.kernels.context_tree import lookup_counts
from riskweir.llm.kernels.text import (
    CHUNK_BYTES,
    TextBytes,
    TextWords,
    chunk_slices,
    rebatch_by_size,
)
from riskweir.llm.parcels import (
    Batches,
    Chunks,
    Parcels,
    Route,
    Router,
    to_records,
    concat_records,
)
from riskweir.operators.ranks import with_sorted_position

_END_TOKEN_HASH = 0x5DEECE66D1234567
_BLOCK_BYTES = 4 * CHUNK_BYTES
_WORDS_PER_ROW = 256

_ENTRIES, _QUESTIONS = range(2)
_ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("number", "<u4")])
_LOOKUP_REQUEST_DTYPE = np.dtype(
    [("hash", "<u8"), ("count", "<u4"), ("block", "<i8"), ("slot", "<u4")]
)
_ROUTES = {
    _ENTRIES: Route(_ENTRY_DTYPE, itemgetter("hash")),
    _QUESTIONS: Route(_LOOKUP_REQUEST_DTYPE, itemgetter("hash")),
}
_BLOCKS_SCHEMA = "block long, key long, text binary"


class Vocabulary(NamedTuple):
    """Packed entries for all tokens, with IDs from 1 by descending frequency. ID 0 means unknown.

    Frequencies are run-length encoded: all IDs from `steps[i]` up to the next step have frequency
    `counts[i]`. A corpus of n tokens has at most sqrt(2n) distinct counts. `end` is the ID of the
    end-of-text token.
    """

    entries: DataFrame
    router: Router
    steps: np.ndarray
    counts: np.ndarray
    end: int

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the corpus."""
        return int(np.diff(self.steps) @ self.counts[:-1])


def unpack_token_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs of encoded texts and each text's offset into them."""
    text_bytes = TextBytes(texts)
    return np.frombuffer(text_bytes.data, np.uint32), text_bytes.offsets // 4


def split_into_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize texts and dictionary-encode them per block.

    Tokens are ASCII-lowercased words followed by an end-of-text token. Rows with a null `key` hold
    the dictionaries. Blocks depend on the partitioning, so materialize the result before using it.
    """

    def tokenize_partition(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch_by_size(batches, _BLOCK_BYTES), first_block_id
        ):
            chunks = [
                _hash_tokens(batch["text"][chunk])
                for chunk in chunk_slices(batch["text"])
            ]
            hashes, lengths = map(np.concatenate, zip(*chunks))
            hashes, slots = distinct(hashes)
            yield _build_block_batch(
                np.full(len(batch), block_id),
                slots,
                lengths_to_offsets(lengths),
                batch["key"],
            )
            requests = to_records(
                _LOOKUP_REQUEST_DTYPE,
                hashes,
                np.bincount(slots),
                block_id,
                np.arange(len(hashes)),
            )
            starts = np.arange(0, len(requests), _WORDS_PER_ROW)
            yield _build_block_batch(
                np.full(len(starts), block_id),
                requests,
                np.append(starts, len(requests)),
            )

    return texts.select("key", "text").mapInArrow(tokenize_partition, _BLOCKS_SCHEMA)


def fit_vocabulary(blocks: DataFrame) -> Vocabulary:
    """Count the tokens in all blocks and assign IDs by descending frequency."""

    def sum_counts(bucket: Chunks) -> Batches:
        hashes = np.empty(0, np.uint64)
        counts = np.empty(0)
        for _, words in bucket:
            hashes, inverse_indices = distinct(np.append(hashes, words["hash"]))
            counts = np.bincount(inverse_indices, np.append(counts, words["count"]))
        yield pa.record_batch(
            {"hash": hashes.view(np.int64), "count": counts.astype(np.int64)}
        )

    def build_entries(batches: Batches) -> Chunks:
        for batch in batches:
            hashes, token_ids = (column.to_numpy() for column in batch.columns)
            yield _ENTRIES, to_records(_ENTRY_DTYPE, hashes.view(np.uint64), token_ids)

    estimated_requests = blocks.filter(isnull("key")).count() * _WORDS_PER_ROW
    router = Router(
        Parcels(blocks.sparkSession, _LOOKUP_REQUEST_DTYPE, estimated_requests), _ROUTES
    )
    with ScratchSpace() as scratch:
        words = router.per_bucket(
            _build_lookup_requests(blocks, router), sum_counts, "hash long, count long"
        )
        words = with_sorted_position(
            scratch.store(words, "words"), desc("count"), col("hash")
        )
        words = words.withColumn("number", col("position") + 1)
        end_token_id = F.max(
            when(col("hash") == _END_TOKEN_HASH, col("number")).otherwise(0)
        )
        steps = (
            words.groupBy("count")
            .agg(F.max("number").alias("last"), end_token_id)
            .toArrow()
        )
        counts, last_ids, end_token_ids = (
            column.to_numpy() for column in steps.sort_by("last").columns
        )
        if last_ids.max(initial=0) >= np.iinfo(np.uint32).max:
            raise ValueError("too many distinct words for 32-bit numbers")
        entries = keep(
            router.send(words.select("hash", "number"), build_entries), "vocabulary"
        )
    steps = np.append([0, 1], last_ids + 1).astype(np.uint32)
    return Vocabulary(
        entries, router, steps, np.pad(counts, 1), int(end_token_ids.max(initial=0))
    )


def encode_texts(
    blocks: DataFrame, vocabulary: Vocabulary, scratch: ScratchSpace
) -> DataFrame:
    """Return each text's `key` and its packed token IDs as `text`, read by `unpack_token_ids`."""

    def lookup_token_ids(bucket: Chunks) -> Batches:
        entries = np.empty(0, _ENTRY_DTYPE)
        for kind, records in bucket:
            if kind == _ENTRIES:
                entries = concat_records(entries, records)
            else:
                token_ids = lookup_counts(
                    entries["hash"], entries["number"], records["hash"]
                )
                responses = np.column_stack(
                    (records["slot"], token_ids.astype(np.uint32))
                )
                starts = run_starts(records["block"])
                yield _build_block_batch(
                    records["block"][starts],
                    responses,
                    2 * np.append(starts, len(records)),
                )

    def encode_partition(batches: Batches) -> Batches:
        responses, slot_to_id = [], None
        for batch in batches:
            is_response = batch["key"].is_null().to_numpy(zero_copy_only=False)
            for start, end in pairwise([*run_starts(is_response).tolist(), len(batch)]):
                values, offsets = unpack_token_ids(batch["text"][start:end])
                if is_response[start]:
                    responses.append(values)
                    continue
                if responses:
                    slots, token_ids = np.concatenate(responses).reshape(-1, 2).T
                    responses = []
                    slot_to_id = np.empty(len(slots), np.uint32)
                    slot_to_id[slots] = token_ids
                texts = _to_binary_array(slot_to_id.take(values), offsets)
                yield pa.record_batch({"key": batch["key"][start:end], "text": texts})

    router = vocabulary.router
    lookup_input = vocabulary.entries.union(_build_lookup_requests(blocks, router))
    df = scratch.store(
        router.per_bucket(lookup_input, lookup_token_ids, _BLOCKS_SCHEMA), "numbers"
    )
    df = df.union(blocks.filter(isnotnull("key")))
    df = df.repartition("block").sortWithinPartitions("block", asc_nulls_first("key"))
    return df.mapInArrow(encode_partition, "key long, text binary")


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TextWords(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes(), words.offsets[1:], _END_TOKEN_HASH),
        np.diff(words.offsets) + 1,
    )


def _build_lookup_requests(blocks: DataFrame, router: Router) -> DataFrame:
    def unpack_requests(batches: Batches) -> Chunks:
        for batch in batches:
            yield _QUESTIONS, np.frombuffer(
                TextBytes(batch["text"]).data, _LOOKUP_REQUEST_DTYPE
            )

    return router.send(blocks.filter(isnull("key")).select("text"), unpack_requests)


def _build_block_batch(
    block_ids: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    keys: pa.Array | None = None,
) -> pa.RecordBatch:
    keys = pa.nulls(len(block_ids), pa.int64()) if keys is None else keys
    return pa.record_batch(
        {"block": block_ids, "key": keys, "text": _to_binary_array(values, offsets)}
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = map(pa.py_buffer, (offsets * values.itemsize, values.view(np.uint8)))
    array = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])
    return array.cast(pa.binary())
