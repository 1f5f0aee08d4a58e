"""Find test items in training documents, even after they were edited or partly reworded.

Word n-grams of the items serve as seeds, the join keys between passages and items. Each candidate
pair is scored by word-level Smith-Waterman alignment, unless an upper bound rules out a match.
Frequent seeds are treated the same as rare ones, since a widely leaked item has frequent seeds.
"""

import io
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from riskweir.llm.corpus import Corpus, ScratchSpace, keep
from riskweir.llm.kernels import alignment
from riskweir.llm.kernels.alignment import MATCH, Aligner, Seeds, Tokens
from riskweir.llm.kernels.text import rebatch_by_size
from riskweir.llm.parcels import Batches
from riskweir.operators.skew import salted_join

# Test items are indexed in blocks of about this much text. A task searches one block at a time.
BYTES_PER_BLOCK = 4 << 20

# Minimum number of matching words to count as contamination, unless they make up the whole item.
_MIN_WORDS = 8

_ALIGNMENTS_SCHEMA = (
    "key long, item long, item_words long, score long, start long, end long"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    min_similarity: float = 0.5,
    enough_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Flag documents that contain a test item, ignoring case, punctuation and whitespace.

    An alignment scores 2 per matching word and -1 per substitution, insertion or deletion. Its
    similarity is that score divided by the score of an exact copy. It is a match if it reaches
    `min_similarity` or the score of `enough_words` matching words. A passage is aligned if it
    shares a trigram or three bigrams with the item. Documents are scored independently. Adds:

    - `contaminated`, and the `similarity` of the best match (0 if there is none);
    - `matches`, best first: per item `similarity`, `item_id`, and word offsets `start` and `end`.

    Null and empty texts are never flagged, and nothing is flagged if there are no items. Items
    shorter than two words never match, and those shorter than eight must match in full. Duplicate
    rows each get their own result.
    """
    corpus = Corpus(docs, id=id_column, text=text_column)
    benchmark = Corpus(items, id=item_id_column, text=item_text_column)
    n_blocks = max(math.ceil(benchmark.text_bytes() / BYTES_PER_BLOCK), 1)
    valid_text = make_valid_utf8("text").alias("text")
    texts, item_texts = (
        source.rows.select("key", valid_text) for source in (corpus, benchmark)
    )

    def compute_min_scores(item_lengths: np.ndarray) -> np.ndarray:
        required_words = np.minimum(min_similarity * item_lengths, enough_words)
        return MATCH * np.maximum(np.minimum(item_lengths, _MIN_WORDS), required_words)

    similarity = (col("score") / (MATCH * col("item_words"))).alias("similarity")
    with ScratchSpace() as scratch:
        blocks = item_texts.repartition(n_blocks).mapInArrow(
            _index_items, "block binary"
        )
        blocks = scratch.store(blocks, "item-seeds")
        alignments = scratch.store(
            _find_best_alignments(texts, blocks, compute_min_scores), "matches"
        )
        item_ids = benchmark.rows.select(
            col("key").alias("item"), col("id").alias("item_id")
        )
        with_ids = salted_join(alignments, item_ids, ["item"], "key")
        matches = collect_list(struct(similarity, "item_id", "start", "end"))
        matches = with_ids.groupBy("key").agg(
            sort_array(matches, asc=False).alias("matches")
        )
        matches = keep(matches, "contamination")

    return corpus.result(
        corpus.rows.join(matches, "key", "left"),
        contaminated=col("matches").isNotNull(),
        similarity=coalesce(get("matches", 0).similarity, lit(0.0)),
        matches=coalesce("matches", array()),
    )


def _packed(name: str, *arrays: np.ndarray) -> pa.RecordBatch:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return pa.record_batch({name: [buffer.getvalue()]})


def _deserialize_arrays(payload: pa.Scalar) -> list[np.ndarray]:
    with np.load(io.BytesIO(payload.as_py())) as arrays:
        return list(arrays.values())


def _index_items(batches: Batches) -> Batches:
    """Yield one row per block of items, containing their serialized keys, tokens and seeds."""
    for batch in rebatch_by_size(batches, BYTES_PER_BLOCK):
        tokens = alignment.tokens_of(batch["text"])
        yield _packed(
            "block", batch["key"].to_numpy(), *tokens, *alignment.seeds_of(tokens)
        )


def _tokenize(batches: Batches) -> Batches:
    """Yield one row per chunk of texts, containing their serialized keys and tokens."""
    for batch in rebatch_by_size(batches):
        yield _packed(
            "chunk", batch["key"].to_numpy(), *alignment.tokens_of(batch["text"])
        )


def _find_best_alignments(
    texts: DataFrame, blocks: DataFrame, min_score_fn: Callable
) -> DataFrame:
    """Return the best match for each (text, item) pair, as rows of `_ALIGNMENTS_SCHEMA`.

    Tasks read the blocks and join them to their chunks by seed hash. Shuffling by seed would need
    a row for each occurrence of a common phrase and each item that contains it.
    """

    def align_passages(batches: Batches) -> Batches:
        for chunk, block in (pair for batch in batches for pair in zip(*batch.columns)):
            keys, *tokens = _deserialize_arrays(chunk)
            item_keys, hashes, offsets, *seeds = _deserialize_arrays(block)
            aligner = Aligner(
                Tokens(hashes, offsets), Seeds(*seeds), min_score_fn(np.diff(offsets))
            )
            doc_idx, item_idx, *match_fields = aligner.matches(Tokens(*tokens)).T
            columns = [
                keys[doc_idx],
                item_keys[item_idx],
                aligner.lengths[item_idx],
                *match_fields,
            ]
            yield pa.record_batch(
                columns, ["key", "item", "item_words", "score", "start", "end"]
            )

    chunks = texts.mapInArrow(_tokenize, "chunk binary")
    pairs = chunks.crossJoin(blocks.hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(align_passages, _ALIGNMENTS_SCHEMA)
