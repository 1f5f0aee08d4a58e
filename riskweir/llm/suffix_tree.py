"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Recurring n-grams are the candidate contexts. A context is retained if its next-word distribution
diverges enough from that of its suffix, and each word is predicted from the longest retained
context preceding it.

The tree of frequent contexts is broadcast, since at most 1 / `min_share` n-grams of each length
can be frequent. The vocabulary, next-word counts and rare contexts grow with the corpus, so they
stay in distributed tables and the events that need them are shuffled for lookup. Fitting and
scoring each tokenize the texts once and then operate on token IDs.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from riskweir.llm.corpus import Corpus, ScratchSpace, keep
from riskweir.llm.kernels import context_tree
from riskweir.llm.kernels.context_tree import COUNT_DTYPE, ROOT, ContextTree
from riskweir.llm.kernels.text import rebatch_by_size
from riskweir.llm.parcels import PARCELS_SCHEMA, Batches, Parcels
from riskweir.llm.rare_contexts import RareContextProcessor, RareContexts, FitSettings
from riskweir.llm.vocabulary import (
    Vocabulary,
    fit_vocabulary,
    encode_texts,
    split_into_blocks,
    unpack_token_ids,
)
from riskweir.operators.frames import create_local_df

# Limits the broadcast tree to about 200 MB.
MAX_NODES = 4_000_000


class SuffixTreeModel(NamedTuple):
    """A fitted probabilistic suffix tree.

    `counts` holds the packed event counts for the tree's contexts, stored in the shared directory.
    `rare` holds the contexts outside the tree, or None if all candidates were frequent.
    """

    tree: ContextTree
    vocabulary: Vocabulary
    counts: DataFrame
    parcels: Parcels
    settings: FitSettings
    rare: RareContexts | None


def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 3,
    min_count: int = 40,
    min_share: float = 1e-5,
    min_divergence: float = 0.02,
    discount: float = 0.75,
    text_column: str = "text",
) -> SuffixTreeModel:
    """Fit a suffix tree on all texts, using ASCII-lowercased words and an end-of-text token.

    Candidate contexts have up to `max_depth` tokens. They must either occur at least `min_count`
    times, regardless of corpus size, or occur at least twice with a relative frequency of at least
    `min_share`. Candidates are tested by leave-one-out Kullback-Leibler divergence in nats, so
    that sampling noise in sparse counts doesn't pass the test. The suffixes of a retained context
    are also retained.

    Null text is treated as empty and yields only the end token. Duplicate rows are each counted.
    If the input is empty, every token maps to the unknown token and has probability 1.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    if min_count < 2:
        raise ValueError("min_count must be at least 2")
    if max_depth + 1 > min_share * MAX_NODES:
        raise ValueError(f"these settings allow for a tree of over {MAX_NODES} nodes")
    spark = docs.sparkSession
    texts = Corpus(docs, text=text_column).rows.withColumn("key", lit(0).cast("long"))

    with ScratchSpace() as scratch:
        with ScratchSpace() as tokenize_scratch:
            blocks = tokenize_scratch.store(split_into_blocks(texts), "blocks")
            vocab = fit_vocabulary(blocks)
            texts = scratch.store(
                encode_texts(blocks, vocab, tokenize_scratch), "tokens"
            )
        frequent_cutoff = max(math.ceil(min_share * vocab.n_tokens), 2)
        candidate_cutoff = min(min_count, frequent_cutoff)
        tree = context_tree.build_unigram_tree(
            vocab.steps, vocab.counts, vocab.end, frequent_cutoff, candidate_cutoff
        )
        include_rare = max_depth and candidate_cutoff < frequent_cutoff
        settings = FitSettings(
            max_depth, min_count if include_rare else None, min_divergence, discount
        )
        parcels = Parcels(spark, COUNT_DTYPE, vocab.n_tokens)

        counts = create_local_df(spark, [], StructType.fromDDL(PARCELS_SCHEMA))
        for depth in range(1, max_depth + 1):
            if tree.depths[-1] < depth:
                break
            processor = RareContextProcessor(
                _broadcast_tree(docs, tree), parcels, settings
            )
            level_counts = scratch.store(processor.count_events(texts), "counts")
            tree, counts = processor.grown_tree(
                level_counts, frequent_cutoff
            ), counts.union(level_counts)
        passed_test, rare = RareContextProcessor(
            _broadcast_tree(docs, tree), parcels, settings
        ).test(texts, counts)
        tree = _retain_contexts(tree, passed_test)
        counts = RareContextProcessor(
            _broadcast_tree(docs, tree), parcels, settings
        ).in_contexts(counts)
        return SuffixTreeModel(
            tree, vocab, keep(counts, "suffix-tree"), parcels, settings, rare
        )


def score_texts(
    docs: DataFrame,
    model: SuffixTreeModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each text in full. Nulls are treated as empty, and duplicates get equal scores. Adds:

    - `n_tokens`, `n_known` (tokens seen in training) and the model's `train_tokens`;
    - `base_score`, the log10 probability under the root alone, an add-one smoothed unigram model;
    - `score`, the log10 probability under the tree, and its per-token `perplexity`.
    """
    corpus = Corpus(docs, id=id_column, text=text_column)
    get_tree = _broadcast_tree(docs, model.tree)

    def score_unigrams(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            tree, (tokens, offsets) = get_tree(), unpack_token_ids(batch["text"])
            probs = context_tree.add_one_probabilities(
                tree, context_tree.token_counts(tree, tokens)
            )
            sums = {
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(tokens != 0, offsets[:-1], dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(probs), offsets[:-1]),
            }
            yield pa.record_batch({"key": batch["key"]} | sums)

    with ScratchSpace() as scratch:
        with ScratchSpace() as tokenize_scratch:
            blocks = tokenize_scratch.store(split_into_blocks(corpus.rows), "blocks")
            texts = scratch.store(
                encode_texts(blocks, model.vocabulary, tokenize_scratch), "tokens"
            )
        processor = RareContextProcessor(get_tree, model.parcels, model.settings)
        partial_scores = processor.scores(texts, model.counts, model.rare, scratch)
        schema = "key long, n_tokens long, n_known long, base_score double"
        unigram_scores = texts.mapInArrow(score_unigrams, schema)
        partial_scores = unigram_scores.unionByName(
            partial_scores, allowMissingColumns=True
        )
        sums = struct(*(F.sum(name).alias(name) for name in partial_scores.columns[1:]))
        scores = keep(partial_scores.groupBy("key").agg(sums.alias("sums")), "scores")
    sums = col("sums")
    return corpus.result(
        corpus.joined(scores),
        n_tokens=sums["n_tokens"],
        n_known=sums["n_known"],
        train_tokens=lit(int(model.tree.counts[ROOT])).cast("long"),
        base_score=sums["base_score"],
        score=sums["score"],
        perplexity=F.pow(10, -sums["score"] / sums["n_tokens"]),
    )


def _broadcast_tree(df: DataFrame, tree: ContextTree) -> Callable[[], ContextTree]:
    broadcast_arrays = df.sparkSession.sparkContext.broadcast(tuple(tree))
    return lambda: ContextTree(*broadcast_arrays.value)


def _retain_contexts(tree: ContextTree, passed_test: np.ndarray) -> ContextTree:
    in_use = passed_test | (tree.depths == 0)
    in_use[tree.endings[:, in_use]] = True
    return tree._replace(in_use=in_use)
