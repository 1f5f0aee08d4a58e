"""Select the documents most similar to a target corpus using importance resampling.

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is the ratio of its probabilities under the two models. The Gumbel top-k trick
samples k documents by these weights without replacement (Xie et al., 2023).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log

from riskweir.llm.corpus import Corpus, keep, text_udf, uniform
from riskweir.llm.counting import total_counts
from riskweir.llm.kernels.arrays import window_hashes
from riskweir.llm.kernels.text import WORD_PUNCT_CLASSES, TextWords, window_starts
from riskweir.llm.parcels import Batches
from riskweir.operators.ranks import values_at_ranks

# Unigrams and bigrams use separate hash buckets.
_ORDERS = 2
_BUCKET_BITS = 20

# Additive smoothing to avoid zero probabilities.
_PSEUDO_COUNT = 1e-3

# Sampling keys are compared as fixed-point integers with a resolution of 2**-40.
_KEY_SCALE = 2.0**40


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    *,
    deviations: float = 3.0,
    tolerance: float = 1.5,
    text_column: str = "text",
) -> np.ndarray:
    """Return the log ratio of target to raw model probability for each bucket.

    Both models are fitted on all of their texts. The target model is smoothed towards the raw one:
    each count moves by at most `deviations` Poisson standard deviations and then a factor of
    `tolerance`. This stops many small differences from outweighing the few informative ones in a
    long text. If the target is empty, all ratios are 1.
    """
    target_counts, raw_counts = (
        _bucket_counts(docs, text_column) for docs in (target, raw)
    )
    raw_probs = (raw_counts + _PSEUDO_COUNT) / (raw_counts + _PSEUDO_COUNT).sum()
    # The square root of a Poisson count has a standard deviation of one half.
    lower_bound = (
        np.maximum(np.sqrt(target_counts) - deviations / 2, 0) ** 2 / tolerance
    )
    upper_bound = (
        np.sqrt(target_counts + _PSEUDO_COUNT) + deviations / 2
    ) ** 2 * tolerance
    smoothed = np.clip(
        raw_probs * max(target_counts.sum(), 1), lower_bound, upper_bound
    )
    return np.log(smoothed / smoothed.sum() / raw_probs)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    share: float,
    *,
    example_ngrams: int = 512,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample an exact fraction `share` of the documents containing words, rounded to a whole count.

    Weights are length-normalized to avoid length bias: each text's mean log ratio is scaled to an
    example of `example_ngrams` n-grams. Adds `log_weight`, `sampling_key` (the log weight plus
    Gumbel noise) and `kept`. The sample is deterministic for the same rows and seed.

    Null or empty texts have no weight and are never kept. Duplicate rows are sampled independently.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    corpus = Corpus(docs, id=id_column, text=text_column)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_mean_log_ratio(texts: pa.Array) -> pa.Array:
        rows, buckets = _hashed_ngrams(texts)
        counts = np.bincount(rows, minlength=len(texts))
        totals = np.bincount(rows, broadcast_ratios.value[buckets], len(texts))
        return pa.array(totals / np.maximum(counts, 1), mask=counts == 0)

    log_weight = example_ngrams * text_udf(compute_mean_log_ratio, "double")("text")
    gumbel = -log(-log(uniform(seed, "resampling")))
    weights = corpus.rows.select("key", log_weight.alias("log_weight"))
    weights = keep(
        weights.withColumn("sampling_key", col("log_weight") + gumbel), "weights"
    )

    sort_key = (-col("sampling_key") * _KEY_SCALE).cast("long")
    [[cutoff]] = values_at_ranks(
        weights,
        sort_key,
        lambda n_docs: [round(share * n_docs)],
        [sort_key.isNotNull()],
    )
    return corpus.result(
        corpus.joined(weights),
        log_weight=col("log_weight"),
        sampling_key=col("sampling_key"),
        kept=coalesce(sort_key <= lit(cutoff), lit(False)),
    )


def _hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and bucket of each case-sensitive n-gram of words and punctuation runs."""
    words = TextWords(texts, WORD_PUNCT_CLASSES)
    hashes, parts = words.hashes(), []
    for order in range(_ORDERS):
        rows, starts = window_starts(words.offsets, order + 1)
        buckets = window_hashes(hashes, order + 1)[starts] >> (64 - _BUCKET_BITS)
        parts.append((rows, buckets.view(np.int64) + (order << _BUCKET_BITS)))
    rows, buckets = map(np.concatenate, zip(*parts))
    return rows, buckets


def _bucket_counts(docs: DataFrame, text_column: str) -> np.ndarray:
    def count_ngrams(counters: np.ndarray, chunks: Batches) -> None:
        for chunk in chunks:
            np.add.at(counters, _hashed_ngrams(chunk["text"])[1], 1)

    texts = Corpus(docs, text=text_column).rows.select("text")
    return total_counts(texts, count_ngrams, _ORDERS << _BUCKET_BITS)
