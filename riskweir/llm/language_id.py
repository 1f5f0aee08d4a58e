"""Language identification with support for mixed-language texts.

Each word's script determines its candidate languages, which are scored with character n-grams.
Viterbi decoding with a penalty per language switch then segments the text into monolingual spans.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskweir.llm.corpus import Corpus, text_udf
from riskweir.llm.counting import total_counts
from riskweir.llm.kernels.arrays import lengths_to_offsets, expand_ranges
from riskweir.llm.kernels.languages import (
    N_NGRAMS,
    N_SCRIPTS,
    NGRAM_ORDERS,
    ScriptRuns,
    best_spans,
    letter_table,
)
from riskweir.llm.parcels import Batches
from riskweir.operators.frames import collect_at_most

UNDETERMINED = "und"

# Limits the broadcast model to 64 MB.
MAX_LANGUAGES = 256

# A language is a candidate for any script that accounts for at least this share of its letters.
_MIN_SCRIPT_SHARE = 0.05
_PSEUDO_COUNT = 0.1

# Maximum penalty, in nats, that a single word (such as a name) can give a candidate language.
_MAX_WORD_EVIDENCE = 6.0

_CHUNK_BYTES = 1 << 18
_PREDICTION_SCHEMA = (
    "lang string, score double, spans array<struct<lang: string, start: int, end: int>>"
)


class LanguageProfiles(NamedTuple):
    """Hashed n-gram log probabilities and script usage flags for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def fit_language_profiles(
    docs: DataFrame, *, text_column: str = "text", label_column: str = "lang"
) -> LanguageProfiles:
    """Fit language profiles from the character n-gram and script counts of labelled texts.

    Rows with no label or no letters are ignored. If no rows remain, the profiles are empty.
    """
    rows = Corpus(docs, text=text_column, label=label_column).rows
    rows = rows.where(col("label").isNotNull()).withColumn(
        "label", col("label").cast("string")
    )
    labels = collect_at_most(
        rows.select("label").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.label for row in labels)
    broadcast_letters = docs.sparkSession.sparkContext.broadcast(letter_table())
    shape = (len(languages), N_NGRAMS + N_SCRIPTS)

    def count_features(counters: np.ndarray, chunks: Batches) -> None:
        by_language = dict(zip(languages, counters.reshape(shape)))
        for chunk in chunks:
            for label in chunk["label"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["label"], label))
                words = ScriptRuns(texts, broadcast_letters.value)
                counts = by_language[label.as_py()]
                counts[:N_NGRAMS] += np.bincount(
                    words.ngrams.ravel(), minlength=N_NGRAMS
                )
                np.add.at(counts, N_NGRAMS + words.scripts, words.lengths)

    rows = rows.select("label", make_valid_utf8("text").alias("text"))
    counts = total_counts(
        rows, count_features, math.prod(shape), 4 * _CHUNK_BYTES
    ).reshape(shape)
    observed_langs = np.flatnonzero(counts.any(axis=1))
    ngram_counts = counts[observed_langs, :N_NGRAMS] + _PSEUDO_COUNT
    script_counts = counts[observed_langs, N_NGRAMS:]
    return LanguageProfiles(
        [languages[lang] for lang in observed_langs],
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    switch_penalty: float = 12.0,
    text_column: str = "text",
) -> DataFrame:
    """Predict the language of each document and its spans, using only the text.

    `switch_penalty` is in nats. Adds these columns:

    - `lang_pred`: the language covering the most letters, with ties broken by name;
    - `score`: its share of the letters times its probability for those words, from 0 to 1;
    - `lang_spans`: spans with `lang` and the code point offsets `start` and `end`.

    Null texts and texts without letters get "und", score 0 and no spans, as do all texts if the
    profiles are empty. Letters in a script that no language uses lower the score.
    """
    if switch_penalty <= 0:
        raise ValueError("switch_penalty must be positive")
    corpus = Corpus(docs, text=text_column)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (letter_table(), *profiles)
    )
    prediction_type = to_arrow_type(DataType.fromDDL(_PREDICTION_SCHEMA))
    # A non-candidate language must cost more than switching away for one word and back again.
    excluded_score = -2 * (switch_penalty + _MAX_WORD_EVIDENCE)

    def predict(texts: pa.Array) -> pa.Array:
        letters, *local_profiles = broadcast_model.value
        local_profiles = LanguageProfiles(*local_profiles)
        words = ScriptRuns(texts, letters)
        scores = _word_scores(words, local_profiles, excluded_score)
        word_slices = map(
            slice, words.offsets[:-1].tolist(), words.offsets[1:].tolist()
        )
        predictions = [
            _predict_language(words, scores, word_slice, local_profiles, switch_penalty)
            for word_slice in word_slices
        ]
        return pa.array(predictions, prediction_type)

    text_with_letters = when(col("text").rlike(r"\p{L}"), make_valid_utf8("text"))
    prediction = text_udf(predict, _PREDICTION_SCHEMA, _CHUNK_BYTES)(text_with_letters)
    return corpus.result(
        corpus.rows,
        lang_pred=prediction.lang,
        score=prediction.score,
        lang_spans=prediction.spans,
    )


def _word_scores(
    words: ScriptRuns, profiles: LanguageProfiles, excluded_score: float
) -> np.ndarray:
    """Return log likelihoods relative to each word's best candidate, shaped (languages, words)."""
    scores = np.zeros((len(profiles.languages), len(words.starts)), np.float32)
    for script in np.flatnonzero(np.bincount(words.scripts)):
        candidates = np.flatnonzero(profiles.uses_script[:, script])
        if not len(candidates):
            continue
        word_idx = np.flatnonzero(words.scripts == script)
        ngrams = words.ngrams.take(
            expand_ranges(words.starts[word_idx], words.lengths[word_idx]), axis=1
        )
        word_starts = lengths_to_offsets(words.lengths[word_idx])[:-1]
        letter_scores = (
            profiles.log_probabilities[lang].take(ngrams).sum(axis=0)
            for lang in candidates
        )
        word_scores = (
            np.array([np.add.reduceat(row, word_starts) for row in letter_scores])
            / NGRAM_ORDERS
        )
        relative_scores = np.maximum(
            word_scores - word_scores.max(axis=0), -_MAX_WORD_EVIDENCE
        )
        scores[:, word_idx] = excluded_score
        scores[np.ix_(candidates, word_idx)] = relative_scores
    return scores


def _predict_language(
    words: ScriptRuns,
    scores: np.ndarray,
    word_slice: slice,
    profiles: LanguageProfiles,
    penalty: float,
) -> tuple:
    """Return (language, score, spans) for the text whose words are selected by `word_slice`."""
    scores, lengths, positions = (
        scores[:, word_slice],
        words.lengths[word_slice],
        words.places[word_slice],
    )
    if not scores.size:
        return UNDETERMINED, 0.0, []
    uses_script = profiles.uses_script[:, words.scripts[word_slice]]
    candidates = (
        np.flatnonzero(uses_script.any(axis=1)) if uses_script.any() else np.array([0])
    )
    spans = [
        (candidates[idx], *bounds)
        for idx, *bounds in best_spans(scores[candidates], penalty)
    ]
    labels = np.repeat(
        [lang for lang, _, _ in spans], [end - start for _, start, end in spans]
    )
    best_lang = np.bincount(labels, lengths).argmax()
    word_mask = (labels == best_lang) & uses_script[best_lang]
    log_likelihoods = scores[candidates] @ word_mask.astype(np.float64)
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
    probability = likelihoods[candidates == best_lang].item() / likelihoods.sum()
    return (
        profiles.languages[best_lang],
        probability * (lengths @ word_mask) / lengths.sum(),
        [
            (
                profiles.languages[lang],
                positions[start],
                positions[end - 1] + lengths[end - 1],
            )
            for lang, start, end in spans
        ],
    )
