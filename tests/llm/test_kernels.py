"""Test the NumPy kernels against brute-force references on generated input."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweir.llm.kernels import alignment, languages
from riskweir.llm.kernels.alignment import smith_waterman
from riskweir.llm.kernels.arrays import expand_ranges, rebatch_by_key
from riskweir.llm.kernels.segmentation import split_words
from riskweir.llm.kernels.similarity import Criteria, shingle_sets
from riskweir.llm.kernels.suffixes import bucket_runs, find_duplicate_suffixes
from riskweir.llm.kernels.text import TextBytes, TextWords, window_starts
from tests.llm import brute_force

no_deadline_settings = settings(deadline=None, max_examples=60, database=None)
texts_strategy = st.lists(
    st.none() | st.text("aAb é\n\x00", max_size=60), min_size=1, max_size=6
)


@no_deadline_settings
@given(texts_strategy)
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    words = TextWords(pa.array(["skipped", *batch], pa.string())[1:])
    expected = [brute_force.tokenize(text) for text in batch]
    assert np.diff(words.offsets).tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@no_deadline_settings
@given(texts_strategy)
def test_shingle_set_sizes_match_brute_force(batch):
    shingles = shingle_sets(pa.array(batch, pa.string()), 5)
    assert np.diff(shingles.offsets).tolist() == [
        len(brute_force.shingles(text)) for text in batch
    ]


@no_deadline_settings
@given(texts_strategy, st.integers(1, 20))
def test_duplicate_suffixes_match_repeated_windows(batch, depth):
    data = TextBytes(pa.array([*batch, batch[0]], pa.string()))
    _, starts = window_starts(data.offsets, depth)
    windows = [data.data[start : start + depth] for start in starts]
    duplicates = find_duplicate_suffixes(data, starts, np.zeros_like(starts), depth)
    counts = Counter(windows)
    assert sorted(duplicates) == [
        i for i, window in enumerate(windows) if counts[window] > 1
    ]


@no_deadline_settings
@given(texts_strategy, st.integers(1, 9), st.integers(0, 8))
def test_runs_cover_each_suffix_once_and_equal_windows_share_a_bucket(
    batch, n_candidates, extra_depth
):
    data = TextBytes(pa.array(batch, pa.string()))
    depth = n_candidates + extra_depth
    runs = bucket_runs(data, depth, n_candidates)
    starts = expand_ranges(runs.starts, runs.n_suffixes)
    assert starts.tolist() == window_starts(data.offsets, depth)[1].tolist()
    buckets = np.repeat(runs.buckets, runs.n_suffixes)
    pairs = {
        (data.data[start : start + depth], bucket)
        for start, bucket in zip(starts, buckets)
    }
    assert len(pairs) == len({window for window, _ in pairs})
    for start, size in zip(runs.starts[~runs.recurs], runs.n_suffixes[~runs.recurs]):
        assert (
            len({data.data[i : i + depth] for i in range(start, start + size)}) == size
        )


@no_deadline_settings
@given(
    st.lists(st.integers(0, 3), max_size=14), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert score == brute_force.local_alignment_score(item, passage)
    assert score == brute_force.local_alignment_score(item, passage[start:end])


small_vocab_texts_strategy = st.lists(
    st.text("abcdef", max_size=30).map(" ".join), min_size=1, max_size=4
)


@no_deadline_settings
@given(small_vocab_texts_strategy, small_vocab_texts_strategy, st.integers(1, 16))
def test_score_bound_pruning_and_small_batches_preserve_matches(
    items, batch, min_score
):
    items, tokens = (alignment.tokens_of(pa.array(texts)) for texts in (items, batch))
    aligner = alignment.Aligner(items, alignment.seeds_of(items), np.full(4, min_score))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_BATCH", 7)
        matches = aligner.matches(tokens).tolist()
    aligner.score_bounds = lambda *_: np.inf
    assert sorted(matches) == sorted(aligner.matches(tokens).tolist())


@pytest.mark.parametrize("n_words", [1, 2, 50, 2_500])
def test_language_spans_match_viterbi_score(n_words):
    scores = np.random.default_rng(n_words).integers(-6, 1, (3, n_words))
    penalty = 4
    best_scores = scores[:, 0]
    for word_scores in scores.T[1:]:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + word_scores
    spans = languages.best_spans(scores, penalty)
    assert (spans[0][1], spans[-1][2]) == (0, n_words)
    assert all(a[2] == b[1] and a[0] != b[0] for a, b in pairwise(spans))
    total = sum(scores[language, start:end].sum() for language, start, end in spans)
    assert total - penalty * (len(spans) - 1) == best_scores.max()


def test_split_words_returns_most_probable_segmentation():
    counts = {
        "cheap": 5,
        "pills": 2,
        "pill": 3,
        "s": 1,
        "on": 50,
        "line": 9,
        "online": 20,
    }
    model = {word: math.log(count / 1000) for word, count in counts.items()}
    assert split_words("CheapPillsOnline24.example", model) == (
        ["cheap", "pills", "online", "24", "example"]
    )
    assert split_words("qzxvcheap", model) == ["qzxv", "cheap"]
    assert split_words("-./", model) == []
    assert "".join(split_words("zq" * 20_000, model)) == "zq" * 20_000


def test_min_similarity_estimate_allows_for_sampling_error():
    criteria = Criteria.allowing(0.85, 64, 1e-7)
    assert (
        criteria.threshold == Fraction(17, 20) and 0.5 < criteria.least_estimate < 0.65
    )
    assert Criteria.allowing(1.0, 64, 1e-7).least_estimate == 1


def test_rebatch_splits_on_key_boundaries_with_minimal_buffering():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [2], [2, 3], [3], [4, 5])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1, 1], [2, 2], [3, 3, 4], [5]]
