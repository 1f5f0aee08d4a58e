"""Shingle sets, bottom-k sketches, and near-duplicate linking between two blocks of documents."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskweir.llm.kernels.arrays import (
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    window_hashes,
)
from riskweir.llm.kernels.text import TextWords, window_starts


class ShingleSets(NamedTuple):
    """Sorted sets of shingle hashes. The first k values of a set are its bottom-k sketch."""

    values: np.ndarray
    offsets: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with at least one but fewer than `width` words is padded to form a single shingle.
    """
    words = TextWords(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    rows, positions = window_starts(lengths_to_offsets(counts + padding), width)
    values = window_hashes(padded, width)[positions].view(np.int64)
    for start, end in pairwise([*run_starts(rows).tolist(), len(rows)]):
        values[start:end].sort()
    distinct = run_starts(rows, values)
    return ShingleSets(
        values[distinct],
        lengths_to_offsets(np.bincount(rows[distinct], minlength=len(texts))),
    )


class Criteria(NamedTuple):
    """Jaccard threshold for linking two sets, and the minimum sketch estimate for an exact check."""

    threshold: Fraction
    sketch_size: int
    least_estimate: Fraction

    @classmethod
    def allowing(
        cls, threshold: float, sketch_size: int, false_negative_rate: float
    ) -> "Criteria":
        """Build criteria that bound the sketch's false negative rate for pairs at the threshold."""
        probabilities = (
            math.comb(sketch_size, n_shared)
            * threshold**n_shared
            * (1 - threshold) ** (sketch_size - n_shared)
            for n_shared in range(sketch_size + 1)
        )
        min_shared = sum(
            cdf <= false_negative_rate for cdf in accumulate(probabilities)
        )
        rational_threshold = Fraction(threshold).limit_denominator()
        return cls(
            rational_threshold, sketch_size, Fraction(max(min_shared, 1), sketch_size)
        )


def spanning_links(
    sets: ShingleSets,
    is_left: np.ndarray,
    labels: np.ndarray,
    size_limits: np.ndarray,
    criteria: Criteria,
) -> Iterator[tuple[int, int]]:
    """Link similar left and right documents into connected components.

    Returns (original label, minimum label in the component) for each document whose label changes.
    A pair is skipped if it is already connected by a shared label or other links, or if either
    document's set size exceeds the other's entry in `size_limits`.
    """
    sizes = np.diff(sets.offsets)
    components = labels.copy()
    smaller_side, larger_side = sorted(
        (np.flatnonzero(is_left), np.flatnonzero(~is_left)), key=len
    )
    for doc in smaller_side:
        candidates = larger_side[components[larger_side] != components[doc]]
        candidates = candidates[
            (sizes[candidates] <= size_limits[doc])
            & (sizes[doc] <= size_limits[candidates])
        ]
        if len(candidates):
            candidates = _filter_similar(
                sets, doc, candidates, criteria.sketch_size, criteria.least_estimate
            )
        if len(candidates):
            candidates = _filter_similar(
                sets, doc, candidates, 2 * sizes.max(), criteria.threshold
            )
            merged_labels = np.append(components[candidates], components[doc])
            components[np.isin(components, merged_labels)] = merged_labels.min()
    changed = components != labels
    return zip(labels[changed].tolist(), components[changed].tolist())


def _filter_similar(
    sets: ShingleSets, doc: int, candidates: np.ndarray, k: int, threshold: Fraction
) -> np.ndarray:
    """Return the candidates whose bottom-k Jaccard estimate against `doc` is at least `threshold`.

    The estimate is exact when k exceeds the size of the union.
    """
    doc_sketch = sets.values[sets.offsets[doc] : sets.offsets[doc + 1]][:k]
    sizes = np.minimum(sets.offsets[candidates + 1] - sets.offsets[candidates], k)
    values = sets.values[expand_ranges(sets.offsets[candidates], sizes)]
    offsets = lengths_to_offsets(sizes)
    doc_ranks = np.searchsorted(doc_sketch, values)
    is_shared = doc_sketch.take(doc_ranks, mode="clip") == values
    unmatched_cumsum = lengths_to_offsets(~is_shared)
    union_ranks = (
        doc_ranks
        + unmatched_cumsum[:-1]
        - np.repeat(unmatched_cumsum[offsets[:-1]], sizes)
    )
    n_shared = np.add.reduceat(
        is_shared & (union_ranks < k), offsets[:-1], dtype=np.int64
    )
    n_sampled = np.minimum(len(doc_sketch) + np.diff(unmatched_cumsum[offsets]), k)
    return candidates[
        n_shared * threshold.denominator >= threshold.numerator * n_sampled
    ]
