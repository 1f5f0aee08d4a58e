"""Seed-based matching of passages to test items, with Smith-Waterman local alignment."""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskweir.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    window_hashes,
)
from riskweir.llm.kernels.text import ALPHANUMERIC_CLASSES, TextWords, window_starts

MATCH, MISMATCH, GAP = 2, -1, -1

SEED_LENGTHS = (2, 3, 8)

# Minimum total seed length required to align a passage, capped at the item's length.
_MIN_SEED_WORDS = 5

# Approximate number of seed hits or passage tokens held in memory at a time.
_BATCH = 1 << 17

# Each matrix cell packs the alignment start into these low bits and the score into the high bits.
_START_BITS = 32


class Tokens(NamedTuple):
    """Hashes of lowercased words with punctuation removed. Text i starts at `offsets[i]`."""

    hashes: np.ndarray
    offsets: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercased alphanumeric runs and hash each token."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    words = TextWords(normalized, ALPHANUMERIC_CLASSES)
    return Tokens(words.hashes(), words.offsets)


class Seeds(NamedTuple):
    """N-grams of the test items, sorted by hash."""

    hashes: np.ndarray
    items: np.ndarray
    lengths: np.ndarray

    def take(self, selector: np.ndarray) -> "Seeds":
        """Select seeds by index array or boolean mask."""
        return Seeds(*(column[selector] for column in self))


def seeds_of(items: Tokens) -> Seeds:
    """Return each item's distinct n-grams for every length in `SEED_LENGTHS`."""
    parts = []
    for length in SEED_LENGTHS:
        rows, positions = window_starts(items.offsets, length)
        hashes = window_hashes(items.hashes, length)[positions]
        parts.append((hashes, rows, np.full(len(positions), length, np.int8)))
    seeds = Seeds(*map(np.concatenate, zip(*parts)))
    seeds = seeds.take(np.lexsort((seeds.items, seeds.hashes)))
    return seeds.take(run_starts(seeds.hashes, seeds.items))


class SeedIndex:
    """Seed lookup index. A bitmap of hash prefixes filters out most non-matching n-grams."""

    def __init__(self, seed_hashes: np.ndarray):
        self._hashes = seed_hashes
        bits = len(seed_hashes).bit_length() + 4
        self._shift = 64 - bits
        self._present = np.zeros(1 << bits, bool)
        self._present[seed_hashes >> self._shift] = True

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each matching n-gram's flat position and the index of its first matching seed."""
        positions, seed_indices = [], []
        for length in SEED_LENGTHS:
            hashes = window_hashes(tokens.hashes, length)
            starts = np.flatnonzero(
                self._present[(hashes >> self._shift).view(np.int64)]
            )
            seed_idx = np.searchsorted(self._hashes, hashes[starts]).clip(
                max=len(self._hashes) - 1
            )
            text_ends = tokens.offsets[np.searchsorted(tokens.offsets, starts, "right")]
            is_match = (self._hashes[seed_idx] == hashes[starts]) & (
                starts + length <= text_ends
            )
            positions.append(starts[is_match])
            seed_indices.append(seed_idx[is_match])
        return np.concatenate(positions), np.concatenate(seed_indices)


class Aligner:
    """Aligns test items against texts. `min_scores` holds the match threshold for each item."""

    def __init__(self, items: Tokens, seeds: Seeds, min_scores: np.ndarray):
        self._items = items
        self._seeds = seeds
        self._min_scores = min_scores
        self._index = SeedIndex(seeds.hashes)
        self.lengths = np.diff(items.offsets)
        bits = len(items.hashes).bit_length() + 5
        self._shift = 64 - bits
        self._salts = mix64(np.arange(len(self.lengths)))
        self._has_word = np.zeros(1 << bits, bool)
        self._has_word[
            (items.hashes ^ np.repeat(self._salts, self.lengths)) >> self._shift
        ] = True

    def matches(self, tokens: Tokens) -> np.ndarray:
        """Return the best match per (text, item) pair as rows of (row, item, score, start, end)."""

        @lru_cache(maxsize=256)
        def align(item: int, passage: bytes) -> tuple[int, int, int]:
            item_start, item_end = self._items.offsets[item : item + 2]
            return smith_waterman(
                self._items.hashes[item_start:item_end],
                np.frombuffer(passage, np.uint64),
            )

        best = {}
        for row, item, passage_start, passage_end in self._candidates(tokens):
            score, start, end = align(
                item, tokens.hashes[passage_start:passage_end].tobytes()
            )
            if (
                score >= self._min_scores[item]
                and score > best.get((row, item), (0,))[0]
            ):
                offset = passage_start - tokens.offsets[row]
                best[row, item] = score, start + offset, end + offset
        return np.array(
            [(*pair, *match) for pair, match in best.items()], np.int64
        ).reshape(-1, 5)

    def score_bounds(
        self, tokens: Tokens, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each passage's alignment score against its item.

        The bound is the maximum subarray sum when any word present in the item counts as a match.
        Hash collisions in the item word bitmap can only raise it.
        """
        sizes = ends - starts
        salted_hashes = tokens.hashes[expand_ranges(starts, sizes)] ^ np.repeat(
            self._salts[items], sizes
        )
        is_shared = self._has_word[(salted_hashes >> self._shift).view(np.int64)]
        word_scores = np.where(is_shared, MATCH, max(MISMATCH, GAP))
        # Offset each passage's sums far below the previous one's so no subarray spans two passages.
        prefix_sums = np.cumsum(word_scores) - np.repeat(
            np.arange(len(sizes)) << _START_BITS, sizes
        )
        subarray_sums = prefix_sums - np.minimum.accumulate(prefix_sums - word_scores)
        return np.maximum.reduceat(subarray_sums, lengths_to_offsets(sizes)[:-1])

    def _candidates(self, tokens: Tokens) -> Iterator[list[int]]:
        """Yield candidate passages, pruning those that cannot reach their item's minimum score."""
        for positions, hits in find_seed_hits(tokens, self._seeds, self._index):
            passages = candidate_passages(tokens, positions, hits, self.lengths)
            batch_ids = (
                lengths_to_offsets(passages[:, 3] - passages[:, 2])[:-1] // _BATCH
            )
            for batch in np.split(passages, run_starts(batch_ids)[1:]):
                _, items, starts, ends = batch.T
                bounds = self.score_bounds(tokens, items, starts, ends)
                yield from batch[bounds >= self._min_scores[items]].tolist()


def find_seed_hits(
    tokens: Tokens, seeds: Seeds, index: SeedIndex
) -> Iterator[tuple[np.ndarray, Seeds]]:
    """Yield all seed hits in batches of (flat positions, matching seeds).

    A common phrase matches every item that contains it, so hits are batched to limit memory use.
    An item's hits are never split across batches.
    """
    positions, seed_idx = index.find(tokens)
    positions = positions[np.argsort(seed_idx, kind="stable")]
    seed_idx, counts = np.unique(seed_idx, return_counts=True)
    fanout = np.searchsorted(seeds.hashes, seeds.hashes[seed_idx], "right") - seed_idx
    matched = seeds.take(expand_ranges(seed_idx, fanout))
    starts = np.repeat(lengths_to_offsets(counts)[:-1], fanout)
    counts = np.repeat(counts, fanout)
    hits_per_item = np.bincount(matched.items, counts).astype(np.int64)
    batch_ids = lengths_to_offsets(hits_per_item)[matched.items] // _BATCH
    order = np.argsort(matched.items)
    for batch in np.split(order, run_starts(batch_ids[order])[1:]):
        yield positions[expand_ranges(starts[batch], counts[batch])], matched.take(
            np.repeat(batch, counts[batch])
        )


def candidate_passages(
    tokens: Tokens, positions: np.ndarray, hits: Seeds, item_lengths: np.ndarray
) -> np.ndarray:
    """Return the passages around each item's clusters of seed hits as (row, item, start, end) rows.

    Positions index the flat token array. Each cluster is padded on both sides by 1.5 times the
    item length, clipped to the text boundaries.
    """
    order = np.argsort(hits.items * len(tokens.hashes) + positions)
    positions = positions[order]
    hits = hits.take(order)
    rows, lengths = (
        np.searchsorted(tokens.offsets, positions, "right") - 1,
        item_lengths[hits.items],
    )
    cluster_starts = run_starts(
        hits.items, rows, np.cumsum(np.diff(positions, prepend=0) > lengths)
    )

    rows, items, lengths = (
        rows[cluster_starts],
        hits.items[cluster_starts],
        lengths[cluster_starts],
    )
    starts = np.maximum(
        positions[cluster_starts] - 3 * lengths // 2, tokens.offsets[rows]
    )
    ends = np.minimum(
        np.maximum.reduceat(positions, cluster_starts) + 3 * lengths // 2,
        tokens.offsets[rows + 1],
    )
    seed_words = np.add.reduceat(hits.lengths, cluster_starts, dtype=np.int64)
    is_candidate = seed_words >= np.minimum(lengths, _MIN_SEED_WORDS)
    return np.column_stack(
        [column[is_candidate] for column in (rows, items, starts, ends)]
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end positions in the passage.

    The score matrix is computed row by row, using a running maximum to resolve horizontal gaps.
    """
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = gap * initial_row
    row, best = initial_row, (0, 0, 0)
    for word in item:
        prev_row = row
        row = np.maximum(initial_row, row + gap)
        np.maximum(
            row[1:],
            prev_row[:-1] + np.where(passage == word, match, mismatch),
            out=row[1:],
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best[0]:
            best = score, start, end
    return best
