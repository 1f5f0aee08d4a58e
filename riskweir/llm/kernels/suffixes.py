"""Bucket text suffixes by minimizer and radix sort them to a fixed depth."""

from typing import NamedTuple

import numpy as np

from riskweir.llm.kernels.arrays import mix64, expand_ranges, run_starts, window_hashes
from riskweir.llm.kernels.text import TextBytes

# Bytes hashed per block, small enough to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15

# Cap the run length, since periodic text would otherwise produce one unbounded run.
MAX_RUN_LENGTH = 256


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes that share a bucket. `starts` are offsets into the flat buffer.

    A run can contain two matching suffixes only if its minimizer repeats within it (`recurs`).
    """

    buckets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    n_suffixes: np.ndarray
    recurs: np.ndarray


def bucket_runs(texts: TextBytes, depth: int, window_size: int) -> SuffixRuns:
    """Bucket each suffix of at least `depth` bytes by the minimizer of its first `depth` bytes.

    The minimizer is the smallest hash of the `window_size` consecutive k-mers that span the prefix.
    Suffixes with equal prefixes share it, as do about `window_size / 2` adjacent suffixes.
    """
    change_points, minimizers = _minimizer_occurrences(texts.data, depth, window_size)
    run_offsets = run_starts(minimizers)
    recurs = np.diff(run_offsets, append=len(change_points)) > 1
    change_points = change_points[run_offsets]
    buckets = mix64(minimizers[run_offsets])

    bounds = np.sort(np.concatenate((change_points, texts.offsets)))
    rows = np.searchsorted(texts.offsets[:-1], bounds[:-1], "right") - 1
    ends = np.minimum(bounds[1:], texts.offsets[rows + 1] - depth + 1)
    n_runs = -(-np.maximum(ends - bounds[:-1], 0) // MAX_RUN_LENGTH)
    starts = expand_ranges(bounds[:-1], n_runs, MAX_RUN_LENGTH)
    change_idx = np.searchsorted(change_points, starts, "right") - 1
    n_suffixes = np.minimum(np.repeat(ends, n_runs) - starts, MAX_RUN_LENGTH)
    return SuffixRuns(
        buckets[change_idx],
        np.repeat(rows, n_runs),
        starts,
        n_suffixes,
        recurs[change_idx],
    )


def _minimizer_occurrences(
    data: bytes, depth: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets where the leftmost minimizer changes position, and its hashes."""
    position_bits = (_BLOCK_SIZE + window_size).bit_length()
    block_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for offset in range(0, len(data) - depth + 1, _BLOCK_SIZE):
        block = np.frombuffer(data[offset : offset + _BLOCK_SIZE + depth - 1], np.uint8)
        hashes = window_hashes(block, depth - window_size + 1)
        packed = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minimum(packed, window_size)
        run_offsets = run_starts(minima)
        positions = (minima[run_offsets] % (1 << position_bits)).view(np.int64)
        block_results.append(
            (offset + run_offsets, offset + positions, hashes[positions])
        )
    suffixes, positions, minimizers = map(np.concatenate, zip(*block_results))
    change_idx = run_starts(positions)
    return suffixes[change_idx], minimizers[change_idx]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_duplicate_suffixes(
    texts: TextBytes, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indexes of suffixes whose first `depth` bytes match another in the same group.

    Uses an MSD radix sort with eight-byte digits. Each pass sorts the groups whose next digits
    differ and drops the resulting singletons. `groups` must be in ascending order, starting at 0.
    """
    digits_at = texts.digits()
    candidates = np.arange(len(starts))
    for offset in range(0, depth, 8):
        if not len(candidates):
            break
        digits = digits_at[starts[candidates] + offset] >> (
            8 * max(offset + 8 - depth, 0)
        )
        same_group = groups[1:] == groups[:-1]
        needs_split = np.zeros(groups[-1] + 1, bool)
        needs_split[groups[1:][same_group & (digits[1:] != digits[:-1])]] = True
        to_sort = np.flatnonzero(needs_split[groups])
        order = to_sort[np.lexsort((digits[to_sort], groups[to_sort]))]
        candidates[to_sort], digits[to_sort] = candidates[order], digits[order]
        is_boundary = np.concatenate(
            ([True], ~same_group | (digits[1:] != digits[:-1]), [True])
        )
        has_match = ~(is_boundary[:-1] & is_boundary[1:])
        candidates = candidates[has_match]
        groups = np.cumsum(is_boundary[:-1][has_match])
    return candidates
