"""Vectorised helpers for hashes, runs and ragged arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers for polynomial hashes: two of xxHash's 64-bit primes.
HASH_BASES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes using the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def window_hashes(
    values: np.ndarray, width: int, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Return the hash of each sliding window of `width` values, indexed by start position."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < width:
        return values[:0]
    hashes, size = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-size] * pow(base, size, 2**64) + hashes[size:]
        size *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + values[size:]
            size += 1
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges with the given starts, lengths and step into one flat array."""
    offsets = lengths_to_offsets(lengths) * step
    return np.arange(0, offsets[-1], step) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def find_first_indices(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target's first occurrence in `values`, or -1 if it is missing."""
    indices = pc.index_in(pa.array(targets), value_set=pa.array(values))
    return indices.fill_null(-1).to_numpy()


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def build_struct_lists(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group entries into one list of structs per row. Entries must be sorted by `rows`."""
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=n_rows)), entries
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group is split across batches."""
    pending = []
    for batch in batches:
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start or pending and pending[0][key][0] != batch[key][0]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
