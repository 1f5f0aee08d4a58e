"""Represent a batch of texts as flat arrays of bytes or word hashes. Nulls are treated as empty."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskweir.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
)

# Approximate amount of text a task processes at a time, which bounds its temporary arrays.
CHUNK_BYTES = 2 << 20

# Estimate used to size shuffles before word counts are available.
BYTES_PER_WORD = 6

# A word is a run of bytes of the same nonzero class. Non-ASCII bytes count as letters.
_ALPHANUMERIC_BYTES = {*(ascii_letters + digits).encode(), *range(0x80, 0x100)}
NON_WHITESPACE_CLASSES = bytes(chr(byte) not in whitespace for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(byte in _ALPHANUMERIC_BYTES for byte in range(256))
WORD_PUNCT_CLASSES = bytes(map(sum, zip(NON_WHITESPACE_CLASSES, ALPHANUMERIC_CLASSES)))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about `chunk_bytes` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = run_starts(lengths_to_offsets(lengths)[:-1] // chunk_bytes).tolist()
    return [slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)])]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `chunk_bytes` bytes in its `text` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and flat offset of every window of `width` tokens within a single text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), expand_ranges(
        offsets[:-1], counts
    )


class TextBytes:
    """Concatenated UTF-8 bytes of a batch; text i is `data[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data: bytes = data[offsets[0] : offsets[-1]].to_pybytes()
        self.offsets = offsets - offsets[0]

    def digits(self) -> np.ndarray:
        """Return the eight bytes at each offset as a big-endian uint64, preserving sort order."""
        return np.ndarray(len(self.data), ">u8", self.data + bytes(8), strides=(1,))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text's bytes with the given sorted, disjoint ranges of `data` removed."""
        bounds = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(self.data)])
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        buffers = (self.offsets - removed_before).astype(np.int32), np.frombuffer(
            self.data, np.uint8
        )[keep_mask]
        n_texts = len(self.offsets) - 1
        return pa.Array.from_buffers(
            pa.binary(), n_texts, [None, *map(pa.py_buffer, buffers)]
        )


class TextWords:
    """A batch tokenized into words; those of text i run from `offsets[i]` to `offsets[i + 1]`.

    `starts` and `ends` are each word's offsets in `bytes`.
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes = NON_WHITESPACE_CLASSES):
        self.bytes = TextBytes(texts)
        class_ids = np.frombuffer(self.bytes.data.translate(byte_classes), np.uint8)
        boundaries = np.ones(len(class_ids) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=boundaries[1:-1])
        boundaries[self.bytes.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        word_idx = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        self.starts = boundaries[word_idx]
        self.ends = boundaries[word_idx + 1]
        self.offsets = np.searchsorted(self.starts, self.bytes.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word by summing the hashes of its eight-byte blocks."""
        digits_at = self.bytes.digits()

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = (ends - starts).view(np.uint64)
            blocks = digits_at[starts] >> (64 - 8 * np.minimum(remaining_bytes, 8))
            return mix64(blocks + remaining_bytes * 0x9E3779B97F4A7C15)

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words] + 8
        ends = self.ends[long_words]
        n_blocks = (ends - starts + 7) // 8
        tail_hashes = hash_blocks(
            expand_ranges(starts, n_blocks, 8), np.repeat(ends, n_blocks)
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_blocks)[:-1]
        )
        return hashes
