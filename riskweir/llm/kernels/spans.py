"""Operations on half-open position ranges (spans) in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskweir.llm.kernels.arrays import build_struct_lists

# Sort keys pack the position into these low bits and the row above them, so one sort covers all rows.
_POSITION_BITS = 32


class Spans(NamedTuple):
    """Half-open ranges in a batch of texts. `rows` holds the row index of each span's text."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def flat(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and ends as positions in the concatenated texts, given their offsets."""
        return offsets[self.rows] + self.starts, offsets[self.rows] + self.ends

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans, returning the non-empty results in sorted order."""
        starts, ends = map(np.sort, _to_sort_keys(self))
        is_group_start = np.ones(len(starts), bool)
        is_group_start[1:] = starts[1:] > ends[:-1]
        return _decode_non_empty_spans(
            starts[is_group_start], ends[np.roll(is_group_start, -1)]
        )

    def to_lists(self, n_rows: int) -> pa.Array:
        """Convert to one list of `struct<start, end>` per row. Spans must already be sorted."""
        bounds = {
            "start": self.starts.astype(np.int32),
            "end": self.ends.astype(np.int32),
        }
        return build_struct_lists(self.rows, n_rows, **bounds)


def read_spans(span_lists: pa.Array) -> Spans:
    """Read one list of `struct<start, end>` per row and return the merged spans."""
    starts, ends = (bounds.to_numpy() for bounds in span_lists.flatten().flatten())
    return Spans(pc.list_parent_indices(span_lists).to_numpy(), starts, ends).merged()


def covered_by_windows(
    candidates: pa.Array, excluded: pa.Array, width: int
) -> pa.Array:
    """Return each row's merged spans covered by windows starting at non-excluded candidates.

    The `excluded` positions must be a subset of `candidates`.
    """
    starts, ends = _to_sort_keys(read_spans(candidates))
    gap_starts, gap_ends = _to_sort_keys(read_spans(excluded))
    remaining = _decode_non_empty_spans(
        np.sort(np.append(starts, gap_ends)), np.sort(np.append(ends, gap_starts))
    )
    return (
        remaining._replace(ends=remaining.ends + width - 1)
        .merged()
        .to_lists(len(candidates))
    )


def _to_sort_keys(spans: Spans) -> tuple[np.ndarray, np.ndarray]:
    row_prefixes = spans.rows << _POSITION_BITS
    return row_prefixes + spans.starts, row_prefixes + spans.ends


def _decode_non_empty_spans(starts: np.ndarray, ends: np.ndarray) -> Spans:
    starts, ends = starts[starts < ends], ends[starts < ends]
    rows = starts >> _POSITION_BITS
    return Spans(
        rows, starts - (rows << _POSITION_BITS), ends - (rows << _POSITION_BITS)
    )
