"""Trailing window sums over previously arrived rows, for events that arrive out of order.

A window frame can bound arrival order or event time, but not both. This merge-sort tree, built
level by level, handles both in O(n log^2 n) for n rows, regardless of window size. Amounts are
never subtracted, so a very large one can't cause precision loss in windows that exclude it.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup record batches sorted by `key` so that no key is split across output tables."""
    buffered = []
    for batch in batches:
        if last_group_start := batch[key].index(batch[key][-1]).as_py():
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def trailing_window_sums(
    user: np.ndarray,
    time: np.ndarray,
    count: np.ndarray,
    amount: np.ndarray,
    widths: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """For each width and row i, sum `count` and `amount` over the user's rows j <= i in i's window.

    `user` holds small integer codes. The window of row i is [time[i] - width, time[i]].
    """
    n = len(time)
    unique_times, time_rank = np.unique(time, return_inverse=True)
    user_offset = user.astype(np.int64) * len(unique_times)
    time_order = np.argsort(user_offset + time_rank, kind="stable")
    sorted_keys = (user_offset + time_rank)[time_order]
    # When sorted by user and time, a row's window covers blocks `start` to `stop` - 1.
    lower_bounds = user_offset + np.searchsorted(
        unique_times, time - np.array(widths)[:, None]
    )
    start = np.searchsorted(sorted_keys, lower_bounds[:, time_order])
    stop = np.searchsorted(sorted_keys, sorted_keys, side="right")

    values = np.append(count, 0), np.append(amount, 0.0)
    totals = [np.zeros(start.shape, col.dtype) for col in values]
    blocks, size = time_order, 1
    while (active := start < stop).any():
        # Each block is sorted by arrival order, so the rows before row i form a prefix.
        blocks = np.sort(
            np.append(blocks, np.full(-blocks.size % size, n)).reshape(-1, size)
        )
        prefix_sums = [
            np.pad(col[blocks].cumsum(axis=1), ((0, 0), (1, 0))).ravel()
            for col in values
        ]
        index = (blocks + np.arange(len(blocks))[:, None] * (n + 1)).ravel()
        for window in range(len(widths)):
            # Add a block at either end of the range now if its sibling is outside the range.
            for bound, shift in ((start[window], 0), (stop, 1)):
                unpaired = np.flatnonzero(active[window] & (bound & 1 == 1))
                block = bound[unpaired] - shift
                prefix_end = np.searchsorted(
                    index, block * (n + 1) + time_order[unpaired], side="right"
                )
                for total, sums in zip(totals, prefix_sums):
                    total[window][unpaired] += sums[prefix_end + block]
        start, stop, size = (start + 1) >> 1, stop >> 1, size * 2
    arrival_order = np.argsort(time_order)
    return totals[0][:, arrival_order], totals[1][:, arrival_order]
