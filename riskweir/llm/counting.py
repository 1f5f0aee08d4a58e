"""Aggregate a fixed-size array of counters over all texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweir.llm.kernels.text import CHUNK_BYTES, rebatch_by_size
from riskweir.llm.parcels import Batches

_COUNTERS_PER_PAGE = 4096
_PAGES_SCHEMA = "page long, counts binary"


def total_counts(
    texts: DataFrame,
    update_counts: Callable[[np.ndarray, Batches], None],
    n_counters: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Run `update_counts` on the chunks of each partition and sum the resulting counter arrays.

    Partial counts are summed page by page on the executors, so only the totals are collected.
    """
    shape = (-(-n_counters // _COUNTERS_PER_PAGE), _COUNTERS_PER_PAGE)

    def count_partition(batches: Batches) -> Batches:
        pages = np.zeros(shape, np.int64)
        update_counts(
            pages.reshape(-1)[:n_counters], rebatch_by_size(batches, chunk_bytes)
        )
        nonzero_pages = np.flatnonzero(pages.any(axis=1))
        payloads = pa.array(
            [pages[page].tobytes() for page in nonzero_pages], pa.binary()
        )
        yield pa.record_batch({"page": nonzero_pages, "counts": payloads})

    def sum_page_counts(batches: Batches) -> Batches:
        total = np.zeros(_COUNTERS_PER_PAGE, np.int64)
        for batch in batches:
            for payload in batch["counts"]:
                total += np.frombuffer(payload.as_buffer(), np.int64)
        yield pa.record_batch({"page": batch["page"][:1], "counts": [total.tobytes()]})

    by_page = texts.mapInArrow(count_partition, _PAGES_SCHEMA).groupBy("page")
    totals = np.zeros(shape, np.int64)
    for page, counts in by_page.applyInArrow(sum_page_counts, _PAGES_SCHEMA).collect():
        totals[page] = np.frombuffer(counts, np.int64)
    return totals.reshape(-1)[:n_counters]
