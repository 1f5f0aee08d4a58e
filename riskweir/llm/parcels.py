"""Shuffle one small record per token without the overhead of one Spark row per token.

Records are numpy structs whose `key` is a well-mixed 64-bit hash. They are bucketed by the key's
leading bits and packed into parcels: binary values that each hold records from a single bucket.
Parcels are byte-transposed so that shuffle compression eliminates near-constant byte columns.
"""

import copy
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

from riskweir.llm.kernels.arrays import run_starts

PARCELS_SCHEMA = "bucket long, kind int, records binary"

RECORDS_PER_BUCKET = 1 << 19
RECORDS_PER_PARCEL = 1 << 10

# Cap the fan-out of each shuffle at 2**BITS_PER_SHUFFLE to avoid underfilled parcels.
BITS_PER_SHUFFLE = 12

# Up to this many buckets, the parcel count stays low even if the parcels are underfilled.
_FEW_BUCKETS = 32

Batches = Iterator[pa.RecordBatch]
Chunks = Iterator[tuple[int, np.ndarray]]


def to_records(record: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns given in the dtype's field order."""
    records = np.empty(len(columns[0]), record)
    for name, column in zip(record.names, columns, strict=True):
        records[name] = column
    return records


def concat_and_sort_by_key(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate record arrays and sort the result by key."""
    records = np.concatenate(arrays) if len(arrays) > 1 else arrays[0]
    return records.take(np.argsort(records["key"]))


class Parcels:
    """Bucketing and serialization for one record dtype, sized by the expected record count.

    Using more buckets than memory requires balances the load across shuffle partitions. However,
    any bucket may send to any other, so extra buckets are added only while there are enough records
    to fill one parcel per bucket pair.
    """

    def __init__(self, spark: SparkSession, record: np.dtype, expected_records: float):
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        max_filled_buckets = max(
            math.sqrt(expected_records / RECORDS_PER_PARCEL), _FEW_BUCKETS
        )
        n_buckets = max(
            expected_records / RECORDS_PER_BUCKET,
            min(4 * n_partitions, max_filled_buckets),
        )
        self.record = record
        self.bits = min(math.ceil(math.log2(n_buckets)), 32)
        self._bits_by_shuffle = [
            *range(BITS_PER_SHUFFLE, self.bits, BITS_PER_SHUFFLE),
            self.bits,
        ]

    def of(self, record: np.dtype) -> "Parcels":
        """Return a copy with the same bucketing and a different record dtype."""
        clone = copy.copy(self)
        clone.record = record
        return clone

    def send(self, rows: DataFrame, map_fn: Callable[[Batches], Chunks]) -> DataFrame:
        """Apply `map_fn` to each partition and pack its output into parcels.

        `map_fn` must yield `(kind, records)` pairs with the records sorted by key.
        """
        initial_bits, *refinement_bits = self._bits_by_shuffle
        parcels = rows.mapInArrow(
            partial(self._packed, map_fn, initial_bits), PARCELS_SCHEMA
        )
        for bits in refinement_bits:
            rebucket = partial(self._packed, self._resort, bits)
            parcels = _partition_by_bucket(parcels).mapInArrow(rebucket, PARCELS_SCHEMA)
        return parcels

    def per_bucket(
        self,
        parcels: DataFrame,
        bucket_fn: Callable[[Chunks], Batches],
        schema: str,
        kind_overrides: Mapping[int, "Parcels"] | None = None,
    ) -> DataFrame:
        """Stream each bucket through `bucket_fn` in bounded single-kind chunks, ordered by kind.

        `kind_overrides` supplies the `Parcels` for kinds that use a different record dtype.
        """

        def process_buckets(batches: Batches) -> Batches:
            for bucket in self._buckets(batches, kind_overrides or {}):
                yield from bucket_fn(bucket)

        return _partition_by_bucket(parcels).mapInArrow(process_buckets, schema)

    def pack(
        self, kind: int, records: np.ndarray, bits: int | None = None
    ) -> pa.RecordBatch:
        """Serialize records, already grouped by bucket, into `PARCELS_SCHEMA` rows."""
        return _pack_by_bucket(
            kind, records, (records["key"] >> (64 - (bits or self.bits))).view(np.int64)
        )

    def read(self, batches: Batches) -> Iterator[np.ndarray]:
        """Deserialize `PARCELS_SCHEMA` rows into chunks of about `RECORDS_PER_BUCKET` records."""
        return self._unpack(
            payload.as_py() for batch in batches for payload in batch["records"]
        )

    def _unpack(self, payloads: Iterable[bytes]) -> Iterator[np.ndarray]:
        record_size = self.record.itemsize
        buffers = []
        n_buffered = 0
        for payload in payloads:
            buffers.append(np.frombuffer(payload, np.uint8).reshape(record_size, -1).T)
            n_buffered += len(buffers[-1])
            if n_buffered >= RECORDS_PER_BUCKET:
                yield self._joined(buffers, n_buffered)
                buffers, n_buffered = [], 0
        if n_buffered:
            yield self._joined(buffers, n_buffered)

    def _joined(self, buffers: list[np.ndarray], n_records: int) -> np.ndarray:
        records = np.empty(n_records, self.record)
        np.concatenate(buffers, out=records.view(np.uint8).reshape(n_records, -1))
        return records

    def _packed(self, map_fn: Callable[[Batches], Chunks], bits: int, batches: Batches):
        for kind, records in map_fn(batches):
            yield self.pack(kind, records, bits)

    def _resort(self, batches: Batches) -> Chunks:
        for bucket in self._buckets(batches, {}):
            for kind, records in bucket:
                yield kind, concat_and_sort_by_key(records)

    def _buckets(
        self, batches: Batches, kind_overrides: Mapping[int, "Parcels"]
    ) -> Iterator[Chunks]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for _, bucket in groupby(rows, itemgetter(0)):
            yield (
                (kind, records)
                for kind, kind_rows in groupby(bucket, itemgetter(1))
                for records in kind_overrides.get(kind, self)._unpack(
                    map(itemgetter(2), kind_rows)
                )
            )


class Route(NamedTuple):
    """A record dtype, its bucketing hash function and an optional map-side combiner."""

    record: np.dtype
    key_of: Callable[[np.ndarray], np.ndarray]
    combined: Callable[[np.ndarray], np.ndarray] = np.asarray


class Router:
    """Routes unsorted records of several kinds to buckets. Keys are computed, not shuffled.

    Each task buffers records by kind until there are enough to fill the parcels.
    """

    def __init__(self, parcels: Parcels, routes: Mapping[int, Route]):
        self._parcels, self._routes = parcels, routes
        self._kinds = {kind: parcels.of(route.record) for kind, route in routes.items()}
        self._first, *self._further = parcels._bits_by_shuffle

    def send(self, rows: DataFrame, map_fn: Callable[[Batches], Chunks]) -> DataFrame:
        """Apply `map_fn` to each partition and pack its output into parcels."""
        return rows.mapInArrow(
            partial(self._packed, map_fn, self._first), PARCELS_SCHEMA
        )

    def relay(
        self, parcels: DataFrame, bucket_fn: Callable[[Chunks], Chunks]
    ) -> DataFrame:
        """Apply `bucket_fn` to each bucket, ordered by kind, and pack its output into parcels."""
        return self.send(
            _partition_by_bucket(self._split(parcels)),
            partial(self._worked_on, bucket_fn),
        )

    def per_bucket(
        self, parcels: DataFrame, bucket_fn: Callable[[Chunks], Batches], schema: str
    ) -> DataFrame:
        """Like `relay`, but `bucket_fn` yields Arrow batches that match `schema`."""
        return self._parcels.per_bucket(
            self._split(parcels), bucket_fn, schema, self._kinds
        )

    def read(self, kind: int, batches: Batches) -> Iterator[np.ndarray]:
        """Deserialize parcels, which must all be of the given kind."""
        return self._kinds[kind].read(batches)

    def in_part(self, range_index: int, n_ranges: int) -> Column:
        """Return a filter for parcels in one of `n_ranges` (a power of two) equal key ranges."""
        return shiftright(col("bucket") * n_ranges, self._first) == range_index

    def first_key(self, kind: int, records: np.ndarray) -> int:
        """Return the lowest possible key of the bucket containing these records."""
        low_bits = 64 - self._parcels.bits
        return int(self._routes[kind].key_of(records[:1])[0]) >> low_bits << low_bits

    def _split(self, parcels: DataFrame) -> DataFrame:
        for bits in self._further:
            rebucket = partial(self._packed, partial(self._worked_on, iter), bits)
            parcels = _partition_by_bucket(parcels).mapInArrow(rebucket, PARCELS_SCHEMA)
        return parcels

    def _worked_on(
        self, bucket_fn: Callable[[Chunks], Chunks], batches: Batches
    ) -> Chunks:
        for bucket in self._parcels._buckets(batches, self._kinds):
            yield from bucket_fn(bucket)

    def _packed(self, map_fn: Callable[[Batches], Chunks], bits: int, batches: Batches):
        buffers = defaultdict(list)
        for kind, records in map_fn(batches):
            if len(records):
                buffers[kind].append(records)
                if sum(map(len, buffers[kind])) >= RECORDS_PER_BUCKET:
                    yield self._pack(kind, buffers.pop(kind), bits)
        for kind, arrays in buffers.items():
            yield self._pack(kind, arrays, bits)

    def _pack(self, kind: int, arrays: list[np.ndarray], bits: int) -> pa.RecordBatch:
        route = self._routes[kind]
        records = route.combined(concat_records(*arrays))
        buckets = (route.key_of(records) >> (64 - bits)).astype(
            np.min_scalar_type(2**bits - 1)
        )
        order = np.argsort(buckets, kind="stable")
        return _pack_by_bucket(kind, records.take(order), buckets.take(order))


def concat_records(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is faster than copying field by field."""
    if len(arrays) == 1:
        return arrays[0]
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _pack_by_bucket(
    kind: int, records: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    starts = np.union1d(
        run_starts(buckets), np.arange(0, len(records), RECORDS_PER_PARCEL)
    )
    byte_matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
    payloads = [
        byte_matrix[a:b].T.tobytes()
        for a, b in pairwise([*starts.tolist(), len(records)])
    ]
    columns = [buckets[starts].astype(np.int64), np.full(len(starts), kind, np.int32)]
    return pa.record_batch(
        [*columns, pa.array(payloads, "binary")], ["bucket", "kind", "records"]
    )


def _partition_by_bucket(parcels: DataFrame) -> DataFrame:
    return parcels.repartition("bucket").sortWithinPartitions("bucket", "kind")
