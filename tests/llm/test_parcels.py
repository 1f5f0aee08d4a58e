"""Test that records are shuffled in a few large batches (parcels) at any partition count."""

from operator import itemgetter

import numpy as np
import pytest

from riskweir.llm.kernels.arrays import mix64
from riskweir.llm.parcels import RECORDS_PER_BUCKET, Parcels, Route, Router, to_records
from riskweir.session import session_settings

RECORD_DTYPE = np.dtype([("key", "<u8"), ("number", "<i8")])


def with_partitions(spark, n_partitions):
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


@pytest.mark.parametrize("n_copies", [0, 50_000])
def test_high_partition_count_does_not_fragment_reshuffled_batches(spark, n_copies):
    def generate_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield 0, to_records(RECORD_DTYPE, mix64(np.maximum(ids, n_copies)), ids)

    def rekey_records(bucket):
        for record_type, records in bucket:
            yield record_type, to_records(
                RECORD_DTYPE, mix64(records["key"]), records["number"]
            )

    n_records = 200_000
    with with_partitions(spark, 70):
        router = Router(
            Parcels(spark, RECORD_DTYPE, n_records),
            {0: Route(RECORD_DTYPE, itemgetter("key"))},
        )
        shuffled = router.send(
            spark.range(n_records, numPartitions=4), generate_records
        )
        reshuffled = router.relay(shuffled, rekey_records).toArrow()
    output_records = np.concatenate([*router.read(0, reshuffled.to_batches())])
    assert np.array_equal(np.sort(output_records["number"]), np.arange(n_records))
    assert len(reshuffled) <= n_records / 100


@pytest.mark.parametrize("partitions", [1, 200, 20_000])
@pytest.mark.parametrize("n_records", [10**7, 10**9, 10**12])
def test_average_bucket_size_is_within_bounds(spark, partitions, n_records):
    with with_partitions(spark, partitions):
        n_buckets = 2 ** Parcels(spark, RECORD_DTYPE, n_records).bits
    assert RECORDS_PER_BUCKET / 10 <= n_records / n_buckets <= RECORDS_PER_BUCKET
