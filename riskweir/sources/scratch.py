"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskweir.sources.files import ManagedFolder


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskweir-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a uniquely named scratch directory on shared storage."""
    return ManagedFolder(spark, f"{shared_folder(spark)}/riskweir", purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write an expensive DataFrame to Parquet and read it back to avoid recomputation.

    The files are retained, so a job's result can safely depend on them.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def stored(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame temporarily, deleting its files on exit."""
    with scratch_folder(rows.sparkSession, purpose) as scratch_dir:
        yield _write_and_read_back(rows, scratch_dir)


def _write_and_read_back(rows: DataFrame, scratch_dir: ManagedFolder) -> DataFrame:
    rows.write.parquet(scratch_dir.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.uri)
