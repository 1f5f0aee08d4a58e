"""Jobs that inspect and repair the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweir.models.registry import ModelRegistry


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version, its run and a summary of the artifacts scoring loads."""
    return ModelRegistry(spark, data_dir).latest_versions()


def register_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register finished but unregistered runs in a copy of the registry and return all versions.

    A run qualifies once it has logged an F1 score and saved a scaler and both forests. Runs are
    registered oldest first, and gaps in version numbers are never filled.
    """
    registry = ModelRegistry(spark, data_dir).scratch_copy()
    new_versions = registry.register_finished_runs()
    is_new = (col("name") == registry.name) & col("version").isin(new_versions)
    return registry.versions().select(
        "name", "version", "run_id", is_new.alias("is_new")
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged params, metrics and model version of each training run.

    If a key was logged more than once, its latest value is used. Unparseable numbers become null.
    """
    return ModelRegistry(spark, data_dir).run_summaries()
