"""Readers for input tables, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from riskweir import schemas

INPUT_SCHEMAS = {
    "fraud_events": schemas.FRAUD_EVENT,
    "payments": schemas.PAYMENT,
    "fraud_messages": schemas.MESSAGE,
    "payment_messages": schemas.MESSAGE,
    "training_rows": schemas.TRAINING_ROW,
    "score_requests": schemas.SCORE_REQUEST,
    "score_replies": schemas.SCORE_REPLY,
    "model_versions": schemas.MODEL_VERSION,
    "model_runs": schemas.MODEL_RUN,
    "model_scalers": schemas.MODEL_SCALER,
    "model_trees": schemas.MODEL_TREE,
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))
