"""Read corpus tables from a data folder, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from riskweir.sources.inputs import input_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table]).parquet(input_path(data_dir, table))
