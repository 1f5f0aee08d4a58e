"""SparkSession setup for the CLI and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# One hour of a high-volume user's events exceeds the default threshold of 4,096 rows, which makes
# the window operator fall back to a much slower, spillable buffer.
_WINDOW_ROWS_IN_MEMORY = 100_000


def build_session(app_name: str) -> SparkSession:
    """Get or create a SparkSession for a job. The master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.windowExec.buffer.in.memory.threshold", _WINDOW_ROWS_IN_MEMORY
        )
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
