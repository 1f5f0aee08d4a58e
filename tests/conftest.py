import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskweir.sources.warehouse import Warehouse
from tests import awkward
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset large enough to evaluate model quality."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward.INPUT_TABLES | awkward.REGISTRY
    )


@pytest.fixture(scope="session")
def no_model_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("no_model"), awkward.INPUT_TABLES)


@pytest.fixture(scope="session")
def no_rows_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("no_rows"), awkward.REGISTRY)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
