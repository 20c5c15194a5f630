import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from marketmart.session import build_session
from tests.marketplace import make_edge_case_marketplace, write_raw_tables
from tests.support import open_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has DST transitions that skip midnight. Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of raw sample tables with about 9,000 items."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Directory of sample tables with additional nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(path := get_test_data_path("odd")):
        pytest.skip(f"There is no {path}")
    return path


@pytest.fixture(scope="session")
def sample_db(sample_dir) -> duckdb.DuckDBPyConnection:
    return open_raw_tables(sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of edge-case tables: a few hundred rows with many nulls, ties, duplicates and orphaned foreign keys."""
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_marketplace(seed=1)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case raw tables."""
    return request.getfixturevalue(request.param)
