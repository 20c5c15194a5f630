import pytest

from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    """Directory of sample tables with 1,000 documents."""
    return sample_dir
