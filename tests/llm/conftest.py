import os

import pytest


@pytest.fixture(scope="session")
def odd(spark):
    """A small folder of tables with nulls and repeated rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def documents(spark, odd):
    return spark.read.parquet(os.path.join(odd, "documents.parquet"))
