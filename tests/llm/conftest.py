"""Shared Spark session fixture for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from patronlake.session import clone_session
from tests.conftest import FORCE_SHUFFLE_CONFIG


@pytest.fixture(scope="session")
def session(spark) -> SparkSession:
    """Return a session that uses shuffle joins instead of broadcast joins, with small Arrow batches."""
    return clone_session(
        spark,
        FORCE_SHUFFLE_CONFIG | {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"},
    )
