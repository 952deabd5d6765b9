import pytest

from tests.support import settings


@pytest.fixture
def many_partitions(spark):
    """Simulate large tables: disable broadcasts and partition coalescing, shrink Arrow batches."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield
