import pytest

from tests.support import settings


@pytest.fixture(scope="session")
def corpus_dir(data_dirs) -> str:
    return data_dirs["realistic"]


@pytest.fixture
def many_tasks(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic cluster plans."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield
