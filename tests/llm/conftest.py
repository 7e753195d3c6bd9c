import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to seven rows so that multi-row logic crosses batch boundaries."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "7")
    yield
    spark.conf.unset(conf_key)
