"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from playcast import schemas
from playcast.operators.ordered import BLOCK_ROWS_CONF
from playcast.plans.warehouse import Warehouse
from playcast.session import build_session
from tests.rows import WEATHER_CODE_ROWS, frame

_JVM_OPTIONS = (
    # Results must not depend on the default charset, which is US-ASCII on hosts without a locale.
    "-Dfile.encoding=US-ASCII",
    # Tiny queries gain nothing from the slow, optimising JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)

# Task startup, plan descriptions and file creation dominate the suite's thousands of tiny queries.
_SMALL_QUERY_CONF = {
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            **_SMALL_QUERY_CONF,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), database="under_test")


@pytest.fixture
def codes(spark):
    return frame(spark, schemas.WEATHER_CODES, WEATHER_CODE_ROWS)


@pytest.fixture(params=["whole groups", "split groups"])
def splitting(request, spark):
    """Run a test twice: with the default block size, and with one small enough to split groups."""
    split_groups = request.param == "split groups"
    if split_groups:
        spark.conf.set(BLOCK_ROWS_CONF, "7")
    yield split_groups
    spark.conf.unset(BLOCK_ROWS_CONF)
