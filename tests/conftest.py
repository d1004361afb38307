import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from quakelight.operators.series import CHUNK_ROWS_SETTING
from quakelight.session import build_session
from quakelight.sources.tables import small_table
from tests.support.odd_fleet import write_edge_case_fleet

# The suite runs thousands of tiny jobs, which finish faster without the optimising JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -XX:MetaspaceSize=512m -Xmn256m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with build_session("local[*]", settings) as session:
        yield session


@pytest.fixture(scope="session")
def chunked_spark(spark) -> SparkSession:
    """Return a session in a DST time zone that chunks series as short as 80 rows, to simulate a high-volume site."""
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, "40")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("odd_fleet"))


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
