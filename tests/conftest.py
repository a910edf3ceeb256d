"""Shared fixtures: the Spark session, temporary databases and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tallyhouse.scratch import release_scratch
from tallyhouse.session import build_session
from tallyhouse.sources.tables import Database, create_scratch_database
from tests import odd_tables

# Each Hypothesis example runs a Spark job, so use a few examples with a batch of rows in each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # An unusual offset with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    with build_session("tallyhouse-tests", "local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        if not session.conf.get("spark.checkpoint.dir", None):
            session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
        yield session
        release_scratch(session)


@pytest.fixture
def database(spark: SparkSession) -> Database:
    return create_scratch_database(spark)


@pytest.fixture
def jdbc_url(spark: SparkSession, tmp_path: Path) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in the Spark JVM."""
    log_path = str(tmp_path / "derby.log")
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", log_path)
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("empty"), {})
