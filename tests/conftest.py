"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from halfstar.operators.lookup import BROADCAST_LIMIT_CONF_KEY
from halfstar.session import get_or_create_session
from halfstar.sources.outputs import Output
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session that retries failed tasks once and uses an unusual time zone to expose time zone dependence."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
    }
    session = get_or_create_session("local[8,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """A copy of the smallest sample dataset with edge-case rows added."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    return made_up.copy_with_edge_case_rows(
        source_dir, tmp_path_factory.mktemp("sample")
    )


@pytest.fixture(scope="session")
def world(tmp_path_factory) -> made_up.SyntheticDataset:
    """A small synthetic dataset with known effects and user preferences, plus edge-case rows."""
    return made_up.build_synthetic_dataset(tmp_path_factory.mktemp("world"))


@pytest.fixture
def out(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "out put"))


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins by setting the size thresholds to zero."""
    spark.conf.set(BROADCAST_LIMIT_CONF_KEY, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_CONF_KEY)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles still run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
