import os
from pathlib import Path

import pytest

from runlens import schemas
from runlens.operators.incidents import playbook_advisor
from runlens.session import start_session
from runlens.sources.store import Store
from tests.builders import make_df
from tests.comparison import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.log.level": "ERROR",
    }
    session = start_session("runlens tests", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def source_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(source_dir):
    return connect_duckdb(source_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), grain="day")


@pytest.fixture
def advisor(spark):
    playbook_rows = [
        ("timeout", "Shorten {model} or raise the limit on {warehouse}."),
        ("logic_error", "Read the latest change to {model}."),
        ("warehouse_too_small", "Move {model} one size up."),
    ]
    return playbook_advisor(make_df(spark, schemas.FIX_PLAYBOOK, playbook_rows))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small inputs use all shuffle partitions, like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def plain_session(spark):
    """Return a session that plans small inputs like large ones, without runlens's skew setting."""
    session = spark.newSession()
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
