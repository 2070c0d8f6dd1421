import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart import Warehouse
from playmart.operators import layout
from playmart.warehouse.changes import Transaction
from tests.helpers import fail_once
from tests.messy_data import generate_messy_tables, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(
            "spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("default-database"))
        )
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcasts so joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def tiny_broadcasts(spark):
    """Keep broadcasts enabled, but with a threshold too low to broadcast any whole table."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Prevent small shuffle partitions from being coalesced, to simulate a large dataset."""
    monkeypatch.setattr(layout, "_ROWS_PER_FILE", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse")).create()


@pytest.fixture(params=["before commit", "after commit"])
def crash(request, monkeypatch):
    """Provide a function that makes the next transaction crash at commit, without cleanup.

    The function returns whether the crash happens after the commit.
    """

    def inject_crash():
        fail_once(
            monkeypatch, Transaction, "commit", after=request.param == "after commit"
        )
        fail_once(monkeypatch, Transaction, "__exit__")
        return request.param == "after commit"

    return inject_crash


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(params=["sample", "messy"])
def data_dir(request):
    """Provide the sample dataset with broadcast joins, or the messy dataset without them."""
    if request.param == "messy":
        request.getfixturevalue("no_broadcast")
        return request.getfixturevalue("messy_dir")
    return str(request.getfixturevalue("data_root") / "sf0.01")
