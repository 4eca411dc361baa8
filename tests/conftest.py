"""Shared fixtures. All tests use one Spark session in a daylight saving time zone to expose UTC assumptions."""

import os

import pytest

from tests.odd_feed import write_empty_feed, write_edge_case_feed
from tickstrata import Warehouse, get_spark, tuning


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("managed")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseSerialGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
    }
    return get_spark("local[2]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    """Return a directory containing the sample datasets with edge-case rows added."""
    return write_edge_case_feed(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    return write_empty_feed(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_huge(spark):
    """Force the large-scale code paths on small inputs: series split into blocks, salted joins and many tiles."""
    settings = {
        tuning.BLOCK_ROWS: "7",
        tuning.BROADCAST_BYTES: "0",
        tuning.TILE_SERIES: "5",
    }
    settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
