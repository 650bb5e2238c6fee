"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from cardflow.session import build_session
from tests import awkward_data
from tests.support import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a non-UTC time zone, since no result may depend on the zone."""
    session = build_session(
        "cardflow-tests",
        settings={
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread_out(spark):
    """Plan small data as if it were large: multiple partitions and no automatic broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with many ties, boundary values, nulls and duplicates."""
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which all five tables are empty."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})
