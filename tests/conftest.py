"""Fixtures for the shared Spark session, the sample tables and the synthetic edge-case tables."""

import os

import pytest

from pricewright.operators.skew import MIN_HEAVY_ROWS_SETTING
from pricewright.session import session_builder, settings
from pricewright.sources import keyed_table
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def tiny_dir(samples_root):
    return os.path.join(samples_root, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def frequent_snapshots(monkeypatch):
    """Make a ``KeyedTable`` write a snapshot whenever it has three commits."""
    monkeypatch.setattr(keyed_table, "MAX_COMMITS", 3)


@pytest.fixture
def small_groups_are_heavy(spark):
    """Lower the hot key threshold so that small inputs exercise the skew handling code."""
    with settings(
        spark,
        {
            MIN_HEAVY_ROWS_SETTING: "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
