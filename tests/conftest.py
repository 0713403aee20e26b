"""Shared Spark session and snapshot fixtures."""

import os

import pytest

from quietdesk import build_session
from quietdesk.operators.skew import MAX_GROUP_ROWS_SETTING
from quietdesk.runtime.scratch import scratch_scope
from tests import awkward_snapshot
from tests.support import temporary_settings, write_snapshot


@pytest.fixture(scope="session")
def spark():
    """A session with two attempts per task and a DST time zone. Results must not depend on the time zone."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def hot_groups(spark):
    """Simulate large data by treating groups of over five rows as skewed and lowering the broadcast threshold."""
    conf_overrides = {
        MAX_GROUP_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def either_route(request):
    if request.param == "hot":
        request.getfixturevalue("hot_groups")


@pytest.fixture(scope="session")
def sample():
    """A snapshot of 10,000 tickets."""
    return _get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """A snapshot of 100,000 tickets."""
    return _get_snapshot_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A small snapshot of edge cases."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **awkward_snapshot.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A snapshot of empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


def _get_snapshot_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
