"""Shared fixtures for the Spark session and input feed directories."""

import pytest

from tarnflow.operators.joins import BROADCAST_LIMIT_SETTING
from tarnflow.session import build_session, session_settings
from tests.awkward_feeds import write_feeds
from tests.support import data_dir

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tarnflow tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Fail any test that triggers an implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.fixture(params=["typical", "awkward", "empty"])
def feeds_dir(request):
    """Parametrize a test over the typical, edge-case and empty feed directories."""
    if request.param == "typical":
        return data_dir("sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to exercise the code path used for large lookup tables."""
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture
def foreign_settings(spark):
    """Apply non-default session settings that must not affect any result."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    with session_settings(spark, settings):
        yield
