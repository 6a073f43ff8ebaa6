"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from patronage.clustering import kmeans
from patronage.operators import gaps, lookup, ordering, skew, uploads
from patronage.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.event_log import EventLog


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "patronage-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(get_sample_data_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture
def events(spark):
    """Capture the Spark events logged from this point on."""
    return EventLog(spark, Path(spark.sparkContext.getConf().get("spark.eventLog.dir")))


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Force the large-input code paths by lowering the thresholds for broadcasts and single-task processing."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(kmeans, "MAX_PARTIAL_TOTALS", 0)
    monkeypatch.setattr(skew, "LARGE_ACCOUNT_ORDERS", 20)
    monkeypatch.setattr(gaps, "COPIES_PER_PIECE", 3)
    monkeypatch.setattr(uploads, "LARGE_FILE_BYTES", 100)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default thresholds and with the large-input code paths forced."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
