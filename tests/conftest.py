"""Shared pytest fixtures."""

from pathlib import Path
from unittest import mock

import pytest

from martwright import Warehouse, build_session
from martwright.operators import skew
from tests.support import get_data_dir, settings


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        help="folder under TEST_DATA_DIR; by default odd if it exists, else sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that uses all cores and retries a failed task once."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Fail on implicit cross joins in every job under test.
            "spark.sql.crossJoin.enabled": "false",
            # A time zone with DST exposes accidental conversions of wall-clock times.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the input data directory, preferring the dataset with nulls, duplicate rows and duplicate keys."""
    default = "odd" if Path(get_data_dir("odd")).is_dir() else "sf0.01"
    return get_data_dir(request.config.getoption("--data-set", None) or default)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), "test")


@pytest.fixture
def as_if_large(spark, request):
    """Force the large-data code paths by disabling broadcast joins and splitting reads across tasks."""
    uses_data_dir = "data_dir" in request.fixturenames
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "32768" if uses_data_dir else "2048",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test twice to cover both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return request.param


@pytest.fixture
def each_size_path(request):
    """Provide an iterator that yields once normally, then with large-data settings if the code checked a data size."""

    def iter_sizes():
        yield "small"
        if size_spy.called:
            request.getfixturevalue("as_if_large")
            yield "large"

    with mock.patch.object(skew, "_bytes", wraps=skew._bytes) as size_spy:
        yield iter_sizes()
