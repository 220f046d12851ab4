"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from kerbside.scale.grouped import MAX_GROUP_ROWS_SETTING
from kerbside.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.made_up import write_inputs

pytest.register_assert_rewrite("tests.comparing")

# Tests are too short to benefit from the optimising JIT compiler, and Hadoop spawns a process for each local file.
_FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local SparkSession. Its time zone has a fractional UTC offset, which must not affect any result."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(_FAST_STARTUP_JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return start_session("local[4]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample data for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of realistic sample input tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    """Generate the edge-case input tables as lists of dictionaries."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_tasks(configure):
    """Treat groups of a few dozen rows as oversized, and use small Arrow batches."""
    configure(MAX_GROUP_ROWS_SETTING, 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["whole", "split"])
def any_task_size(request):
    """Run a test once with the default settings and once with ``tiny_tasks``."""
    if request.param == "split":
        request.getfixturevalue("tiny_tasks")
