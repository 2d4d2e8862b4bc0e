"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from termatlas.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-Xms3g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            f" -Dderby.stream.error.file={tmp_dir / 'derby.log'}"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["small", "awkward"])
def data(request):
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture(scope="module")
def side_by_side(request):
    """Return a helper that runs `func` concurrently for each selected value of a test parameter.

    Values come from the requesting module's tests. Query planning dominates the runtime on tiny
    tables, so concurrency speeds up a parameter sweep considerably.
    """

    def run_concurrently(param_name, func):
        tests = [
            test for test in request.session.items if test.module is request.module
        ]
        values = {
            test.callspec.params[param_name]
            for test in tests
            if hasattr(test, "callspec")
        }
        with ThreadPoolExecutor(6) as pool:
            return {value: pool.submit(func, value) for value in values}

    return run_concurrently


@pytest.fixture
def settings(spark):
    """Yield a helper that overrides the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins, treating every lookup table as too large."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
