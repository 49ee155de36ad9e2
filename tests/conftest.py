import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from loadcast.plans.inputs import Inputs
from loadcast.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry and a DST time zone to expose time zone dependencies."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture
def tables_with(tmp_path_factory):
    """Return a factory that writes the edge-case tables, with overrides, to a new directory."""

    def make_data_dir(**overrides):
        return write_tables(
            tmp_path_factory.mktemp("tables"), {**awkward.TABLES, **overrides}
        )

    return make_data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory where only the region mapping, lookup and model tables have rows."""
    static_tables = {"load_regions", "lookup_entries", "saved_models", "model_nodes"}
    tables = {
        name: rows if name in static_tables else []
        for name, rows in awkward.TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def configure(spark):
    """Yield a setter for session config and restore the original values after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def background(spark):
    """Yield a thread pool for concurrent jobs, since jobs on small tables are mostly idle."""
    pool = ThreadPoolExecutor(5)
    yield pool
    pool.shutdown(cancel_futures=True)
