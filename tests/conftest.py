"""Fixtures: a shared Spark session, a fresh lake per test, and the test data directories."""

import pytest

from epimart.lake import Lake
from epimart.session import build_session
from epimart.warehouse.catalog import Warehouse
from tests.awkward_data import write_edge_case_tables
from tests.support import get_sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def warehouse(lake):
    return Warehouse.trial(lake)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
