import pytest

from starkiln.session import build_session, settings
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.warehouse import Warehouse
from tests import awkward_data
from tests.support import LARGE_DATA_CONF, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), awkward_data.extracts(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark):
    with scratch_scope():
        yield Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_route(request, spark):
    """Run a test once with the query plans for small data and once with those for large, skewed data."""
    with settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield
