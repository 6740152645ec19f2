import pytest

from starkiln.llm.hash_sets import MAX_HASHES_SETTING
from starkiln.session import settings
from tests.support import LARGE_DATA_CONF


@pytest.fixture(params=["small", "large"])
def either_route(request, spark):
    """Run a test once with the query plans for small data and once with broadcasting disabled."""
    with settings(
        spark,
        (
            {**LARGE_DATA_CONF, MAX_HASHES_SETTING: "-1"}
            if request.param == "large"
            else {}
        ),
    ):
        yield
