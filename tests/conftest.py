import os

import pytest

from pairday.session import create_local_session
from tests.made_up import EdgeCaseShop, write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(memory="8g")
    # Results must not depend on the session time zone, so run the tests in one far from UTC.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Marquesas")
    return session


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EdgeCaseShop(1).tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
