import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.builders import write_tables
from tests.sessions import LARGE_DATA_SETTINGS, local_session, session_with

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """A session that simulates large inputs by disabling size-based broadcasts."""
    return session_with(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(params=["spark", "as_if_large"])
def any_size(request) -> SparkSession:
    """Run a test with both sessions, to cover the small-input and large-input code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the generated dataset of 30,000 customers. Skips the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small, skewed edge-case tables in which individual hot keys hold a third of the rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
