import pytest
from pyspark.sql import SparkSession

from clientela.operators.joins import BROADCAST_LIMIT_KEY
from clientela.sources.tables import read_customers
from tests.builders import make_random_customers, update, write_tables
from tests.costs import measure_single_shuffle_bytes
from tests.sessions import session_with


@pytest.fixture(scope="session")
def tight(spark) -> SparkSession:
    """Return a session whose broadcast limit fits a prefilter for a few hundred keys, but not the keys themselves."""
    return session_with(
        spark,
        {BROADCAST_LIMIT_KEY: "3000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


@pytest.fixture(scope="session")
def market_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset and return its directory.

    It has 20,000 customers, 20 duplicate profiles, 20 near-duplicates, and 200 updates over two months,
    100 of which have new ids.
    """
    customers = make_random_customers(20_000)
    duplicates = [customers[i] | {"id": i} for i in range(20)]
    near_duplicates = [customers[i] | {"id": i, "recency": 500} for i in range(20, 40)]
    updates = [update(i, None) | customers[i] | {"recency": 0} for i in range(100, 200)]
    updates += [
        update(i, None, day=40) | customers[i] | {"id": i} for i in range(200, 300)
    ]
    data_dir = tmp_path_factory.mktemp("market")
    return write_tables(
        data_dir,
        campaign_customers=customers + duplicates + near_duplicates,
        customer_updates=updates,
    )


@pytest.fixture(scope="session")
def export_bytes(tight, market_dir) -> int:
    """Return the size in bytes of one full shuffle of the customer export."""
    return measure_single_shuffle_bytes(read_customers(tight, market_dir))
