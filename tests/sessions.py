"""SparkSession helpers for tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from clientela.operators.joins import BROADCAST_LIMIT_KEY
from clientela.session import build_session

# Disable broadcasts and partition coalescing so that small inputs exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def local_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with its own settings and temporary views, sharing the same SparkContext."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
