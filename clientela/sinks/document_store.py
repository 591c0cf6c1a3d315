"""A document database sink that writes from the executors through a Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DocumentStore:
    """A document database accessed through a Spark data source.

    ``connector`` names a data source on the cluster that accepts a ``collection`` option, such as 'mongodb'.
    Set credentials in the connector's Spark session configuration, not in ``options``.
    """

    connector: str
    options: Mapping[str, str] = field(default_factory=dict)

    def replace(self, collection: str, documents_df: DataFrame) -> None:
        """Overwrite the collection with ``documents_df``. Atomicity depends on the database."""
        documents_df.write.format(self.connector).options(
            **self.options, collection=collection
        ).mode("overwrite").save()
