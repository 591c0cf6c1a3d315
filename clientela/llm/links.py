"""Compute link counts and connected components from similar pairs without materializing the pairs.

A cluster of near-duplicates has a quadratic number of links. Instead of one row per link, each task emits
one row per linked item, with its link count and the minimum id in its task-local component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from clientela.operators.components import connected_components
from clientela.operators.joins import join_lookup
from clientela.workspace import checkpoint

TALLY_SCHEMA = "id long, n_links long, reaches long"


class LinkTally:
    """Link counter and union-find for the items of one task. Each item represents ``n_copies`` rows."""

    def __init__(self, ids: np.ndarray, n_copies: np.ndarray):
        self._ids, self._n_copies = ids, n_copies
        self._n_links = np.zeros(len(ids), np.int64)
        self._root = np.arange(len(ids))

    def add(self, left_idx: np.ndarray, right_idx: np.ndarray) -> None:
        """Record links between the items at the given indices. Each pair must be added only once."""
        np.add.at(self._n_links, left_idx, self._n_copies[right_idx])
        np.add.at(self._n_links, right_idx, self._n_copies[left_idx])
        while (roots_differ := self._root[left_idx] != self._root[right_idx]).any():
            left_idx = self._root[left_idx[roots_differ]]
            right_idx = self._root[right_idx[roots_differ]]
            np.minimum.at(
                self._root,
                np.maximum(left_idx, right_idx),
                np.minimum(left_idx, right_idx),
            )
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def table(self) -> pa.Table:
        """Return one :data:`TALLY_SCHEMA` row for each item with at least one link."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._root, self._ids)
        rows = pa.table(
            {"id": self._ids, "n_links": self._n_links, "reaches": min_ids[self._root]}
        )
        return rows.filter(self._n_links > 0)


def select_representatives(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop ``duplicates`` by ``id`` and add ``n_copies``: how many rows each remaining row represents, itself included."""
    copy_counts = duplicates.groupBy(col("first_id").alias("id")).agg(
        (count("*") + 1).alias("n_copies")
    )
    weights = copy_counts.unionByName(duplicates.select("id", lit(0).alias("n_copies")))
    weighted = join_lookup(df, weights, ["id"], "left", hot_keys=False)
    return weighted.fillna(1, "n_copies").filter("n_copies > 0")


def assign_components(
    representatives: DataFrame, duplicates: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Return one row per representative and per exact duplicate, with ``n_links`` and ``component_id``.

    Duplicates inherit all other columns from their representative, and count as linked to it and to each other.
    """
    tallies = checkpoint(tallies)
    roots = connected_components(tallies.select("id", "reaches")).withColumnRenamed(
        "member", "id"
    )
    link_stats = (
        tallies.unionByName(roots, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"), F.min("root").alias("component_id"))
    )
    components = join_lookup(
        representatives, link_stats, ["id"], "left", hot_keys=False
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)) + col("n_copies") - 1,
            "component_id": coalesce("component_id", "id"),
        }
    )
    originals = components.filter("n_copies > 1").withColumnRenamed("id", "first_id")
    return components.unionByName(
        join_lookup(duplicates, originals, ["first_id"]).drop("first_id")
    ).drop("n_copies")
