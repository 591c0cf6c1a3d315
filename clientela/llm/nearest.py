"""Euclidean nearest-neighbour search using one vantage-point tree per shard.

Every query block is searched against every shard, so queries are shuffled once per shard and trees once per block.
Shards and blocks are therefore as large as comfortably fits in a task: 32 MB of float32 components each.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, explode, lit, row_number, sequence

from clientela.llm.tasks import choose_group_count, assign_group
from clientela.llm.vantage_tree import VantageTree
from clientela.llm.vectors import (
    deduplicate_vectors_by_id,
    to_matrix,
    filter_valid_vectors,
)
from clientela.workspace import stage

_TREES_DDL = "dimension int, shard int, ids binary, points binary, shells binary"

# Query batch size for a single tree traversal, measured in vector components.
_COMPONENTS_PER_SEARCH = 1 << 19


@dataclass(frozen=True)
class VantageIndex:
    """A sharded vector index. ``trees`` has one row per shard and dimension, and can be saved as a table and reused.

    Null ids, null or zero vectors, and vectors with a null or non-finite component are dropped. Rows are deduplicated
    by id. Queries are only compared with vectors of the same dimension. Empty input gives empty output.
    """

    trees: DataFrame
    n_shards: int

    @classmethod
    def build(cls, embeddings: DataFrame, shard_components: int = 1 << 23) -> Self:
        """Index each ``vec_id`` and ``embedding``, sharding by id hash so that duplicate vectors cannot cause skew."""
        vectors = deduplicate_vectors_by_id(embeddings)
        n_shards = choose_group_count(
            embeddings.sparkSession,
            vectors.size,
            shard_components,
            smallest_share=1 / 128,
        )
        shards = (
            filter_valid_vectors(vectors.rows)
            .withColumn("shard", assign_group(n_shards, "id"))
            .groupBy("dimension", "shard")
        )
        return cls(stage(shards.applyInArrow(_build_tree, _TREES_DDL)), n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        factor: float = 1.0,
        block_components: int = 1 << 23,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query, excluding self-matches.

        The output has ``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance). Ties go to the smaller id.
        The search is exact when ``factor`` is 1. Larger values prune more, and each distance is then at most
        ``factor`` times the true distance at that rank. Queries are sent to the shards in blocks.
        """
        if k < 1 or factor < 1:
            raise ValueError("k and factor must be at least 1")

        def search_block(trees: pa.Table, block: pa.Table) -> pa.Table:
            if not trees.num_rows or not block.num_rows:
                return pa.table(
                    {
                        "query_id": block["id"][:0],
                        "vec_id": block["id"][:0],
                        "score": np.empty(0),
                    }
                )
            tree = _load_tree(trees)
            batch_size = max(1, _COMPONENTS_PER_SEARCH // block["dimension"][0].as_py())
            return pa.concat_tables(
                _search_tree(tree, block.slice(i, batch_size), k, factor)
                for i in range(0, len(block), batch_size)
            )

        query_vectors = deduplicate_vectors_by_id(queries)
        n_blocks = query_vectors.size // block_components + 1
        blocks = filter_valid_vectors(query_vectors.rows).withColumns(
            {
                "block": assign_group(n_blocks, "id"),
                "shard": _explode_range(self.n_shards),
            }
        )
        group_keys = "dimension", "shard", "block"
        cogrouped = (
            self.trees.withColumn("block", _explode_range(n_blocks))
            .groupBy(*group_keys)
            .cogroup(blocks.groupBy(*group_keys))
        )
        candidates = cogrouped.applyInArrow(
            search_block, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``. Useful for tuning the pruning factor."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(avg(coalesce("hit", lit(0)))).first()[0]


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _search_tree(
    tree: VantageTree, queries: pa.Table, k: int, factor: float
) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    nearest = tree.search(query_ids, to_matrix(queries["vector"]), k, factor)
    hits = np.nonzero(np.isfinite(nearest.distances))
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": nearest.ids[hits],
            "score": nearest.distances[hits],
        }
    )


def _build_tree(shard: pa.Table) -> pa.Table:
    """Build a shard's tree and serialize it as one row. Float32 input is stored as float32, which is lossless."""
    tree = VantageTree.build(shard["id"].to_numpy(), to_matrix(shard["vector"]))
    if shard["vector"].type.value_type == pa.float32():
        tree = replace(tree, points=tree.points.astype(np.float32))
    arrays = {name: [values.tobytes()] for name, values in vars(tree).items()}
    return pa.table(
        {"dimension": shard["dimension"][:1], "shard": shard["shard"][:1], **arrays}
    )


def _load_tree(trees: pa.Table) -> VantageTree:
    dimension, ids, points, shells = (
        trees[name][0].as_py() for name in ("dimension", "ids", "points", "shells")
    )
    ids = np.frombuffer(ids, np.int64)
    points = np.frombuffer(points, f"f{len(points) // (len(ids) * dimension)}").astype(
        np.float64, copy=False
    )
    return VantageTree(
        ids, points.reshape(-1, dimension), np.frombuffer(shells).reshape(-1, 2, 2)
    )
