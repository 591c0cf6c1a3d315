"""Nearest-neighbour join for low-dimensional points.

The space is partitioned into cells with roughly equal target counts and searched in two passes: each query is
matched within its own cell, then against other cells close enough to contain a better match. Cells with many
queries are sharded across tasks, so skew from duplicate points or outlying regions does not overload one task.
The cells depend only on the targets, so matches are independent of the session configuration.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clientela.functions.arithmetic import ceil_div
from clientela.operators import kdtree
from clientela.operators.joins import Lookup, join_lookup
from clientela.operators.kdtree import KdTree, TargetIndex
from clientela.operators.sampling import sample_matrix
from clientela.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

POINTS_PER_TASK = 200_000

# Minimum cell count, so the search is parallelized even for small tables.
MIN_CELLS = 16

# Cell boundaries are computed from a sample of the targets.
SAMPLE_PER_CELL = 64
MAX_SAMPLE = 2_000_000

# Each row includes the distance to its best match so far, which bounds any further search.
_LOCATED_DDL = "id bigint, point array<double>, distance double, cell bigint"
_MATCHED_DDL = "id bigint, point array<double>, distance double, target_id bigint"

# Pickle the task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    features: Sequence[str],
    approx_factor: float = 1.0,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return a ``target_id`` and its exact Euclidean ``distance`` for each query ``id``.

    Both inputs need a unique bigint ``id`` and double ``features`` columns, and should be materialized. A match
    is at most ``approx_factor`` times as far as the nearest target; larger factors prune more of the search.
    Query points are deduplicated before searching. The result is empty if there are no targets.
    """
    initial_columns = (
        "id",
        array(*features).alias("point"),
        lit(math.inf).alias("distance"),
    )
    unique_targets, metrics = checkpoint_with_metrics(
        targets.groupBy(*features).agg(F.min("id").alias("id")), rows=count("*")
    )
    if not metrics["rows"]:
        return queries.limit(0).select(
            "id", col("id").alias("target_id"), lit(math.inf).alias("distance")
        )

    n_cells = max(math.ceil(metrics["rows"] / points_per_task), MIN_CELLS)
    sample = sample_matrix(
        unique_targets,
        "id",
        features,
        min(n_cells * SAMPLE_PER_CELL, MAX_SAMPLE),
        metrics["rows"],
    )
    tree = KdTree(sample, math.ceil(len(sample) / n_cells))

    def with_cell(points: DataFrame) -> DataFrame:
        return checkpoint(
            points.select(*initial_columns).withColumn("cell", _assign_cell(tree))
        )

    def expand_to_nearby_cells(matches: pa.Table) -> pa.Table:
        query_idx, cells = tree.others_in_reach(
            _coordinates(matches), matches["distance"].to_numpy() / approx_factor
        )
        return _append_columns(matches.take(query_idx), cell=cells)

    query_cells = with_cell(queries.groupBy(*features).agg(F.min("id").alias("id")))
    target_cells = with_cell(unique_targets)
    initial_matches = checkpoint(
        _match_by_cell(query_cells, target_cells, approx_factor, points_per_task)
    )
    expanded_queries = checkpoint(
        _map_tables(
            initial_matches, expand_to_nearby_cells, _LOCATED_DDL, points_per_task
        )
    )
    matches = initial_matches.union(
        _match_by_cell(expanded_queries, target_cells, approx_factor, points_per_task)
    )
    coordinates = (col("point")[i].alias(feature) for i, feature in enumerate(features))
    best = matches.groupBy(*coordinates).agg(
        F.min(struct("distance", "target_id")).alias("best")
    )
    return join_lookup(queries, best.select(*features, "best.*"), features).select(
        "id", "target_id", "distance"
    )


def _assign_cell(tree: KdTree) -> Column:
    """Compute the cell of ``point`` in the JVM. Each array is sent as one string rather than element by element."""
    left_child, axis, split = (
        F.split(lit(",".join(map(repr, values.tolist()))), ",").cast(
            f"array<{element_type}>"
        )
        for values, element_type in zip(tree.cuts(), ("int", "int", "double"))
    )

    def descend(node: Column, _: Column) -> Column:
        is_right = col("point")[axis[node]] >= split[node]
        return when(left_child[node] == 0, node).otherwise(
            left_child[node] + is_right.cast("int")
        )

    return aggregate(array_repeat(lit(0), tree.depth()), lit(0), descend).cast("bigint")


def _match_by_cell(
    queries: DataFrame, targets: DataFrame, approx_factor: float, points_per_task: int
) -> DataFrame:
    """Match queries within their assigned cell, replicating the cell's targets to each query shard."""
    shard_counts = Lookup.of(
        queries.groupBy("cell").agg(
            ceil_div(count("*"), points_per_task).alias("shards")
        )
    )
    sharded = shard_counts.join(queries, ["cell"]).withColumn(
        "shard", pmod(xxhash64("id"), "shards")
    )
    replicated = shard_counts.join(targets, ["cell"]).withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    left, right = (
        df.repartition(n_partitions, "cell", "shard").groupBy("cell", "shard")
        for df in (sharded, replicated)
    )
    return left.cogroup(right).applyInArrow(
        lambda shard_queries, cell_targets: _find_closer_matches(
            shard_queries, _build_index(cell_targets), approx_factor
        ),
        _MATCHED_DDL,
    )


def _map_tables(
    points: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    chunk_size: int,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_size`` points, so each chunk shares one tree traversal."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield from func(pa.Table.from_batches(buffer)).to_batches()
                buffer = []
        if buffer:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return points.mapInArrow(process_partition, schema)


def _build_index(targets: pa.Table) -> TargetIndex:
    targets = targets.sort_by("id")
    return TargetIndex(targets["id"].to_numpy(), _coordinates(targets))


def _find_closer_matches(
    queries: pa.Table, index: TargetIndex, approx_factor: float
) -> pa.Table:
    """Return the queries for which the index finds a closer match than their current best."""
    upper_bound = queries["distance"].to_numpy()
    target_id, distance = index.nearest(
        _coordinates(queries), upper_bound, approx_factor
    )
    return _append_columns(queries, distance=distance, target_id=target_id).filter(
        distance < upper_bound
    )


def _coordinates(points: pa.Table) -> np.ndarray:
    return (
        points["point"].combine_chunks().flatten().to_numpy().reshape(len(points), -1)
    )


def _append_columns(points: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {name: points[name] for name in ("id", "point", "distance")} | columns
    )
