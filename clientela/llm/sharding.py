"""Partition documents into evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start evenly distributed. Each step uses joins to look up the shards of a document's neighbours
and proposes a move to the shard with the most. Moves are approved in descending order of gain, subject to shard
capacity net of outgoing moves. Unlinked documents are then assigned to balance the shard sizes.
See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    length,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from clientela.llm.rows import deduplicate_by_id
from clientela.llm.tasks import assign_group
from clientela.operators.joins import Lookup, join_lookup
from clientela.workspace import checkpoint, get_shuffle_partitions

# Moves between two shards are approved in batches ("lots"). This caps the total number of batches per gain class.
MAX_LOTS = 4096

_LOT_KEYS = ["shard", "target", "gain_class", "lot"]


def shard_by_links(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    tolerance: float = 0.02,
    max_steps: int = 20,
    patience: int = 2,
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, a zero-based ``shard`` and a contiguous zero-based ``slot`` in that shard.

    ``links`` is an edge list with two id columns. No shard exceeds the mean size by more than the fraction
    ``tolerance`` plus one document. The search keeps the assignment with the fewest cut edges, and stops when no edge
    is cut, after ``patience`` steps without improvement, or after ``max_steps``. Components too large for one shard
    are split. Only aggregates per shard pair are collected to the driver, which scales to a few hundred shards.

    Null or negative sizes count as 0, and a document stays in its current shard on a tie. Null ids are dropped and
    duplicate ids count once. Edges are undirected and deduplicated; self-loops and edges to null or unknown ids are
    ignored. Empty input returns no rows.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("n_shards must be positive and tolerance not negative")
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    nodes = deduplicate_by_id(
        checkpoint(docs.select(col("doc_id").cast("long"), size)),
        "doc_id",
        "size",
        col("size"),
    )
    src, dst = (col(name) for name in ("one", "other"))
    directed_edges = [
        struct(start.alias("doc_id"), end.alias("neighbour"))
        for start, end in ((src, dst), (dst, src))
    ]
    edges = checkpoint(
        links.toDF("one", "other")
        .filter(src != dst)
        .select(inline(array(*directed_edges)))
        .distinct()
    )
    linked_ids = Lookup.of(edges.select("doc_id").distinct())
    linked, unlinked = (
        linked_ids.join(nodes.rows, ["doc_id"], how, hot_keys=False)
        for how in ("left_semi", "left_anti")
    )

    linked_size = linked.agg(F.sum("size")).first()[0] or 0
    capacity = (1 + tolerance) * nodes.size / n_shards
    assignments = _fill_least_loaded_shards(linked, [0] * n_shards, linked_size)
    best = assignments
    best_loads = []
    best_cut = math.inf
    best_step = 0
    for step in range(max_steps + 1):
        proposals = checkpoint(
            _propose_moves(assignments, edges, step, max(1, MAX_LOTS // n_shards**2))
        )
        batches = (
            proposals.groupBy(*_LOT_KEYS)
            .agg(F.sum("size").alias("size"), F.sum("cut").alias("cut"))
            .collect()
        )
        loads = [0] * n_shards
        for batch in batches:
            loads[batch.shard] += batch.size
        if (cut := sum(batch.cut for batch in batches)) < best_cut:
            best = proposals
            best_loads = loads
            best_cut = cut
            best_step = step
        if not cut or step in (max_steps, best_step + patience):
            break
        assignments = _apply_moves(proposals, _approve_moves(batches, loads, capacity))

    sharded = best.select("doc_id", "size", "shard").unionByName(
        _fill_least_loaded_shards(unlinked, best_loads, nodes.size - linked_size)
    )
    return _running_total(checkpoint(sharded), ["shard"], lit(1), "slot").select(
        "doc_id", "size", "shard", "slot"
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, step: int, n_batches: int
) -> DataFrame:
    """Return each assigned document with its ``cut`` edge count and the ``target`` and batch of any proposed move.

    Neighbours that move simultaneously could swap shards indefinitely, so a document ranked before all its neighbours
    does not move. The first step ranks by id, which groups duplicates with their smallest id; later steps rank by hash.
    """

    def rank(column: str) -> Column:
        return xxhash64(col(column).cast("long"), lit(step)) if step else col(column)

    shard_lookup = Lookup.of(assignments)
    neighbour_shards = shard_lookup.renamed(
        {"doc_id": "neighbour", "shard": "target"}
    ).join(edges, ["neighbour"])
    votes = neighbour_shards.groupBy("doc_id", "target").agg(
        F.count("*").alias("votes"), F.min(rank("neighbour")).alias("first")
    )
    doc_stats = (
        shard_lookup.table.join(votes, "doc_id", "left")
        .fillna(0, "votes")
        .groupBy("doc_id", "size", "shard")
        .agg(
            max_by(
                "target", struct("votes", xxhash64("doc_id", "target", lit(step)))
            ).alias("favourite"),
            F.max("votes").alias("most"),
            F.sum("votes").alias("degree"),
            F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0)).alias(
                "at_home"
            ),
            F.min("first").alias("first"),
        )
    )
    gain = col("most") - col("at_home")
    should_move = (gain > 0) & (rank("doc_id") > col("first"))
    batch_values = (
        col("favourite"),
        length(F.bin(gain)),
        assign_group(n_batches, rank("doc_id")),
    )
    move_columns = (
        when(should_move, value.cast("int")).alias(name)
        for name, value in zip(_LOT_KEYS[1:], batch_values)
    )
    return doc_stats.select(
        "doc_id",
        "size",
        "shard",
        (col("degree") - col("at_home")).alias("cut"),
        *move_columns,
    )


def _approve_moves(
    batches: Sequence[Row], loads: Sequence[int], capacity: float
) -> list[Row]:
    """Approve all moves, then roll back the lowest-gain incoming batches of any shard that would grow beyond capacity."""
    incoming = [[] for _ in loads]
    new_loads = list(loads)
    for batch in sorted(
        (b for b in batches if b.target is not None),
        key=lambda b: (-b.gain_class, b.lot, b),
    ):
        incoming[batch.target].append(batch)
        new_loads[batch.shard] -= batch.size
        new_loads[batch.target] += batch.size
    unchecked = set(range(len(loads)))
    while unchecked:
        shard = unchecked.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            batch = incoming[shard].pop()
            new_loads[shard] -= batch.size
            new_loads[batch.shard] += batch.size
            unchecked.add(batch.shard)
    return [batch for approved in incoming for batch in approved]


def _apply_moves(proposals: DataFrame, approved: Sequence[Row]) -> DataFrame:
    moves = proposals.sparkSession.createDataFrame(
        [(*batch[: len(_LOT_KEYS)], batch.target) for batch in approved],
        ", ".join(f"{name} int" for name in [*_LOT_KEYS, "moved_to"]),
    )
    joined = join_lookup(proposals, moves, _LOT_KEYS, "left")
    return joined.select("doc_id", "size", coalesce("moved_to", "shard").alias("shard"))


def _fill_least_loaded_shards(
    docs: DataFrame, loads: Sequence[int], total_size: int
) -> DataFrame:
    """Assign ``docs``, whose sizes sum to ``total_size``, to the least loaded shards so that their loads even out."""
    target_load = min(
        (total_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    bounds = list(accumulate(max(target_load - load, 0.0) for load in loads[:-1]))
    midpoint = col("before") + col("size") / 2
    shard = F.size(
        F.filter(lit(bounds).cast("array<double>"), lambda bound: bound <= midpoint)
    )
    return _running_total(docs, [], col("size"), "before").select(
        "doc_id", "size", shard.alias("shard")
    )


def _running_total(
    docs: DataFrame, keys: Sequence[str], amount: Column, output_column: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each ``keys`` group, in a deterministic order.

    Rows are hashed into buckets that are summed in parallel. Only the bucket totals are combined and broadcast.
    """
    bucketed = docs.withColumn(
        "lane",
        assign_group(
            8 * get_shuffle_partitions(docs.sparkSession), "doc_id", lit(output_column)
        ),
    )
    totals = bucketed.groupBy(*keys, "lane").agg(F.sum(amount).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("lane")
    ) - col("total")
    offsets = totals.select(*keys, "lane", bucket_offset.alias(output_column))
    local_offset = (
        F.sum(amount).over(Window.partitionBy(*keys, "lane").orderBy("doc_id")) - amount
    )
    return bucketed.join(broadcast(offsets), [*keys, "lane"]).withColumn(
        output_column, col(output_column) + local_offset
    )
