"""Connected components of a graph of ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from clientela.operators.joins import Lookup
from clientela.workspace import checkpoint, checkpoint_with_metrics

# The parent table is joined twice in each of about eight iterations, and is collected again for every broadcast.
EXPECTED_JOINS = 16


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``member`` to its ``root``, the smallest id in its component. Roots get no row of their own.

    ``edge_list`` has two id columns. In each iteration, every node takes its smallest lower-id neighbour
    as its parent. The edge to the parent is then redirected to the grandparent, and every other edge to
    the parents of its endpoints. Path lengths halve in each iteration and the edge count never grows.
    At convergence, each component is a star centred on its root.

    This is the connect, shortcut and alter scheme of Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components" (2019).
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    any_moved = F.max("moved")
    edges = checkpoint(_orient_edges(edge_list, *edge_list.columns))
    while True:
        parents = Lookup.of(
            edges.groupBy("high").agg(F.min("low").alias("parent")), EXPECTED_JOINS
        )
        low_parents = parents.renamed({"high": "low", "parent": "low_parent"})
        rewired = low_parents.join(
            parents.join(edges, ["high"]), ["low"], "left"
        ).select(
            when(low == parent, high).otherwise(parent).alias("one_end"),
            coalesce("low_parent", "low").alias("other_end"),
            ((low != parent) | isnotnull("low_parent")).alias("moved"),
        )
        deduped = (
            _orient_edges(rewired, "one_end", "other_end", "moved")
            .groupBy(high, low)
            .agg(any_moved.alias("moved"))
        )
        edges, metrics = checkpoint_with_metrics(deduped, any_moved=any_moved)
        if not metrics["any_moved"]:
            return edges.select(high.alias("member"), low.alias("root"))


def _orient_edges(
    edges: DataFrame, src_col: str, dst_col: str, *passthrough_cols: str
) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.select(*endpoints, *passthrough_cols).filter(col("high") != col("low"))
