"""Near-duplicate detection for embeddings using collision-counting locality-sensitive hashing (LSH).

Two unit vectors collide in a random one-dimensional projection if one falls in a window centred on the other.
Similar pairs collide far more often than others, so only pairs with enough collisions are verified. See Huang
et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015).

A window holds a fixed fraction of all vectors, so counting collisions across a whole table would be quadratic.
Vectors are therefore first hashed into buckets of bounded size (cells) by the signs of additional projections.
This is repeated for several independent hash tables (routes). The number of routes and the minimum collision
count are both calibrated to the target recall.

Routing and collision counting use a vector's code: its direction quantized to int8. Only the codes are shuffled
for every route. Full-precision vectors are sent for verification only to the few cells where they may have a link.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from clientela.llm.arrays import from_binary, to_binary
from clientela.llm.links import (
    TALLY_SCHEMA,
    LinkTally,
    assign_components,
    select_representatives,
)
from clientela.llm.rows import find_exact_duplicates
from clientela.llm.vectors import (
    deduplicate_vectors_by_id,
    to_matrix,
    filter_valid_vectors,
)
from clientela.operators.joins import join_lookup
from clientela.workspace import get_shuffle_partitions, stage

# Half-width of a collision window, in standard deviations of the projected distance of a pair at the threshold.
WINDOW_DEVIATIONS = 1.5

_QUERY_BATCH_SIZE = 128


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    n_projections: int = 64,
    cell_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the minimum id in its connected component)
    and ``kept`` (true for the row with that minimum id).

    Pairs with a similarity below ``threshold`` are never linked. A pair whose quantized codes are exactly at the
    threshold is found with probability ``recall`` regardless of table size. More similar pairs are found with higher
    probability, and identical vectors always. Vectors that are null, zero or contain a null or non-finite component
    are never linked, nor are vectors of different dimensions. Null ids are dropped, duplicate ids count once, and
    empty input returns no rows.

    Identical vectors are deduplicated before the search. Counting links in a cluster of near-duplicates is
    quadratic, so oversized cells are split into tiles of bounded size.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < n_projections < 256):
        raise ValueError(
            "threshold and recall must be in (0, 1), and n_projections from 1 to 255"
        )
    vectors = deduplicate_vectors_by_id(embeddings)
    plan = CollisionPlan.calibrate(
        threshold, recall, n_projections, vectors.n_rows / cell_rows, seed
    )
    valid_vectors = filter_valid_vectors(vectors.rows)
    duplicates = find_exact_duplicates(
        valid_vectors, "id", col("vector").cast("string")
    )
    representatives = select_representatives(valid_vectors, duplicates).select(
        "id", "n_copies", "dimension", "vector"
    )
    routed_schema = f"{representatives.schema.toDDL()}, code binary, cells array<long>"
    routed = stage(
        representatives.mapInArrow(lambda batches: plan.route(batches), routed_schema)
    )
    codes = routed.select(
        "id", "dimension", "code", posexplode("cells").alias("route", "cell")
    )
    min_parts = ceil(count("*") / (2 * cell_rows))
    screened = _group_into_tiles(codes, min_parts).applyInArrow(
        lambda tile: plan.screen(tile), "id long, route int, cell long"
    )
    candidates = stage(
        join_lookup(
            routed.drop("code", "cells"), screened.distinct(), ["id"], hot_keys=False
        )
    )
    # Most pairs left after screening are links, so spread a cluster across all tasks even if it fits in one tile.
    parts_for_parallelism = math.isqrt(
        2 * get_shuffle_partitions(embeddings.sparkSession)
    )
    n_parts = greatest(
        min_parts,
        least(ceil(count("*") / _QUERY_BATCH_SIZE), lit(parts_for_parallelism)),
    )
    tallies = _group_into_tiles(candidates, n_parts).applyInArrow(
        lambda tile: plan.link(tile), TALLY_SCHEMA
    )
    components = assign_components(routed.select("id", "n_copies"), duplicates, tallies)
    component_id = coalesce("component_id", "id")
    return (
        vectors.rows.select("id")
        .join(components, "id", "left")
        .select(
            col("id").alias("vec_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("id")).alias("kept"),
        )
    )


@dataclass(frozen=True)
class CollisionPlan:
    """Calibrated LSH parameters and the executor-side steps that use them."""

    threshold: float
    n_projections: int
    least_count: int
    n_routes: int
    n_signs: int
    seed: int

    @classmethod
    def calibrate(
        cls,
        threshold: float,
        recall: float,
        n_projections: int,
        n_cells: float,
        seed: int,
    ) -> Self:
        """Choose parameters that achieve ``recall`` for a pair at the threshold.

        The false-negative budget is split evenly between routing and collision counting.
        """
        miss_budget = (1 - recall) / 2
        p_collision = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        counts = range(n_projections + 1)
        pmf = [
            math.comb(n_projections, n)
            * p_collision**n
            * (1 - p_collision) ** (n_projections - n)
            for n in counts
        ]
        n_signs = math.ceil(math.log2(max(n_cells, 1)))
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** n_signs
        n_routes = (
            math.ceil(math.log(miss_budget) / math.log1p(-p_same_cell))
            if n_signs
            else 1
        )
        return cls(
            threshold,
            n_projections,
            int((np.cumsum(pmf) <= miss_budget).sum()),
            n_routes,
            n_signs,
            seed,
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's quantized ``code`` and its ``cells``, one per route."""
        for batch in batches:
            for dimension in batch["dimension"].unique():
                rows = batch.filter(pc.equal(batch["dimension"], dimension))
                codes = _quantize_int8(_rescale_vectors(rows["vector"]))
                row_offsets = np.arange(len(rows) + 1)
                rows = rows.append_column(
                    "code", to_binary(codes, dimension.as_py() * row_offsets)
                )
                cells = pa.ListArray.from_arrays(
                    self.n_routes * row_offsets, self._cells(codes).ravel()
                )
                yield rows.append_column("cells", cells)

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows with a candidate pair that may meet the threshold, allowing for quantization error."""
        codes = (
            from_binary(tile["code"], np.int8)[0]
            .reshape(len(tile), -1)
            .astype(np.float64)
        )
        norms = np.linalg.norm(codes, axis=1)
        # Quantization rotates a vector by at most this angle, which also bounds the resulting error in the cosine.
        max_angle_error = np.arcsin(
            np.minimum(math.sqrt(codes.shape[1]) / 2 / norms, 1)
        )
        has_candidate = np.zeros(len(tile), bool)
        for left_idx, right_idx, pair_mask in self._new_candidates(tile, codes):
            cosines = (
                codes[left_idx]
                @ codes[right_idx].T
                / np.outer(norms[left_idx], norms[right_idx])
            )
            pair_mask &= (
                cosines + max_angle_error[left_idx, None] + max_angle_error[right_idx]
                >= self.threshold
            )
            has_candidate[left_idx[pair_mask.any(axis=1)]] = has_candidate[
                right_idx[pair_mask.any(axis=0)]
            ] = True
        return tile.select(["id", "route", "cell"]).filter(has_candidate)

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs on the full-precision vectors and return the link tally."""
        vectors = _rescale_vectors(tile["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        tally = LinkTally(tile["id"].to_numpy(), tile["n_copies"].to_numpy())
        for left_idx, right_idx, pair_mask in self._new_candidates(
            tile, _quantize_int8(vectors)
        ):
            cosines = (
                vectors[left_idx]
                @ vectors[right_idx].T
                / np.outer(norms[left_idx], norms[right_idx])
            )
            rows, columns = np.nonzero(pair_mask & (cosines >= self.threshold))
            tally.add(left_idx[rows], right_idx[columns])
        return tally.table()

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray, same: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of pairs with enough collisions as (query indices, target indices, pair mask).

        Both inputs have one row per projection. Set ``same`` for a self-join so that each pair is yielded once.
        Sorting turns a window into a range of ranks, so one unsigned wraparound subtraction tests membership.
        """
        rank_dtype = np.min_scalar_type(2 * targets.shape[1])
        half_width = WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)
        windows = []
        for centres, values in zip(queries, targets):
            order = np.argsort(values)
            first, end = np.searchsorted(
                values[order], [centres - half_width, centres + half_width]
            ).astype(rank_dtype)
            windows.append(
                (
                    np.argsort(order).astype(rank_dtype),
                    first[:, None],
                    (end - first)[:, None],
                )
            )
        for start in range(0, queries.shape[1], _QUERY_BATCH_SIZE):
            batch, target_offset = slice(start, start + _QUERY_BATCH_SIZE), start * same
            collisions = (
                ranks[target_offset:] - first[batch] < size[batch]
                for ranks, first, size in windows
            )
            counts = sum(collided.view(np.uint8) for collided in collisions)
            pair_mask = (
                np.triu(counts >= self.least_count, 1)
                if same
                else counts >= self.least_count
            )
            rows = np.flatnonzero(pair_mask.any(axis=1))
            columns = np.flatnonzero(pair_mask.any(axis=0))
            yield rows + start, columns + target_offset, pair_mask[
                np.ix_(rows, columns)
            ]

    def _new_candidates(
        self, tile: pa.Table, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a tile's :meth:`candidates`, excluding pairs that already shared a cell on an earlier route."""
        route, low, high = (tile[name][0].as_py() for name in ("route", "low", "high"))
        left, right = (
            np.flatnonzero(tile["part"].to_numpy() == part) for part in (low, high)
        )
        projected = self._project(
            codes, self.n_projections, stream=1
        ).T / np.linalg.norm(codes, axis=1)
        earlier_cells = self._cells(codes).T[:route]
        for query_idx, target_idx, pair_mask in self.candidates(
            projected[:, left], projected[:, right], low == high
        ):
            left_idx = left[query_idx]
            right_idx = right[target_idx]
            for cells in earlier_cells:
                pair_mask &= cells[left_idx, None] != cells[right_idx]
            yield left_idx, right_idx, pair_mask

    def _cells(self, vectors: np.ndarray) -> np.ndarray:
        signs = self._project(vectors, self.n_routes * self.n_signs, stream=0) > 0
        return signs.reshape(len(vectors), self.n_routes, self.n_signs) @ (
            1 << np.arange(self.n_signs)
        )

    def _project(
        self, vectors: np.ndarray, n_projections: int, stream: int
    ) -> np.ndarray:
        return vectors @ np.random.default_rng([self.seed, stream]).standard_normal(
            (vectors.shape[1], n_projections)
        )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors to near unit magnitude to avoid overflow and underflow. Powers of two leave cosines unchanged."""
    matrix = to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _quantize_int8(vectors: np.ndarray) -> np.ndarray:
    return np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.int8
    )


def _group_into_tiles(df: DataFrame, n_parts: Column) -> GroupedData:
    """Hash-partition each cell into ``n_parts`` (a per-cell aggregate) and group into one tile per pair of parts."""
    cell_keys = ["dimension", "route", "cell"]
    oversized_cells = (
        df.groupBy(*cell_keys).agg(n_parts.alias("n_parts")).filter("n_parts > 1")
    )
    df = join_lookup(df, oversized_cells, cell_keys, "left").fillna(1, "n_parts")
    return (
        df.withColumn("part", pmod(xxhash64("id"), col("n_parts")))
        .withColumn("other", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("other", "n_parts")
        .groupBy(*cell_keys, "low", "high")
    )
