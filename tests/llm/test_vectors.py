from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clientela.llm import queries
from clientela.llm.collisions import CollisionPlan, find_embedding_duplicates
from clientela.llm.nearest import VantageIndex, recall
from clientela.llm.vantage_tree import VantageTree
from clientela.sources.tables import read_table
from tests.llm.corpora import (
    collect_by_id,
    reference_connected_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
    [float("-inf"), 1.0],
]


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def exact_nearest_neighbours(points: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return rows


def make_pairs_with_cosine(
    cosine: float, n_pairs: int, rng: np.random.Generator
) -> np.ndarray:
    """Generate unit vectors where rows 2i and 2i + 1 have exactly the given cosine similarity."""
    base, orthogonal = np.linalg.qr(rng.standard_normal((n_pairs, 64, 2)))[0].transpose(
        2, 0, 1
    )
    return np.stack(
        [base, cosine * base + (1 - cosine**2) ** 0.5 * orthogonal], axis=1
    ).reshape(-1, 64)


def test_exact_search_matches_brute_force_with_ties_and_duplicates(any_size):
    points = np.random.default_rng(1).integers(1, 12, (3000, 3)).astype(float)
    points[::3] = points[0]
    df = make_embeddings_df(any_size, enumerate(points.tolist()))
    result_df = VantageIndex.build(df, shard_components=2000).search(
        df.filter("vec_id % 50 = 0"), block_components=70
    )
    assert sorted(result_df.collect()) == exact_nearest_neighbours(
        points, range(0, 3000, 50), 10
    )


def test_approximate_search_makes_fewer_comparisons_and_respects_error_bound():
    points = np.random.default_rng(2).standard_normal((20_000, 5))
    ids = np.arange(20_000)
    tree = VantageTree.build(ids, points)
    exact, approximate = (
        tree.search(ids[:200], points[:200], 10, factor) for factor in (1, 1.5)
    )
    assert exact.ids.ravel().tolist() == [
        row[2] for row in exact_nearest_neighbours(points, range(200), 10)
    ]
    assert approximate.n_compared < 0.8 * exact.n_compared < 0.2 * 200 * 20_000
    assert (approximate.distances <= 1.5 * exact.distances).all()
    assert (
        np.mean([np.isin(*pair).mean() for pair in zip(exact.ids, approximate.ids)])
        >= 0.9
    )


def test_search_handles_invalid_rows_and_empty_input(spark):
    rows = [
        (-1, [1.0, 1.0]),
        (-2, [4.0, 5.0]),
        (-2, [4.0, 5.0]),
        (None, [1.0, 1.0]),
        (-3, [1.0]),
        *enumerate(INVALID_VECTORS),
    ]
    df = with_conflicting_columns(make_embeddings_df(spark, rows))
    index = VantageIndex.build(df)
    assert sorted(index.search(df).collect()) == [(-2, 1, -1, 5.0), (-1, 1, -2, 5.0)]
    assert (
        index.search(df.limit(0)).collect()
        == VantageIndex.build(df.limit(0)).search(df).collect()
        == []
    )


def test_recall_on_generated_embeddings(spark, sample_dir):
    points = np.array(
        [
            row.embedding
            for row in read_table(spark, sample_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    exact = [
        (query_id, int(vec_id))
        for query_id, _, vec_id, _ in exact_nearest_neighbours(
            points, range(0, len(points), 100), 10
        )
    ]
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert (
        recall(result_df, spark.createDataFrame(exact, "query_id long, vec_id long"))
        >= 0.9
    )


def test_deduplication_matches_brute_force_with_dense_clusters_exact_duplicates_and_chains(
    any_size,
):
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(32) + 0.25 * rng.standard_normal((500, 32))
    chain = np.cumsum(
        np.vstack([rng.standard_normal(32), 0.3 * rng.standard_normal((40, 32))]),
        axis=0,
    )
    points = rng.permutation(
        np.vstack(
            [
                cluster,
                chain,
                np.tile(cluster[0], (500, 1)),
                rng.standard_normal((460, 32)),
            ]
        )
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist()
    components = reference_connected_components(range(len(points)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    result_df = find_embedding_duplicates(
        make_embeddings_df(any_size, enumerate(points.tolist())),
        recall=1 - 1e-7,
        cell_rows=100,
    )
    assert collect_by_id(result_df) == {
        vec_id: (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in components.items()
    }


def test_pairs_just_above_threshold_meet_recall_and_pairs_below_never_match(spark):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [
            make_pairs_with_cosine(0.900001, 1500, rng),
            make_pairs_with_cosine(0.899999, 500, rng),
        ]
    )
    rows_by_id = collect_by_id(
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(points.tolist())),
            recall=0.95,
            cell_rows=200,
        )
    )
    assert 0.935 <= np.mean([rows_by_id[vec_id].n_links for vec_id in range(3000)]) < 1
    assert not any(rows_by_id[vec_id].n_links for vec_id in range(3000, 4000))


def test_rounding_loses_no_matches_when_one_dimension_dominates(spark):
    points = np.random.default_rng(6).standard_normal((300, 256)) + 48 * np.eye(256)[0]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    rows_by_id = collect_by_id(
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(points.tolist())), recall=1 - 1e-9
        )
    )
    assert [rows_by_id[vec_id].n_links for vec_id in range(300)] == (
        (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    ).tolist()


def test_only_vectors_with_a_candidate_match_are_sent_to_verification():
    rng = np.random.default_rng(7)
    plan = CollisionPlan.calibrate(0.9, 0.995, 64, 1, 0)
    points = np.vstack(
        [make_pairs_with_cosine(0.97, 20, rng), make_pairs_with_cosine(0.85, 200, rng)]
    )
    (routed_batch,) = plan.route(
        [
            pa.record_batch(
                {"id": range(440), "dimension": [64] * 440, "vector": points.tolist()}
            )
        ]
    )
    tile = pa.table(
        routed_batch.to_pydict()
        | dict.fromkeys(("route", "cell", "low", "high", "part"), [0] * 440)
    )
    assert plan.screen(tile.drop_columns("vector"))["id"].to_pylist() == list(range(40))


def test_collision_counting_prunes_unrelated_pairs():
    rng = np.random.default_rng(5)
    projected = (
        make_pairs_with_cosine(0.95, 500, rng) @ rng.standard_normal((64, 64))
    ).T
    candidate_blocks = CollisionPlan.calibrate(0.9, 0.995, 64, 1, 0).candidates(
        projected, projected, same=True
    )
    assert 500 <= sum(mask.sum() for _, _, mask in candidate_blocks) <= 550


@pytest.mark.parametrize("n_rows", [0, 99])
def test_deduplication_handles_invalid_rows_and_empty_input(spark, n_rows):
    rows = [
        (-1, [1e200, 1e200]),
        (-2, [3.0, 3.0]),
        (-2, [3.0, 3.0]),
        (None, [1.0, 1.0]),
        (-3, [1.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *enumerate(INVALID_VECTORS * 2)][:n_rows])
    )
    expected = {vec_id: (vec_id, 0, vec_id, True) for vec_id in range(-3, 14)} | {
        -1: (-1, 1, -2, False),
        -2: (-2, 1, -2, True),
    }
    assert collect_by_id(find_embedding_duplicates(df)) == (expected if n_rows else {})
