"""Test clustering, lookalike search, least squares and segment discovery against NumPy and plain Python."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from clientela.operators.kdtree import TargetIndex
from clientela.operators.neighbours import nearest_neighbours
from clientela.plans.models import spending
from clientela.plans.models.findings import discover_notable_segments
from clientela.schema import AMOUNT_COLUMNS, OFFER_COLUMNS
from tests.builders import customer, make_df, make_random_customers, write_tables
from tests.comparison import assert_same_rows, expected_table


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    customers = make_random_customers(2000)
    edge_cases = [
        customers[0] | {"mntwines": 9000, "response": 1},
        customer(1, mntfruits=-5),
        customer(2, income=math.nan),
    ]
    edge_cases += [
        customer(3, income=math.inf),
        customer(None),
        *(customer(100 + i) for i in range(1000)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"), campaign_customers=customers + edge_cases
    )


@pytest.fixture(scope="module")
def complete(market_dir):
    return expected_table(market_dir, "complete_customers").to_pandas()


@pytest.fixture(scope="module")
def points(complete):
    return np.log1p(complete.groupby("id")[list(AMOUNT_COLUMNS)].max().clip(lower=0))


@pytest.fixture(scope="module")
def responded(complete):
    return (complete.response == 1).groupby(complete.id).any()


def distances(queries, targets) -> np.ndarray:
    return np.linalg.norm(np.asarray(queries)[:, None] - np.asarray(targets), axis=2)


def test_segments_converge_and_profiles_match_cluster_statistics(
    spark, market_dir, points, responded
):
    actual = (
        spending.spend_segments(spark, market_dir)
        .toArrow()
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    assert actual.index.equals(points.index)
    centroids = points.groupby(actual.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    centroid_distances = distances(points, centroids)
    np.testing.assert_allclose(
        actual.distance,
        centroid_distances[np.arange(len(actual)), actual.segment - 1],
        rtol=1e-9,
    )
    assert (centroid_distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.99

    labels_by_segment = {
        segment: responded[actual.segment == segment] for segment in centroids.index
    }
    assert_same_rows(
        spending.spend_segment_profiles(spark, market_dir).collect(),
        [
            (segment, len(labels), labels.mean(), *np.expm1(centroids.loc[segment]))
            for segment, labels in labels_by_segment.items()
        ],
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 5])
def test_rare_points_missed_by_sampling_form_separate_segments(
    spark, tmp_path, monkeypatch, n_distinct
):
    monkeypatch.setattr("clientela.operators.kmeans.SAMPLE_SIZE", 5)
    customers = [customer(100 + i) for i in range(500)]
    customers += [customer(i, mntwines=10 + i) for i in range(1, n_distinct)]
    actual = spending.spend_segments(
        spark, write_tables(tmp_path, campaign_customers=customers)
    ).collect()
    assert Counter(row.segment for row in actual) == {1: 500} | dict.fromkeys(
        range(2, n_distinct + 1), 1
    )


def test_each_non_responder_is_matched_to_approximate_nearest_responder(
    any_size, market_dir, points, responded
):
    actual = (
        spending.lookalike_customers(any_size, market_dir)
        .toArrow()
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    non_responders = points[~responded]
    assert (
        actual.index.equals(non_responders.index)
        and responded[actual.responder_id].all()
    )
    true_distance = np.linalg.norm(
        non_responders.to_numpy() - points.loc[actual.responder_id].to_numpy(), axis=1
    )
    np.testing.assert_allclose(actual.distance, true_distance, atol=1e-12)
    assert (
        actual.distance
        <= 1.15 * distances(non_responders, points[responded]).min(axis=1) + 1e-12
    ).all()


def test_lookalikes_are_independent_of_broadcast_limit(spark, as_if_large, market_dir):
    assert_same_rows(
        *(
            spending.lookalike_customers(session, market_dir).collect()
            for session in (spark, as_if_large)
        )
    )


def test_nearest_neighbours_are_exact_by_default(any_size):
    rng = np.random.default_rng(7)
    targets = np.vstack([rng.normal(size=(1500, 2)), np.zeros((500, 2))])
    queries = np.vstack(
        [rng.normal(size=(1000, 2)) * 3, np.ones((500, 2)), [[1e3, -1e3], [0, 0]]]
    )
    query_df, target_df = (
        make_df(
            any_size,
            "id bigint, x double, y double",
            [(i, *point) for i, point in enumerate(coordinates)],
        )
        for coordinates in (queries.tolist(), targets.tolist())
    )
    actual = (
        nearest_neighbours(query_df, target_df, ["x", "y"], points_per_task=100)
        .toArrow()
        .sort_by("id")
    )
    np.testing.assert_allclose(
        actual["distance"], distances(queries, targets).min(axis=1), atol=1e-12
    )


def test_spend_drivers_match_numpy_least_squares(spark, market_dir, complete):
    train = complete[np.isfinite(complete.income)]
    design_matrix = np.column_stack(
        [np.ones(len(train)), train[list(spending.SPEND_PREDICTORS)].astype(float)]
    )
    spend = train[list(AMOUNT_COLUMNS)].sum(axis=1).to_numpy()
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, spend)
    terms = zip(["intercept", *spending.SPEND_PREDICTORS], coefficients)
    expected = [
        (term, value, len(train), 1 - rss / spend.var() / len(train))
        for term, value in terms
    ]
    assert_same_rows(spending.spend_drivers(spark, market_dir).collect(), expected)


@pytest.mark.parametrize(
    "flaw",
    [
        lambda row: {"teenhome": 1 - row["kidhome"]},
        lambda _: {"income": 0.1},
        lambda _: dict.fromkeys(AMOUNT_COLUMNS, 3),
    ],
    ids=["dependent predictors", "constant predictor", "constant spend"],
)
def test_degenerate_fit_returns_null_coefficients(spark, tmp_path, flaw):
    data_dir = write_tables(
        tmp_path,
        campaign_customers=[row | flaw(row) for row in make_random_customers(50)],
    )
    assert [row[1:] for row in spending.spend_drivers(spark, data_dir).collect()] == [
        (None, 50, None)
    ] * 6


def test_discovers_injected_segments_with_correct_statistics(spark, tmp_path):
    def is_responder(row: dict) -> bool:
        return row["education"] == "PhD" and row["kidhome"] == 0

    customers = [
        row
        | dict.fromkeys(
            AMOUNT_COLUMNS, 100 if row["marital_status"] == "Single" else 10
        )
        | {"response": int(is_responder(row))}
        for row in make_random_customers(3000)
    ]
    data_dir = write_tables(
        tmp_path,
        campaign_customers=[*customers, customer(None), customer(1, income=math.nan)],
    )
    actual = {
        (row.outcome, row.segment): row
        for row in discover_notable_segments(spark, data_dir).collect()
    }

    responders = actual["latest response", "education = PhD and children = no"]
    assert (responders.Qtd, responders.segment_mean, responders.direction) == (
        sum(map(is_responder, customers)),
        1,
        "high",
    )
    assert responders.overall_mean == pytest.approx(fmean(map(is_responder, customers)))
    singles = actual["total spend", "marital status = Solteiro"]
    assert (singles.place, singles.segment_mean) == (1, 600)
    assert "campaign acceptance" not in {outcome for outcome, _ in actual}


def test_discovers_prior_acceptance_and_three_condition_segments(spark, tmp_path):
    def inject_signal(row: dict) -> dict:
        is_high_spender = (
            row["kidhome"] == 0 and row["teenhome"] == 0 and row["numwebpurchases"] >= 8
        )
        return (
            row
            | dict.fromkeys(AMOUNT_COLUMNS, 100 if is_high_spender else 10)
            | {"response": max(row[name] for name in OFFER_COLUMNS)}
        )

    data_dir = write_tables(
        tmp_path,
        campaign_customers=list(map(inject_signal, make_random_customers(3000))),
    )
    actual = discover_notable_segments(spark, data_dir, max_conditions=3).collect()
    assert ("latest response", 1, "accepted an earlier offer = yes") in {
        row[:3] for row in actual
    }
    spend_segments = [row.segment for row in actual if row.outcome == "total spend"]
    assert (
        "children = no and teenagers = no and site purchases = 8 or more"
        in spend_segments
    )
    assert not any("spend on" in segment for segment in spend_segments)


@pytest.mark.parametrize("slack", [1.0, 1.5])
def test_kdtree_search_respects_approximation_factor_in_six_dimensions(slack):
    rng = np.random.default_rng(9)
    targets = np.unique(rng.integers(0, 6, size=(3000, 6)), axis=0).astype(float)
    queries = rng.uniform(-3, 9, size=(1000, 6))
    neighbour_ids, distance = TargetIndex(np.arange(len(targets)), targets).nearest(
        queries, np.full(1000, np.inf), slack
    )
    np.testing.assert_allclose(
        distance, np.linalg.norm(queries - targets[neighbour_ids], axis=1)
    )
    assert (distance <= slack * distances(queries, targets).min(axis=1) + 1e-12).all()
