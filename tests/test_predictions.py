"""Test the prediction models for holdout performance, target leakage and robustness."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from clientela import schema
from clientela.operators.regression import fit_linear, fit_logistic
from clientela.plans.models import predictions
from clientela.plans.models.predictions import HOLDOUT_START_DATE
from tests.builders import customer, make_df, make_random_customers, write_tables
from tests.comparison import assert_same_rows

CUSTOMER_ROWS = [
    row | {"z_costcontact": 2, "z_revenue": 9} for row in make_random_customers(3000)
]
EDGE_CASE_ROWS = [
    CUSTOMER_ROWS[0] | {"id": 1, "response": 1 - CUSTOMER_ROWS[0]["response"]},
    CUSTOMER_ROWS[0] | {"id": 2, "income": math.nan},
    customer(
        3, income=math.inf, mntwines=-7, education="", response=2, year_birth=9999
    ),
    customer(4, dt_customer=None, recency=2**31 - 1),
    dict.fromkeys(schema.CUSTOMERS_SCHEMA.names) | {"id": 5},
]


def result(job, spark, data_dir: str) -> pd.DataFrame:
    return job(spark, data_dir).toArrow().to_pandas().set_index("id").sort_index()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def mae_relative_to_median_baseline(incomes: pd.DataFrame) -> float:
    holdout = incomes[incomes.row_use == "test"]
    train_median = incomes.income[incomes.row_use == "train"].median()
    return (holdout.predicted_income - holdout.income).abs().mean() / (
        train_median - holdout.income
    ).abs().mean()


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("market"),
        campaign_customers=CUSTOMER_ROWS + EDGE_CASE_ROWS,
    )


@pytest.fixture(scope="module")
def scores(spark, market_dir) -> pd.DataFrame:
    return result(predictions.response_propensity, spark, market_dir)


@pytest.fixture(scope="module")
def incomes(spark, market_dir) -> pd.DataFrame:
    return result(predictions.predict_missing_income, spark, market_dir)


def write_with_modified_holdout(data_dir, **overrides) -> str:
    customers = [
        row | overrides if row["dt_customer"] >= HOLDOUT_START_DATE else row
        for row in CUSTOMER_ROWS
    ]
    return write_tables(data_dir, campaign_customers=customers + EDGE_CASE_ROWS)


def test_scores_are_calibrated_probabilities_with_high_holdout_auc(scores):
    holdout = scores[scores.held_out]
    assert (
        len(scores) == len(CUSTOMER_ROWS) + 2
        and scores.score.between(0, 1).all()
        and not scores.responded[3]
    )
    assert area_under_curve(holdout.score, holdout.responded) > 0.8
    assert holdout.score.mean() == pytest.approx(holdout.responded.mean(), abs=0.03)


def test_scores_do_not_leak_own_or_holdout_labels(spark, tmp_path, scores):
    assert scores.score[1] == scores.score[CUSTOMER_ROWS[0]["id"]]
    recomputed = result(
        predictions.response_propensity,
        spark,
        write_with_modified_holdout(tmp_path, response=1),
    )
    assert recomputed.score.equals(scores.score)


def test_scores_beat_accepted_offer_count_baseline_on_sample_data(spark, sample_dir):
    scored_df = predictions.score_responses(
        spark.read.parquet(f"{sample_dir}/campaign_customers.parquet")
    )
    holdout = scored_df.where("held_out").toArrow().to_pandas()
    baseline_auc = area_under_curve(
        holdout[list(schema.OFFER_COLUMNS)].sum(axis=1), holdout.responded
    )
    assert area_under_curve(holdout.score, holdout.responded) >= baseline_auc + 0.05


def test_profit_includes_all_customers_at_or_above_cutoff(spark, market_dir, scores):
    holdout = scores[scores.held_out]
    score_pcts = np.floor(holdout.score * 100)

    def compute_metrics(cutoff: float) -> tuple:
        contacted = holdout.responded[score_pcts >= cutoff]
        n = len(contacted)
        n_responders = int(contacted.sum())
        return (
            int(cutoff),
            n,
            n_responders,
            100 * n / len(holdout),
            100 * n_responders / holdout.responded.sum(),
            9 * n_responders - 2 * n,
        )

    assert_same_rows(
        predictions.profit_by_score_cutoff(spark, market_dir).collect(),
        map(compute_metrics, set(score_pcts)),
    )


def test_income_is_predicted_for_every_row_with_low_holdout_error(incomes):
    assert (
        len(incomes) == len(CUSTOMER_ROWS + EDGE_CASE_ROWS)
        and np.isfinite(incomes.predicted_income).all()
    )
    assert list(incomes.row_use[[2, 3, 4, 5]]) == ["fill", "fill", "train", "fill"]
    assert mae_relative_to_median_baseline(incomes) < 0.4


def test_income_predictions_do_not_leak_own_or_holdout_labels(spark, tmp_path, incomes):
    assert (
        incomes.predicted_income[2] == incomes.predicted_income[CUSTOMER_ROWS[0]["id"]]
    )
    recomputed = result(
        predictions.predict_missing_income,
        spark,
        write_with_modified_holdout(tmp_path, income=2000.0),
    )
    assert recomputed.predicted_income.equals(incomes.predicted_income)


def test_income_predictions_beat_median_baseline_on_sample_data(spark, sample_dir):
    assert (
        mae_relative_to_median_baseline(
            result(predictions.predict_missing_income, spark, sample_dir)
        )
        <= 0.7
    )


def test_regression_recovers_known_weights(spark):
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=(2, 20_000))
    margin = 0.5 + 2 * x - y
    labels = rng.random(len(x)) < 1 / (1 + np.exp(-margin))
    df = make_df(
        spark,
        "x double, y double, margin double, outcome boolean",
        zip(x, y, margin, labels),
    )
    features = {"x": col("x"), "y": col("y"), "constant": lit(3)}
    linear = fit_linear(df, col("margin"), features)
    logistic = fit_logistic(df, col("outcome"), features)
    assert [linear.intercept, *linear.weights.values()] == pytest.approx(
        [0.5, 2, -1, 0], abs=0.001
    )
    assert [logistic.intercept, *logistic.weights.values()] == pytest.approx(
        [0.5, 2, -1, 0], abs=0.08
    )

    # The fit must be identical even when each partition contains only one class.
    sorted_fit = fit_logistic(
        df.where("outcome").union(df.where("NOT outcome")), col("outcome"), features
    )
    assert (sorted_fit.intercept, sorted_fit.weights) == (
        logistic.intercept,
        logistic.weights,
    )


def test_fit_raises_on_non_convergence(spark, market_dir, monkeypatch):
    monkeypatch.setattr("clientela.operators.regression.MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        predictions.response_propensity(spark, market_dir)


@pytest.mark.parametrize("rate", [20, 0.001])
def test_income_predictions_are_robust_to_currency_scale_and_sentinel_values(
    spark, tmp_path, rate
):
    train_rows = [
        row for row in CUSTOMER_ROWS if row["dt_customer"] < HOLDOUT_START_DATE
    ]
    sentinel_rows = [
        row | {"income": sentinel}
        for row, sentinel in zip(train_rows, [0.0, -1.0, 999_999.0] * 40)
    ]
    customers = [
        row | {"income": row["income"] * rate} for row in CUSTOMER_ROWS + sentinel_rows
    ]
    data_dir = write_tables(tmp_path, campaign_customers=customers)
    assert (
        mae_relative_to_median_baseline(
            result(predictions.predict_missing_income, spark, data_dir)
        )
        < 0.4
    )


def test_profit_uses_per_contact_cost_and_imputes_missing_cost_and_revenue(
    spark, tmp_path
):
    holdout_row = customer(dt_customer=HOLDOUT_START_DATE, response=1, z_revenue=None)
    extra_rows = [
        holdout_row | {"z_costcontact": 999},
        holdout_row | {"z_costcontact": None},
    ]
    profit_df = predictions.profit_by_score_cutoff(
        spark, write_tables(tmp_path, campaign_customers=CUSTOMER_ROWS + extra_rows)
    )
    min_cutoff_row = min(profit_df.collect())
    assert (
        min_cutoff_row.profit
        == 9 * min_cutoff_row.n_responders - 2 * (min_cutoff_row.n_contacted - 1) - 999
    )
