"""Check that approximate aggregations stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from clientela.plans.audits import estimates
from clientela.plans.updates.history import approx_active_customers
from tests.builders import customer, write_tables
from tests.comparison import expected_table, query_tables


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    actual = {
        row.field_name: row[1:]
        for row in estimates.approx_distinct_by_column(spark, data_dir).collect()
    }
    assert actual == {
        row["field_name"]: (
            row["n_present"],
            pytest.approx(row["n_distinct"], rel=0.05),
        )
        for row in expected_table(data_dir, "column_facts").to_pylist()
    }


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    actual = {
        row.change_day: row[1:]
        for row in approx_active_customers(spark, data_dir).collect()
    }
    exact = (
        tuple(row.values())
        for row in expected_table(data_dir, "exact_active_customers").to_pylist()
    )
    assert actual == {row[0]: pytest.approx(row[1:], rel=0.05) for row in exact}


def test_approx_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in expected_table(data_dir, "curate_customers").to_pylist():
        for measure in ("RendaFamiliar", "GastoTotal"):
            groups[row["Educacao"], measure].append(row[measure])

    actual = {
        row[:3]: row
        for row in estimates.approx_quantiles_by_education(spark, data_dir).collect()
    }
    assert len(actual) == 6 * len(groups)
    for group, values in groups.items():
        values.sort()
        rows = [actual[*group, percentile] for percentile in (10, 25, 50, 75, 90, 99)]
        assert rows == sorted(rows, key=lambda row: row.estimate)
        for row in rows:
            min_rank = bisect_left(values, row.estimate) + 1
            max_rank = bisect_right(values, row.estimate)
            tolerance = 1 + 0.005 * len(values)
            assert row.Qtd == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= row.pct_level * len(values) / 100
                <= max_rank + tolerance
            )


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    rows = query_tables(
        data_dir, "SELECT income, year_birth, dt_customer FROM campaign_customers"
    ).to_pylist()
    counts = Counter(
        (name, str(math.floor(value) if name == "income" else value))
        for row in rows
        for name, value in row.items()
        if value is not None and (name != "income" or math.isfinite(value))
    )
    actual = {
        row[:2]: row.est_rows
        for row in estimates.approx_frequent_values(spark, data_dir).collect()
    }
    assert {value for value, n in counts.items() if n >= 0.005 * len(rows)} <= set(
        actual
    )
    for value, estimate in actual.items():
        assert counts[value] >= 0.004 * len(rows)
        assert abs(estimate - counts[value]) <= 0.001 * len(rows)


def test_large_incomes_are_formatted_as_distinct_integers(spark, tmp_path):
    customers = [
        customer(income=income) for income in (2.0**70, 2.0**100, -0.5, -0.0, 0.5)
    ]
    actual = estimates.approx_frequent_values(
        spark, write_tables(tmp_path, campaign_customers=customers)
    ).collect()
    income_counts = {
        row.value_text: row.est_rows for row in actual if row.field_name == "income"
    }
    assert income_counts == {str(2**70): 1, str(2**100): 1, "-1": 1, "0": 2}
