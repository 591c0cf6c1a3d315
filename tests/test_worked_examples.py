"""Test reports and audits on small customer datasets against hand-calculated expected values."""

import math
from datetime import date

import pytest

from clientela.catalog import JOBS
from tests.builders import customer, make_random_customers, update, write_tables
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, customers: list[dict], updates: list[dict] = ()) -> list:
        data_dir = write_tables(
            tmp_path, campaign_customers=customers, customer_updates=list(updates)
        )
        return JOBS[job_name](spark, data_dir).collect()

    return run_job


def test_missing_income_check_fails_at_exactly_two_percent(run):
    singles = [customer(income=None), *[customer()] * 49]
    married = [
        customer(marital_status="Married", income=income)
        for income in [math.nan] + [1.0] * 99
    ]
    rows = run("missing_income_share_by_status", singles + married)
    assert_same_rows(
        rows, [("Solteiro", 50, 1, 2.0, False), ("Casado", 100, 1, 1.0, True)]
    )


def test_marketing_report_returns_expected_metrics(run):
    customers = [
        customer(
            dt_customer=date(2012, 12, 31), numstorepurchases=13, numwebpurchases=10
        ),
        customer(
            dt_customer=date(2013, 1, 1),
            numstorepurchases=13,
            education="PhD",
            numwebpurchases=11,
        ),
        customer(
            dt_customer=date(2015, 1, 1),
            numstorepurchases=14,
            numwebpurchases=27,
            year_birth=1981,
        ),
        customer(
            numstorepurchases=13, education="phd", numwebpurchases=11, year_birth=1941
        ),
        customer(numstorepurchases=99, income=None),
    ]
    assert dict(run("marketing_sql_report", customers)) == {
        "registrations_2012": 1,
        "registrations_2013": 2,
        "registrations_2014": 0,
        "max_store_purchases": 14,
        "store_13_graduacao": 1,
        "store_13_mestrado": 0,
        "store_13_phd": 1,
        "store_13_pos_graduacao": 0,
        "max_site_purchases": 27,
        "heavy_site_buyers": 3,
        "heavy_site_40_to_80": 2,
    }


def test_headline_findings_break_ties_by_label(run):
    customers = [
        customer(education="PhD", mntwines=11),
        customer(education="Master"),
        customer(education="Basic"),
    ]
    rankings = {row[:2]: row[2:] for row in run("headline_findings", customers)}
    assert [rankings["customers_by_education", rank] for rank in (1, 2)] == [
        ("Basico", 1),
        ("Mestrado", 1),
    ]
    assert [rankings["spend_by_education", rank] for rank in (1, 2)] == [
        ("PhD", 61),
        ("Basico", 60),
    ]
    assert (
        rankings["customers_by_status", 1] == ("Solteiro", 3)
        and ("customers_by_status", 2) not in rankings
    )


def test_rfm_scores_assign_ties_to_same_quintile(run):
    rfm_values = zip([50, 40, 30, 20, 10], [1, 1, 1, 1, 9], [5, 5, 7, 7, 6])
    customers = [
        customer(
            customer_id, recency=days, numwebpurchases=purchases, mntwines=wine_spend
        )
        for customer_id, (days, purchases, wine_spend) in enumerate(rfm_values)
    ]
    scores = [
        (row.r_score, row.f_score, row.m_score)
        for row in sorted(run("rfm_scores", customers))
    ]
    assert scores == [(1, 1, 1), (2, 1, 1), (3, 1, 4), (4, 1, 4), (5, 5, 3)]


def test_segment_cube_keeps_null_age_band_separate_from_subtotal(run):
    rows = run(
        "segment_cube",
        [customer(acceptedcmp1=1), customer(year_birth=2000, mntwines=50)],
    )
    assert len(rows) == 3 * 8
    age_only_rows = [
        row
        for row in rows
        if not (row.Educacao or row.EstadoCivil or row.FaixaSalarial)
    ]
    assert_same_rows(
        [
            (row.FaixadeIdade, row.Qtd, row.GastoTotal, row.CampanhasAceitas)
            for row in age_only_rows
        ],
        [("Entre 40 e 60 anos", 1, 60, 1), (None, 1, 100, 0), (None, 2, 160, 1)],
    )


def test_bias_audit_compares_means_of_dropped_and_retained_rows(run):
    customers = [
        customer(mntwines=10),
        customer(mntwines=30),
        customer(mntwines=50, income=None),
    ]
    means = {
        row[0]: (row.mean_kept, row.mean_dropped)
        for row in run("dropped_rows_bias", customers)
    }
    assert (means["mntwines"], means["income"]) == ((20, 50), (50000, None))


def test_group_spend_is_compared_within_strata(run):
    customers = [
        customer(education="PhD", mntwines=30),
        *(customer(education="Basic", kidhome=n) for n in (0, 1)),
    ]
    spend = [
        row[1:]
        for row in run("findings_beyond_group_size", customers)
        if row.finding == "spend_by_education"
    ]
    assert_same_rows(
        spend, [("PhD", 1, 80, 70.0, 1.0), ("Basico", 2, 120, 130.0, -1.0)]
    )


def test_daily_sales_are_positive_deltas_of_running_totals(run):
    wine_totals = [(1, 0, 25), (1, 0.5, None), (1, 1, 21), (2, 1, 40), (2, 1.5, 43)]
    updates = [
        update(i, customer_id, day, mntwines=total)
        for i, (customer_id, day, total) in enumerate(wine_totals)
    ]
    rows = run(
        "daily_sales_from_updates", [customer(1), customer(1, mntwines=20)], updates * 2
    )
    wine_sales = [
        (row.change_day.day, *row[2:]) for row in rows if row.product == "mntwines"
    ]
    assert_same_rows(wine_sales, [(1, 5, 0, 0, 1), (2, 3, -4, 40, 1)])


def test_monthly_drift_compares_relative_frequencies(run):
    baseline = [
        customer(recency=days, education="PhD" if days < 4 else "Basic")
        for days in (1, 2, 3, 4)
    ]
    updates = [
        update(1, 1, recency=0),
        update(2, 1, 1, recency=3, education="PhD"),
        update(3, 2, recency=9),
    ]
    drift = {
        row.field_name: row[2:]
        for row in run("monthly_update_drift", baseline, updates)
    }
    assert (drift["recency"], drift["education"], drift["income"]) == (
        (4, 2, 0.5),
        (4, 2, 0.5),
        (4, 2, 0),
    )


def test_anomaly_detection_flags_contextual_income_outliers_but_not_invalid_values(run):
    customers = sorted(make_random_customers(3000), key=lambda row: row["income"])
    outliers = [
        row | {"id": i, "income": customers[-60]["income"]}
        for i, row in enumerate(customers[60:70])
    ]
    invalid = [
        customers[1500]
        | {"id": 10, "income": 999_999.0, "mntwines": -4, "recency": None},
        dict.fromkeys(customers[0]),
    ]
    rows = run("unusual_customer_records", customers + outliers + invalid)
    anomalies = {row.id: row for row in rows if row.unusual}
    assert len(rows) == 3012 and all(math.isfinite(row.score) for row in rows)
    assert all(
        anomalies[customer_id].unusual_fields.startswith("income")
        for customer_id in range(10)
    )
    assert anomalies[0].explanation.startswith(
        f"income is {customers[-60]['income']:.0f} where about "
    )
    assert len(anomalies) < 30 and not {10, None} & set(anomalies)
