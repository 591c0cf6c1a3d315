"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from clientela import crosscheck
from clientela.catalog import JOBS
from clientela.plans.curation.publishing import store_curated_by_year
from clientela.schema import ANALYSED_COLUMNS
from clientela.sinks.outputs import curated_by_year
from tests.comparison import get_executed_plan


@pytest.mark.parametrize(
    "name", ["load_typed_customers", "curate_customers", "blank_inconsistent_values"]
)
def test_cleaning_avoids_shuffles_and_python_udfs(spark, awkward_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(JOBS[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_table_shapes",
        "count_by_age_band",
        "spend_profile_by_education",
        "marketing_sql_report",
        "headline_findings",
        "campaign_overlap",
        "spend_concentration",
        "twin_customers",
    ],
)
def test_report_uses_single_scan_and_partial_aggregation(spark, awkward_dir, name):
    plan = get_executed_plan(JOBS[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.partition("FileScan")[0].rpartition("Exchange")[2]


def test_threshold_filter_is_pushed_down(spark, awkward_dir):
    assert "GreaterThan(numwebpurchases,10)" in get_executed_plan(
        JOBS["heavy_site_buyers"](spark, awkward_dir)
    )


def test_all_not_null_filters_are_pushed_down(spark, awkward_dir):
    pushed_columns = re.findall(
        r"IsNotNull\((\w+)\)",
        get_executed_plan(JOBS["curate_customers"](spark, awkward_dir)),
    )
    assert set(pushed_columns) == set(ANALYSED_COLUMNS)


def test_unused_columns_are_pruned(spark, awkward_dir):
    plan = get_executed_plan(JOBS["missing_income_share_by_status"](spark, awkward_dir))
    assert "ReadSchema: struct<marital_status:string,income:float>" in plan


def test_preview_avoids_global_sort(spark, awkward_dir):
    plan = get_executed_plan(JOBS["missing_income_preview"](spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_year_filter_uses_partition_pruning(spark, awkward_dir, tmp_path):
    store_curated_by_year(spark, awkward_dir, str(tmp_path))
    plan = get_executed_plan(
        curated_by_year(spark, str(tmp_path)).read().filter("AnoCadastro = 2012")
    )
    assert re.search(r"PartitionFilters: \[.*AnoCadastro#\d+ = 2012", plan)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in crosscheck.statements()]
)
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected_counts = {"approx_distinct_by_column": 29, "spend_drivers": 6}
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_counts.get(name, 0)
