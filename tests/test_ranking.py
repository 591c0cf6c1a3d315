"""Test row numbering, ranking and order statistics against plain Python sorting."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from clientela.catalog import JOBS
from clientela.operators.cumulative import medians, quartiles
from clientela.operators.ranking import rank_descending, sort_with_salt
from clientela.plans.reports.rankings import number_rows_in_age_band
from tests.builders import make_df
from tests.comparison import assert_same_rows, expected_table, largest_partition_share

SORT_COLUMNS = {
    "missing_income_rows": ["Educacao", "Ano_nascimento"],
    "heavy_site_buyers": ["Educacao"],
    "count_by_education": ["Qtd"],
    "count_by_status_before_collapse": ["Qtd"],
    "count_by_status": ["Qtd"],
    "count_by_birth_year": ["AnoNascimento"],
    "count_by_age_band": ["FaixadeIdade"],
    "count_by_income_band": ["FaixaSalarial"],
    "registrations_by_day": ["Data_cadastro"],
    "registrations_by_quarter": ["PeriodoCadastro"],
    "registrations_by_year": ["AnoCadastro"],
    "campaigns_accepted_levels": ["CampanhasAceitas"],
    "campaigns_by_status_education": ["EstadoCivil", "Educacao"],
    "children_by_birth_year_education": ["AnoNascimento", "Educacao"],
}


@pytest.mark.parametrize("name", SORT_COLUMNS)
def test_report_is_sorted_ascending_with_nulls_first(as_if_large, awkward_dir, name):
    rows = JOBS[name](as_if_large, awkward_dir).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in SORT_COLUMNS[name]]
        for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_each_age_band_is_numbered_from_one_without_gaps(any_size, awkward_dir):
    rows = number_rows_in_age_band(any_size, awkward_dir).collect()
    curated = [
        (row["ID"], row["FaixadeIdade"])
        for row in expected_table(awkward_dir, "curate_customers").to_pylist()
    ]
    assert_same_rows([row[:2] for row in rows], curated)
    counts = Counter(band for _, band in curated)
    assert_same_rows(
        [row[1:] for row in rows],
        [(band, n + 1, 1) for band in counts for n in range(counts[band])],
    )


def test_single_group_is_ranked_and_sorted_without_partition_skew(as_if_large):
    spend = when(col("id") < 4000, 7).otherwise(col("id"))
    df = as_if_large.range(8000).withColumns({"band": lit("only"), "spend": spend})
    ranked_df = rank_descending(df, ["band"], "spend", ["id"], "number", "rank")
    expected = [
        (n, n + 4001, 4001) if n < 4000 else (n, 8000 - n, 8000 - n)
        for n in range(8000)
    ]
    assert_same_rows(ranked_df.select("id", "number", "rank").collect(), expected)
    assert largest_partition_share(ranked_df) < 0.25
    assert largest_partition_share(sort_with_salt(df, ["band"])) < 0.25


def test_medians_and_quartiles_are_exact(any_size):
    rng = random.Random(3)

    def sample_value() -> float:
        return rng.choice(
            [0.0, 5.0, 5.0, rng.gauss(0, 1), rng.uniform(100, 101), rng.gauss(0, 1e30)]
        )

    groups = {
        size or None: sorted(sample_value() for _ in range(size or 500))
        for size in range(10)
    }
    df = make_df(
        any_size,
        "key int, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    assert_same_rows(
        medians(df, ["key"], "value").collect(),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )
    assert_same_rows(
        quartiles(df, ["key"], "value").drop("n_rows").collect(),
        [
            (key, *(values[math.ceil(len(values) * q) - 1] for q in (0.25, 0.75)))
            for key, values in groups.items()
        ],
    )
