"""Tests for the cleaning rules, using hand-computed expected values."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from clientela import schema
from clientela.operators.columns import MissingColumnsError
from clientela.plans.curation.customers import age_band, curate, to_typed
from tests.builders import customer, make_df, make_table_df
from tests.comparison import assert_same_rows, column_values


def curate_column_values(spark, source_column: str, values, target_column: str) -> dict:
    """Map each raw value of ``source_column`` to its curated value in ``target_column``."""
    values = list(values)
    rows = [customer(i, **{source_column: value}) for i, value in enumerate(values)]
    return {
        values[row.ID]: row[target_column]
        for row in curate(make_table_df(spark, "campaign_customers", rows)).collect()
    }


def test_curate_translates_values_and_derives_totals_and_bands(spark):
    raw_row = customer(
        7,
        education="2n Cycle",
        marital_status="Together",
        mntwines=2**31 - 1,
        acceptedcmp2=1,
        response=1,
    )
    row = curate(
        make_table_df(spark, "campaign_customers", [raw_row | {"acceptedcmp5": 2}])
    ).first()
    assert row[:5] == (7, "1970", "Pos-graduacao", "Uniao_estavel", 50000.0)
    assert row[-6:] == (
        1,
        3,
        2**31 + 49,
        "Entre 40 e 60 anos",
        "40000---|60000",
        "2º trimestre 2013",
    )


def test_age_band_boundaries(spark):
    years_by_band = {
        None: [0, 1890, 1997],
        "Mais de 100 anos": [1891, 1920],
        "Entre 80 e 100 anos": [1921, 1940],
        "Entre 60 e 80 anos": [1941, 1960],
        "Entre 40 e 60 anos": [1961, 1980],
        "Entre 20 e 40 anos": [1981, 1996],
    }
    expected = {year: band for band, years in years_by_band.items() for year in years}
    assert (
        curate_column_values(spark, "year_birth", expected, "FaixadeIdade") == expected
    )


def test_age_band_is_null_for_non_numeric_year(spark):
    years_df = make_df(spark, "year string", [("1970",), ("unknown",), (None,)])
    expected = [("1970", "Entre 40 e 60 anos"), ("unknown", None), (None, None)]
    assert_same_rows(years_df.select("year", age_band(col("year"))).collect(), expected)


def test_income_band_boundaries(spark):
    incomes_by_band = {
        "1000----|20000": [1000.01, 19999.99],
        "20000---|40000": [20000.0, 39999.99],
        "40000---|60000": [40000.0, 59999.99],
        "60000---|80000": [60000.0, 79999.99],
        "80000--|100000": [80000.0, 99999.99],
        "Acima de 100000": [100000.0, math.inf, 1000.0, 0.0, -1.0],
    }
    expected = {
        income: band for band, incomes in incomes_by_band.items() for income in incomes
    }
    assert curate_column_values(spark, "income", expected, "FaixaSalarial") == expected


def test_registration_dates_map_to_quarters(spark):
    days = [date(2011, 12, 31) + timedelta(days=offset) for offset in range(1098)]
    expected = {day: f"{(day.month + 2) // 3}º trimestre {day.year}" for day in days}
    out_of_range = {date(2011, 12, 31): None, date(2015, 1, 1): None}
    assert (
        curate_column_values(spark, "dt_customer", days, "PeriodoCadastro")
        == expected | out_of_range
    )


def test_marital_status_without_exact_match_maps_to_other(spark):
    expected = {"Widow": "Viuvo", "Casado": "Casado"} | dict.fromkeys(
        ["Alone", "YOLO", "married", ""], "Outros"
    )
    assert (
        curate_column_values(spark, "marital_status", expected, "EstadoCivil")
        == expected
    )


def test_rows_with_missing_values_in_non_constant_columns_are_dropped(spark):
    rows = [customer(1, **{name: None}) for name in schema.ANALYSED_COLUMNS] + [
        customer(1, income=math.nan)
    ]
    rows.append(customer(2, z_costcontact=None, z_revenue=None, education=""))
    assert column_values(
        curate(make_table_df(spark, "campaign_customers", rows)), "ID"
    ) == [2]


def test_columns_are_resolved_by_name_regardless_of_order_and_case(spark):
    raw_df = make_table_df(
        spark,
        "campaign_customers",
        [customer(1, kidhome=2, income=math.nan), customer(None)],
    )
    typed_df = to_typed(
        raw_df.select(
            *(col(name).alias(name.upper()) for name in reversed(raw_df.columns))
        )
    )
    assert typed_df.schema == schema.TYPED_SCHEMA
    assert_same_rows(typed_df.collect(), to_typed(raw_df).collect())
    assert set(column_values(typed_df, "Renda_familiar")) == {None, 50000.0}


def test_error_lists_missing_columns(spark):
    raw_df = make_table_df(spark, "campaign_customers", [customer()])
    with pytest.raises(MissingColumnsError, match="absent: income, response$"):
        to_typed(raw_df.drop("response", "income", "z_revenue"))
