"""Transform the raw export into the typed and curated customer tables.

Every step is a projection or a filter, so the whole pipeline runs in the same stage as the input scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clientela import schema, vocabulary
from clientela.functions.arithmetic import row_total
from clientela.functions.bands import band_label
from clientela.functions.categories import keep_or_other, translate_value
from clientela.functions.dates import quarter_label
from clientela.operators.columns import conform_to_schema, drop_incomplete, nan_as_null
from clientela.sources.tables import read_customers

_TYPED_NUMERIC_YEAR_SCHEMA = schema.nullable(
    *(
        (target, schema.CUSTOMERS_SCHEMA[source].dataType)
        for source, target in schema.PORTUGUESE_NAMES.items()
    )
)


def age_band(birth_year: Column) -> Column:
    """Return the standard age band, or null if the birth year is out of range or cannot be parsed."""
    return band_label(birth_year.try_cast("int"), vocabulary.AGE_BANDS)


def income_band(income: Column) -> Column:
    """Return the standard income band, which is never null."""
    return band_label(income, vocabulary.INCOME_BANDS, vocabulary.OTHER_INCOME_BAND)


def collapse_rare_statuses(status: Column) -> Column:
    """Map a translated marital status to Outros unless it is one of the five common statuses."""
    return keep_or_other(status, vocabulary.COMMON_STATUSES, vocabulary.OTHER)


def to_portuguese(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the 27 analysed columns and translate their names and category values to Portuguese."""
    return _translate_values(_translate_names(raw, keep))


def to_typed(raw: DataFrame) -> DataFrame:
    """Convert all raw rows to the typed schema, with missing income as null."""
    return conform_to_schema(nan_as_null(to_portuguese(raw)), schema.TYPED_SCHEMA)


def enrich(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert typed rows to the curated schema, collapsing rare statuses and adding totals, bands and quarter."""
    derived = {
        "Status_civil": collapse_rare_statuses(col("Status_civil")),
        "CampanhasAceitas": row_total(schema.TYPED_OFFER_COLUMNS, "int"),
        "GastoTotal": row_total(schema.TYPED_AMOUNT_COLUMNS),
        "FaixadeIdade": age_band(col("Ano_nascimento")),
        "FaixaSalarial": income_band(col("Renda_familiar")),
        "PeriodoCadastro": quarter_label(
            col("Data_cadastro"), vocabulary.REGISTRATION_YEARS
        ),
    }
    return conform_to_schema(
        typed.withColumns(derived), schema.CURATED_SCHEMA, schema.CURATED_NAMES, keep
    )


def curate(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Curate a batch or stream of raw rows. Columns in ``keep`` are passed through.

    Incomplete rows are dropped before deriving columns: a missing income must not be assigned a band,
    and customers must not be dropped for falling outside the age bands or the reporting years.
    """
    complete = drop_incomplete(_translate_names(raw, keep), schema.TYPED_SCHEMA.names)
    return enrich(_translate_values(complete), keep)


def complete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete customer rows with raw column names and untranslated values."""
    return drop_incomplete(
        read_customers(spark, data_dir).select(*schema.ANALYSED_COLUMNS)
    )


def read_complete_typed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and translate the complete customer rows without collapsing rare marital statuses."""
    return to_typed(complete_customers(spark, data_dir))


def load_typed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full export with the declared Portuguese schema. Fails if a required column is missing."""
    return to_typed(read_customers(spark, data_dir))


def curate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table used by all reports: complete rows with totals, bands and registration quarter."""
    return curate(read_customers(spark, data_dir))


def _translate_names(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    return conform_to_schema(
        raw, _TYPED_NUMERIC_YEAR_SCHEMA, schema.PORTUGUESE_NAMES, keep
    )


def _translate_values(renamed: DataFrame) -> DataFrame:
    translations = {
        schema.PORTUGUESE_NAMES[name]: mapping
        for name, mapping in vocabulary.TRANSLATIONS.items()
    }
    return renamed.withColumns(
        {
            name: translate_value(col(name), mapping)
            for name, mapping in translations.items()
        }
    )
