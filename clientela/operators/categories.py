"""Data-driven cleaning of categorical columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, max_by, trim

from clientela.functions.categories import keep_or_other
from clientela.operators.joins import Lookup
from clientela.operators.profiling import value_counts
from clientela.operators.summaries import COUNT_COLUMN, grand_total


def collapse_rare(
    df: DataFrame, cols: Sequence[str], min_pct: int, other_label: str
) -> DataFrame:
    """In each of ``cols``, replace values found in less than ``min_pct`` percent of rows with ``other_label``.

    Only the common values are collected to the driver, at most 100 / ``min_pct`` per column.
    """
    if min_pct < 1:
        raise ValueError("min_pct must be at least 1")
    counts = value_counts(df, cols)
    common = counts.filter(
        col(COUNT_COLUMN) * (100 * len(cols))
        >= grand_total(counts, COUNT_COLUMN) * min_pct
    ).collect()
    common_values = {
        name: [row.value for row in common if row.field_name == name] for name in cols
    }
    return df.withColumns(
        {
            name: keep_or_other(col(name), common_values[name], other_label)
            for name in cols
        }
    )


def translate_with_table(
    df: DataFrame, translations: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Translate each source column in ``column_mapping`` into its target column using a lookup table.

    ``translations`` has ``entry_id``, ``field_name``, ``source_text`` and ``target_text``. Matching ignores
    case and leading or trailing spaces. If several entries match, the highest ``entry_id`` is used.
    Unmatched values pass through unchanged.
    """
    lookup = Lookup.of(
        translations.dropna(subset=["source_text", "target_text"])
        .groupBy(
            col("field_name").alias("_field"),
            _normalize_text("source_text").alias("_text"),
        )
        .agg(max_by("target_text", "entry_id").alias("_translation"))
    )
    for source, target in column_mapping.items():
        keyed_df = df.withColumns(
            {"_field": lit(source), "_text": _normalize_text(source)}
        )
        joined_df = lookup.join(keyed_df, ["_field", "_text"], "left")
        df = joined_df.withColumn(target, coalesce("_translation", source)).drop(
            "_field", "_text", "_translation"
        )
    return df


def _normalize_text(col_name: str) -> Column:
    return lower(trim(col_name))
