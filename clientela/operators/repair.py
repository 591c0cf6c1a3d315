"""Data cleaning: invalid value handling, median imputation and outlier detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clientela.functions.missing import is_finite, is_missing
from clientela.operators.columns import nan_as_null
from clientela.operators.cumulative import medians, quartiles
from clientela.operators.joins import Lookup, join_lookup


def nullify_invalid_values(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Set values that fail their column's validation rule to null, and count them per row in ``n_blanked``."""
    n_invalid = sum(when(~is_valid, 1).otherwise(0) for is_valid in rules.values())
    cleaned_columns = {
        name: when(is_valid, col(name)) for name, is_valid in rules.items()
    }
    return nan_as_null(df).withColumns({**cleaned_columns, "n_blanked": n_invalid})


def impute_with_median(
    df: DataFrame, column: str, segment_keys: Sequence[str]
) -> DataFrame:
    """Return the rows where ``column`` is missing, with their segment's exact median as ``<column>_filled``.

    Segments with no finite values fall back to the overall median. ``basis`` records which median
    was used, and ``n_donors`` how many values it was computed from.
    """
    is_overall = col("_is_overall")
    observed = (
        df.filter(is_finite(column))
        .withColumn("_is_overall", explode(lit([False, True])))
        .withColumns({key: when(~is_overall, col(key)) for key in segment_keys})
    )
    median_lookup = Lookup.of(medians(observed, ["_is_overall", *segment_keys], column))
    overall = (
        median_lookup.table.filter(is_overall)
        .select(struct("median", "n_rows"))
        .scalar()
    )
    missing = df.filter(is_missing(df, column)).withColumn("_is_overall", lit(False))
    with_medians = median_lookup.join(
        missing, ["_is_overall", *segment_keys], "left"
    ).withColumn("_overall", overall)
    return with_medians.select(
        *df.columns,
        coalesce("median", "_overall.median").alias(f"{column}_filled"),
        when(isnull("median"), "overall").otherwise("segment").alias("basis"),
        coalesce("n_rows", "_overall.n_rows", lit(0)).alias("n_donors"),
    )


def find_outliers(
    df: DataFrame, column: str, segment_keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return rows with a finite value outside their segment's Tukey fences, adding ``q1``, ``q3`` and ``side``."""
    finite = df.filter(is_finite(column))
    value, q1, q3 = (col(name).cast("double") for name in (column, "q1", "q3"))
    margin = (q3 - q1) * iqr_multiplier
    side = when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    with_quartiles = join_lookup(
        finite, quartiles(finite, segment_keys, column), segment_keys
    )
    return with_quartiles.select(*df.columns, "q1", "q3", side.alias("side")).filter(
        isnotnull("side")
    )
