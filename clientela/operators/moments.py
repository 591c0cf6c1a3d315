"""Correlations and least squares computed from sums of products in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median_low

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

# Columns are shifted by the median of this many rows, which keeps the sums of products small
# and makes them exactly zero for a constant column. The results do not depend on the shift.
PIVOT_ROWS = 101

# Predictors count as collinear when their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LeastSquaresFit:
    """OLS result with ``coefficients`` keyed by 'intercept' and predictor. Estimates are None without a unique fit."""

    n_rows: int
    coefficients: dict[str, float | None]
    r_squared: float | None


def shifted_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows``, the shifts (``pivots``), and the shifted columns' ``sums`` and ``products``.

    The columns must be finite. Each row of the ``products`` matrix is aggregated as a separate group, because
    Spark disables whole-stage codegen for an aggregation with hundreds of sums.
    """
    first_rows = df.select(*columns).head(PIVOT_ROWS) or [[0] * len(columns)]
    pivots = [float(median_low(values)) for values in zip(*first_rows)]
    shifted = df.select(
        *(
            (col(name).cast("double") - pivot).alias(name)
            for name, pivot in zip(columns, pivots)
        )
    )
    value = col("_value")
    matrix_rows = (
        shifted.select("*", posexplode(array(*columns)).alias("_place", "_value"))
        .groupBy("_place")
        .agg(
            count("*").alias("n_rows"),
            F.sum(value).alias("sums"),
            array(*(F.sum(value * col(name)) for name in columns)).alias("products"),
        )
    )
    matrix = array_sort(collect_list(struct("_place", "sums", "products"))).alias(
        "lines"
    )
    return matrix_rows.agg(zeroifnull(F.max("n_rows")).alias("n_rows"), matrix).select(
        "n_rows", lit(pivots).alias("pivots"), "lines.sums", "lines.products"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return pairwise Pearson correlations of finite columns, in the given order; null if either is constant."""

    def comoment(i: Column, j: Column) -> Column:
        product = get(get("products", i), j)
        return product - try_divide(get("sums", i) * get("sums", j), "n_rows")

    a = col("a")
    b = col("b")
    exploded_names = posexplode(lit(list(columns)))
    correlation = try_divide(
        comoment(a, b), sqrt(comoment(a, a)) * sqrt(comoment(b, b))
    )
    return (
        shifted_moments(df, columns)
        .select("*", exploded_names.alias("a", "field_a"))
        .select("*", exploded_names.alias("b", "field_b"))
        .filter(a < b)
        .select("field_a", "field_b", "n_rows", correlation.alias("correlation"))
    )


def least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> LeastSquaresFit:
    """Fit ordinary least squares with an intercept from the column moments. The columns must be finite."""
    n_rows, pivots, sums, products = shifted_moments(df, [*predictors, target]).first()
    terms = ["intercept", *predictors]
    no_fit = LeastSquaresFit(n_rows, dict.fromkeys(terms), None)
    if n_rows < len(terms):
        return no_fit

    means = np.array(pivots) + np.array(sums) / n_rows
    comoments = np.array(products) - np.outer(sums, sums) / n_rows
    if (np.diag(comoments) <= 0).any():
        return no_fit
    scale = np.sqrt(np.diag(comoments))
    correlation = comoments / np.outer(scale, scale)
    predictor_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(predictor_corr)[0] < COLLINEARITY_TOLERANCE:
        return no_fit

    std_slopes = np.linalg.solve(predictor_corr, target_corr)
    slopes = std_slopes * scale[-1] / scale[:-1]
    intercept = float(means[-1] - slopes @ means[:-1])
    return LeastSquaresFit(
        n_rows,
        dict(zip(terms, [intercept, *slopes.tolist()])),
        float(std_slopes @ target_corr),
    )
