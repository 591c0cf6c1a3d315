"""Multivariate anomaly detection: records whose values are plausible individually but not in combination."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    expm1,
    floor,
    format_string,
    greatest,
    lit,
    log1p,
    size,
    sort_array,
    transform,
    when,
)

from clientela.operators.cumulative import order_statistics
from clientela.operators.misfits import with_residuals
from clientela.schema import MEASURE_COLUMNS
from clientela.sources.tables import read_customers
from clientela.workspace import stage


def trimmed_log_measures(raw: DataFrame, tail_share: float) -> DataFrame:
    """Return ``id`` and ln(1 + value) per measure, nulling negative, non-finite and top or bottom ``tail_share`` values."""
    values = {name: col(name).cast("double") for name in MEASURE_COLUMNS}
    logs = {
        name: when((value >= 0) & (value < float("inf")), log1p(value))
        for name, value in values.items()
    }
    unpivoted = (
        raw.select(*(value.alias(name) for name, value in logs.items()))
        .unpivot([], None, "name", "value")
        .dropna()
    )
    cutoff_ranks = {
        "low": lambda n: floor(n * tail_share) + 1,
        "high": lambda n: n - floor(n * tail_share),
    }
    bounds = {
        row.name: (row.low, row.high)
        for row in order_statistics(
            unpivoted, ["name"], "value", cutoff_ranks
        ).collect()
    }
    trimmed = (
        when(log.between(*bounds.get(name, (0, 0))), log).alias(name)
        for name, log in logs.items()
    )
    return raw.select("id", *trimmed)


def unusual_customer_records(
    spark: SparkSession,
    data_dir: str,
    unusual_from: float = 4.0,
    tail_share: float = 0.005,
) -> DataFrame:
    """Compute an anomaly score for each record and list its anomalous measures.

    ``score`` is the largest residual, in standard deviations, from predicting each measure from the record's others.
    ``unusual_fields`` lists the measures with a residual of at least ``unusual_from``, largest first, and
    ``explanation`` gives their observed and expected values. Missing values and univariate outliers are excluded;
    the range audits report those.
    """
    scored = with_residuals(
        stage(trimmed_log_measures(read_customers(spark, data_dir), tail_share)),
        MEASURE_COLUMNS,
    )
    anomalies = F.filter(
        sort_array("misfits", asc=False), lambda misfit: misfit.miss >= unusual_from
    )
    return scored.select(
        "id",
        array_max("misfits.miss").alias("score"),
        (size(anomalies) > 0).alias("unusual"),
        array_join(anomalies["name"], ",").alias("unusual_fields"),
        array_join(transform(anomalies, _format_anomaly_reason), "; ").alias(
            "explanation"
        ),
    )


def _format_anomaly_reason(misfit: Column) -> Column:
    expected = expm1(greatest(misfit["expected"], lit(0)))
    return format_string(
        "%s is %.0f where about %.0f would fit",
        misfit["name"],
        expm1(misfit["found"]),
        expected,
    )
