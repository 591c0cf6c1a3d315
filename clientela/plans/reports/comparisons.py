"""Stratified comparisons of customer groups, controlling for group size and composition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, var_pop

from clientela.functions.arithmetic import row_total
from clientela.operators.columns import inline_rows
from clientela.operators.joins import join_lookup
from clientela.operators.summaries import COUNT_COLUMN
from clientela.plans.curation.customers import curate_customers
from clientela.workspace import stage


def compare_within_strata(observations: DataFrame) -> DataFrame:
    """Compare total ``measure`` per ``finding`` and ``group_label`` with the total expected from stratum means.

    ``z_score`` is the standardised difference under random permutation of group labels within each ``stratum``.
    It is null when the permutation variance is zero.
    """
    group_stats = stage(
        observations.groupBy("finding", "stratum", "group_label").agg(
            count("*").alias("m"),
            F.sum("measure").alias("total"),
            var_pop("measure").alias("variance"),
        )
    )
    m = col("m")
    n = col("n")
    stratum_keys = ["finding", "stratum"]
    stratum_means = group_stats.groupBy(*stratum_keys).agg(
        F.sum(m).alias("n"), (F.sum("total") / F.sum(m)).alias("mean")
    )
    group_stats = join_lookup(group_stats, stratum_means, stratum_keys)
    mean_sq_deviation = col("variance") + (col("total") / m - col("mean")) ** 2
    group_stats = join_lookup(
        group_stats,
        group_stats.groupBy(*stratum_keys).agg(
            F.sum(mean_sq_deviation * m / n).alias("stratum_variance")
        ),
        stratum_keys,
    )
    observed = F.sum("total")
    expected = F.sum(m * col("mean"))
    variance = F.sum(try_divide(col("stratum_variance") * m * (n - m), n - 1))
    return group_stats.groupBy("finding", "group_label").agg(
        F.sum(m).alias(COUNT_COLUMN),
        observed.alias("amount"),
        expected.alias("expected_amount"),
        try_divide(observed - expected, sqrt(variance)).alias("z_score"),
    )


def findings_beyond_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified comparisons of children and spend by education, and of accepted campaigns by marital status."""
    children = row_total(["Num_criancas", "Num_adolescentes"])
    education = col("Educacao")
    findings = [
        ("children_by_education", education, col("FaixadeIdade"), children),
        ("spend_by_education", education, children.cast("string"), col("GastoTotal")),
        (
            "campaigns_by_status",
            col("EstadoCivil"),
            education,
            col("CampanhasAceitas").cast("bigint"),
        ),
    ]
    observations = inline_rows(
        ["finding", "group_label", "stratum", "measure"], findings
    )
    return compare_within_strata(curate_customers(spark, data_dir).select(observations))
