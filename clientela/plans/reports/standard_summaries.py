"""Standard aggregations of the curated customers, available individually or as a persisted report."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    lit,
    map_from_arrays,
    struct,
    to_json,
    zeroifnull,
)

from clientela.operators.columns import inline_rows, literal_table
from clientela.operators.ranking import top_per_group
from clientela.operators.summaries import (
    COUNT_COLUMN,
    count_by,
    profile_by,
    share_by,
    sum_by,
    compute_summaries,
)
from clientela.plans.curation.customers import (
    read_complete_typed_customers,
    curate_customers,
)
from clientela.schema import TYPED_AMOUNT_COLUMNS, TYPED_CHANNEL_COLUMNS
from clientela.sinks.formats import TEXT
from clientela.sinks.published import PublishedDataset
from clientela.workspace import checkpoint, new_folder_path, run_concurrently

BY_INCOME = count_by("RendaFamiliar")
BY_EDUCATION = count_by("Educacao")
BY_STATUS = count_by("EstadoCivil")
BY_BIRTH_YEAR = count_by("AnoNascimento")
BY_AGE_BAND = share_by("FaixadeIdade")
BY_INCOME_BAND = count_by("FaixaSalarial")
BY_DAY = count_by("Data_cadastro")
BY_QUARTER = count_by("PeriodoCadastro")
CAMPAIGNS = sum_by(["EstadoCivil", "Educacao"], "CampanhasAceitas")
CHILDREN = sum_by(["AnoNascimento", "Educacao"], "Num_criancas", "Num_adolescentes")
CHANNELS = sum_by(["EstadoCivil"], *TYPED_CHANNEL_COLUMNS, QtdVisitas="VisitasSiteMes")
SPEND_PROFILE = profile_by(
    ["Educacao"], "GastoTotal", [*TYPED_AMOUNT_COLUMNS, "ComprasComDesconto"]
)

# Maps each report table name to its summary and the column summed for its control total.
REPORT = {
    "count_by_income": (BY_INCOME, COUNT_COLUMN),
    "count_by_education": (BY_EDUCATION, COUNT_COLUMN),
    "count_by_status": (BY_STATUS, COUNT_COLUMN),
    "count_by_birth_year": (BY_BIRTH_YEAR, COUNT_COLUMN),
    "count_by_age_band": (BY_AGE_BAND, COUNT_COLUMN),
    "count_by_income_band": (BY_INCOME_BAND, COUNT_COLUMN),
    "registrations_by_day": (BY_DAY, COUNT_COLUMN),
    "registrations_by_quarter": (BY_QUARTER, COUNT_COLUMN),
    "campaigns_by_status_education": (CAMPAIGNS, "CampanhasAceitas"),
    "children_by_birth_year_education": (CHILDREN, "Num_criancas"),
    "channel_totals_by_status": (CHANNELS, "ComprasEmLoja"),
    "spend_profile_by_education": (SPEND_PROFILE, "measure_sum"),
}

# Income and date have too high a cardinality to be grouped together with the other keys.
_REPORT_GRAINS = (
    ["RendaFamiliar", "FaixaSalarial"],
    ["Data_cadastro", "PeriodoCadastro"],
    ["AnoNascimento", "FaixadeIdade", "Educacao", "EstadoCivil"],
)


def count_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by exact household income."""
    return BY_INCOME(curate_customers(spark, data_dir))


def count_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by education level, sorted by ascending count."""
    return BY_EDUCATION(curate_customers(spark, data_dir)).orderBy(
        COUNT_COLUMN, "Educacao"
    )


def count_by_status_before_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and shares by raw marital status, to identify rare values to group under Outros."""
    return (
        read_complete_typed_customers(spark, data_dir)
        .transform(share_by("Status_civil"))
        .orderBy(COUNT_COLUMN, "Status_civil")
    )


def count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by curated marital status, sorted by ascending count."""
    return BY_STATUS(curate_customers(spark, data_dir)).orderBy(
        COUNT_COLUMN, "EstadoCivil"
    )


def count_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by birth year, sorted lexicographically because the year is a string."""
    return BY_BIRTH_YEAR(curate_customers(spark, data_dir)).orderBy("AnoNascimento")


def count_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and shares by age band, with a separate row for customers outside all bands."""
    return BY_AGE_BAND(curate_customers(spark, data_dir)).orderBy("FaixadeIdade")


def count_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by income band."""
    return BY_INCOME_BAND(curate_customers(spark, data_dir)).orderBy("FaixaSalarial")


def registrations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by day, omitting days with none."""
    return BY_DAY(curate_customers(spark, data_dir)).orderBy("Data_cadastro")


def registrations_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by quarter. Sorting by label groups the same quarter across years."""
    return BY_QUARTER(curate_customers(spark, data_dir)).orderBy("PeriodoCadastro")


def campaigns_accepted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct per-customer counts of accepted campaigns."""
    return (
        curate_customers(spark, data_dir)
        .select("CampanhasAceitas")
        .distinct()
        .orderBy("CampanhasAceitas")
    )


def campaigns_by_status_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum accepted campaigns by marital status and education level."""
    return CAMPAIGNS(curate_customers(spark, data_dir)).orderBy(
        "EstadoCivil", "Educacao"
    )


def children_by_birth_year_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum children and teenagers at home by customer birth year and education level."""
    return CHILDREN(curate_customers(spark, data_dir)).orderBy(
        "AnoNascimento", "Educacao"
    )


def channel_totals_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum web, catalogue and store purchases, and site visits, by marital status."""
    return CHANNELS(curate_customers(spark, data_dir))


def spend_profile_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product group spend and discounted purchases with total spend for each education level."""
    return SPEND_PROFILE(curate_customers(spark, data_dir))


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two groups for each finding on customer counts, children, spend and accepted campaigns."""
    segment_totals_df = (
        curate_customers(spark, data_dir)
        .groupBy("Educacao", "EstadoCivil", "FaixadeIdade")
        .agg(
            count("*").alias("customers"),
            (F.sum("Num_criancas") + F.sum("Num_adolescentes")).alias("children"),
            F.sum("GastoTotal").alias("spend"),
            F.sum("CampanhasAceitas").alias("campaigns"),
        )
    )
    findings = [
        ("customers_by_education", col("Educacao"), col("customers")),
        ("customers_by_status", col("EstadoCivil"), col("customers")),
        ("customers_by_age_band", col("FaixadeIdade"), col("customers")),
        ("children_by_education", col("Educacao"), col("children")),
        ("spend_by_education", col("Educacao"), col("spend")),
        ("campaigns_by_status", col("EstadoCivil"), col("campaigns")),
    ]
    amounts_df = (
        segment_totals_df.select(
            inline_rows(["finding", "group_label", "amount"], findings)
        )
        .dropna(subset="group_label")
        .transform(sum_by(["finding", "group_label"], "amount"))
    )
    top_groups_df = top_per_group(
        amounts_df, ["finding"], [desc("amount"), "group_label"], 2
    )
    return top_groups_df.select("finding", "place", "group_label", "amount")


def write_summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all standard summaries from a single scan and return each table's row count and control total.

    Each table is a ``summary_name=<name>`` partition in JSON Lines format. A single write overwrites all
    partitions, so the report never mixes tables from different runs.
    """
    summaries = {name: summary for name, (summary, _) in REPORT.items()}
    results = compute_summaries(
        curate_customers(spark, data_dir), summaries, _REPORT_GRAINS
    )
    json_line = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("line")
    json_dfs = (
        df.select(json_line, lit(name).alias("summary_name"))
        for name, df in results.items()
    )
    lines_df = reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(checkpoint, json_df) for json_df in json_dfs)),
    )
    report = PublishedDataset(
        spark,
        output or new_folder_path(spark, "report"),
        lines_df.schema,
        TEXT,
        ["summary_name"],
    )
    report.copy_from(lines_df)

    control_paths = map_from_arrays(
        lit(list(REPORT)), lit([f"$.{column}" for _, column in REPORT.values()])
    )
    amount = call_function(
        "get_json_object", col("line"), control_paths[col("summary_name")]
    )
    amounts_df = report.read().select(
        "summary_name", amount.cast("bigint").alias("amount")
    )
    placeholders_df = literal_table(
        spark, "summary_name string, amount bigint", [(name, None) for name in REPORT]
    )
    return (
        amounts_df.union(placeholders_df)
        .groupBy("summary_name")
        .agg(
            count("amount").alias("n_rows"),
            zeroifnull(F.sum("amount")).alias("control_total"),
        )
    )
