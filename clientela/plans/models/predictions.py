"""Customer-level prediction models, trained on customers who registered before a cutoff date.

Later registrations are excluded from training and serve as the holdout set for evaluation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    mode,
    sinh,
    when,
    zeroifnull,
)

from clientela.functions.arithmetic import clipped_log1p, percent
from clientela.functions.missing import is_finite
from clientela.operators.columns import drop_incomplete, nan_as_null
from clientela.operators.regression import LinearModel, fit_linear, fit_logistic
from clientela.schema import (
    ACTIVITY_COLUMNS,
    AMOUNT_COLUMNS,
    ANALYSED_COLUMNS,
    OFFER_COLUMNS,
)
from clientela.sources.tables import read_customers
from clientela.vocabulary import BIRTH_YEARS, TRANSLATIONS

HOLDOUT_START_DATE = date(2014, 1, 1)

# An income whose log-scale residual exceeds this threshold is likely a form default or a data entry error.
INCOME_OUTLIER_THRESHOLD = 0.3


def customer_features() -> dict[str, Column]:
    """Return nullable numeric features for a raw customer row, excluding id, income and response."""
    log_columns = (*AMOUNT_COLUMNS, *ACTIVITY_COLUMNS, "kidhome", "teenhome", "recency")
    indicators = {name: col(name) == 1 for name in (*OFFER_COLUMNS, "complain")}
    for name, mapping in TRANSLATIONS.items():
        indicators |= {
            f"is_{target}": col(name).isin(source, target)
            for source, target in mapping.items()
        }
    known_spend = sum(greatest(name, lit(0.0)) for name in AMOUNT_COLUMNS)
    birth_year = col("year_birth")
    return {
        **{f"log_{name}": clipped_log1p(name) for name in log_columns},
        **{name: condition.cast("double") for name, condition in indicators.items()},
        "log_spend": when(isnotnull(coalesce(*AMOUNT_COLUMNS)), log1p(known_spend)),
        "years_idle": when(col("recency") >= 0, least("recency", lit(365)) / 365),
        "birth_decade": when(
            birth_year.between(BIRTH_YEARS[0], BIRTH_YEARS[-1]), birth_year / 10
        ),
    }


def response_features() -> dict[str, Column]:
    """Return :func:`customer_features` plus log income, which is null unless income is finite and positive."""
    return customer_features() | {
        "log_income": when(is_finite("income") & (col("income") > 0), log("income"))
    }


def fit_response_model(
    raw_customers: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> LinearModel:
    """A logistic regression of the latest response, learned from the complete rows that are not held out."""
    training = drop_incomplete(raw_customers, ANALYSED_COLUMNS).filter(
        col("dt_customer") < holdout_start
    )
    return fit_logistic(training, col("response") == 1, response_features())


def score_responses(
    raw_customers: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return complete raw rows with ``responded``, ``held_out`` and the ``score`` from :func:`fit_response_model`."""
    flags = {
        "responded": col("response") == 1,
        "held_out": col("dt_customer") >= holdout_start,
    }
    return fit_response_model(raw_customers, holdout_start).predict(
        drop_incomplete(raw_customers, ANALYSED_COLUMNS).withColumns(flags), "score"
    )


def get_most_frequent_prices(raw_customers: DataFrame) -> dict[str, int]:
    """Return the modes of ``z_costcontact`` and ``z_revenue``, using the smallest on ties and 0 if there is none."""
    modes = (
        zeroifnull(mode(name, deterministic=True)).alias(name)
        for name in ("z_costcontact", "z_revenue")
    )
    return raw_customers.agg(*modes).first().asDict()


def estimate_incomes(
    raw_customers: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Add ``predicted_income`` and ``row_use`` ('train', 'test', or 'fill' if income is missing) to every raw row.

    Fits a linear model to asinh(income), a log-like transform that also handles zero and negative values. All
    training rows are used, with a robust loss to limit the influence of form defaults. Income is scaled by a tenth
    of its geometric mean to make the model currency-independent. Predictions are clipped to the training range.
    """
    row_use = (
        when(~coalesce(is_finite("income"), lit(False)), "fill")
        .when(col("dt_customer") >= holdout_start, "test")
        .otherwise("train")
    )
    customers = nan_as_null(raw_customers).withColumn("row_use", row_use)
    training = customers.filter("row_use = 'train'")
    income = col("income").cast("double")
    geometric_mean = exp(F.round(avg(when(income > 0, log(income))), 2))
    scale, min_income, max_income = training.agg(
        coalesce(geometric_mean / 10, lit(1.0)), F.min(income), F.max(income)
    ).first()
    model = fit_linear(
        training, asinh(income / scale), customer_features(), INCOME_OUTLIER_THRESHOLD
    )
    predicted = least(
        greatest(sinh("predicted_income") * scale, lit(min_income)), lit(max_income)
    )
    return model.predict(customers, "predicted_income").withColumn(
        "predicted_income", predicted
    )


def compute_profit_by_cutoff(scored: DataFrame) -> DataFrame:
    """Compute the reach and profit of contacting all rows at or above each whole-percent score cutoff.

    Profit uses each row's own contact cost and response revenue. The unpartitioned windows cover at most 101 rows.
    """
    cutoffs = scored.groupBy(
        floor(col("score") * 100).cast("int").alias("min_score_pct")
    ).agg(
        count("*").alias("n_rows"),
        count_if("responded").alias("n_responded"),
        F.sum(
            col("responded").cast("long") * col("z_revenue") - col("z_costcontact")
        ).alias("profit"),
    )
    cumulative_window = Window.orderBy(desc("min_score_pct"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_contacted, n_responders = (
        F.sum(name).over(cumulative_window) for name in ("n_rows", "n_responded")
    )
    return cutoffs.select(
        "min_score_pct",
        n_contacted.alias("n_contacted"),
        n_responders.alias("n_responders"),
        percent(n_contacted, F.sum("n_rows").over(total_window)).alias("pct_contacted"),
        percent(n_responders, F.sum("n_responded").over(total_window)).alias(
            "pct_responders"
        ),
        F.sum("profit").over(cumulative_window).alias("profit"),
    )


def response_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign response probability for every complete row."""
    return score_responses(read_customers(spark, data_dir)).select(
        "id", "responded", "held_out", "score"
    )


def profit_by_score_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate profit at each score cutoff on the holdout set, to help choose a contact threshold.

    Missing costs and revenues are imputed with the mode.
    """
    raw_customers = read_customers(spark, data_dir)
    return compute_profit_by_cutoff(
        score_responses(raw_customers)
        .filter("held_out")
        .fillna(get_most_frequent_prices(raw_customers))
    )


def predict_missing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict income for every row, so rows with missing income can be imputed instead of dropped."""
    return estimate_incomes(read_customers(spark, data_dir)).select(
        "id", "row_use", "income", "predicted_income"
    )
