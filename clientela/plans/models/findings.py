"""Automated subgroup discovery across all customer attributes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, greatest, when, year

from clientela.functions.bands import Band, band_label
from clientela.operators.subgroups import Outcome, find_significant_segments
from clientela.plans.curation.customers import curate_customers
from clientela.schema import TYPED_AMOUNT_COLUMNS

RECENCY_BANDS = (
    Band("under 30", 0, 30),
    Band("30 to 89", 30, 90),
    Band("90 or more", 90, math.inf),
)
COUNT_BANDS = (
    Band("under 4", 0, 4),
    Band("4 to 7", 4, 8),
    Band("8 or more", 8, math.inf),
)
AMOUNT_BANDS = (
    Band("under 20", 0, 20),
    Band("20 to 199", 20, 200),
    Band("200 or more", 200, math.inf),
)

PRODUCTS = ("wine", "fruit", "meat", "fish", "sweets", "gold")
SPEND_ATTRIBUTES = {
    f"spend on {product}": column
    for product, column in zip(PRODUCTS, TYPED_AMOUNT_COLUMNS, strict=True)
}


def segmentation_attributes() -> dict[str, Column]:
    """Return the curated customer attributes as low-cardinality columns suitable for campaign targeting."""
    site = col("ComprasPeloSite")
    catalogue = col("ComprasPeloCatalogo")
    store = col("ComprasEmLoja")
    main_channel = (
        when(store >= greatest(site, catalogue), "store")
        .when(site >= catalogue, "site")
        .otherwise("catalogue")
    )

    def has_any(name: str) -> Column:
        return when(col(name) > 0, "yes").otherwise("no")

    return {
        "education": col("Educacao"),
        "marital status": col("EstadoCivil"),
        "age": col("FaixadeIdade"),
        "income": col("FaixaSalarial"),
        "children": has_any("Num_criancas"),
        "teenagers": has_any("Num_adolescentes"),
        "registration year": year("Data_cadastro"),
        "days since last purchase": band_label(
            col("Num_dias_ultima_compra"), RECENCY_BANDS
        ),
        "monthly site visits": band_label(col("VisitasSiteMes"), COUNT_BANDS),
        "main channel": main_channel,
        "uses discounts": has_any("ComprasComDesconto"),
        "complained": has_any("Reclamacao"),
        "site purchases": band_label(site, COUNT_BANDS),
        "catalogue purchases": band_label(catalogue, COUNT_BANDS),
        "store purchases": band_label(store, COUNT_BANDS),
        "accepted an earlier offer": has_any("CampanhasAceitas"),
        "accepted the latest offer": has_any("Resposta"),
        **{
            name: band_label(col(column), AMOUNT_BANDS)
            for name, column in SPEND_ATTRIBUTES.items()
        },
    }


def discover_notable_segments(
    spark: SparkSession,
    data_dir: str,
    per_outcome: int = 8,
    min_share: float = 0.02,
    max_conditions: int = 2,
) -> DataFrame:
    """A short list of segments whose spend, campaign acceptance or latest response stands out, each as a sentence."""
    outcomes = {
        "total spend": Outcome(col("GastoTotal"), made_of=SPEND_ATTRIBUTES),
        "campaign acceptance": Outcome(
            col("CampanhasAceitas") > 0, made_of=["accepted an earlier offer"]
        ),
        "latest response": Outcome(
            col("Resposta") == 1, made_of=["accepted the latest offer"]
        ),
    }
    curated = curate_customers(spark, data_dir)
    segments = find_significant_segments(
        curated,
        segmentation_attributes(),
        outcomes,
        per_outcome,
        min_share,
        max_conditions,
    )
    template = "Customers with %s (%.1f%% of all) show %.2f times the average %s."
    return segments.withColumn(
        "finding", format_string(template, "segment", "pct", "lift", "outcome")
    )
