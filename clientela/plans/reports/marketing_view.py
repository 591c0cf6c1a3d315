"""The ``marketing`` SQL view over the curated table and its standard business queries."""

from pyspark.sql import DataFrame, SparkSession

from clientela.plans.curation.customers import curate_customers
from clientela.vocabulary import HEAVY_SITE_PURCHASES, TOP_STORE_PURCHASES

VIEW_NAME = "marketing"

STANDARD_QUESTIONS_SQL = """
SELECT
    count_if(year(Data_cadastro) = 2012) AS registrations_2012,
    count_if(year(Data_cadastro) = 2013) AS registrations_2013,
    count_if(year(Data_cadastro) = 2014) AS registrations_2014,
    max(ComprasEmLoja) AS max_store_purchases,
    count_if(ComprasEmLoja = {store:d} AND Educacao = 'Graduacao') AS store_{store:d}_graduacao,
    count_if(ComprasEmLoja = {store:d} AND Educacao = 'Mestrado') AS store_{store:d}_mestrado,
    count_if(ComprasEmLoja = {store:d} AND Educacao = 'PhD') AS store_{store:d}_phd,
    count_if(ComprasEmLoja = {store:d} AND Educacao = 'Pos-graduacao') AS store_{store:d}_pos_graduacao,
    max(ComprasPeloSite) AS max_site_purchases,
    count_if(ComprasPeloSite > {site:d}) AS heavy_site_buyers,
    count_if(ComprasPeloSite > {site:d} AND FaixadeIdade IN ('Entre 40 e 60 anos', 'Entre 60 e 80 anos'))
        AS heavy_site_40_to_80
FROM {view}
"""

YEARLY_REGISTRATIONS_SQL = f"""
SELECT year(Data_cadastro) AS AnoCadastro, count(*) AS Qtd FROM {VIEW_NAME} GROUP BY AnoCadastro ORDER BY AnoCadastro
"""


def register_view(curated: DataFrame) -> None:
    """Register the curated rows as the session-scoped temporary view ``marketing``."""
    curated.createOrReplaceTempView(VIEW_NAME)


def answer_standard_questions(
    spark: SparkSession,
    store_purchases: int = TOP_STORE_PURCHASES,
    site_purchases: int = HEAVY_SITE_PURCHASES,
) -> DataFrame:
    """Return the eleven standard metrics as question/answer rows, computed in one scan of the registered view."""
    answers = spark.sql(
        STANDARD_QUESTIONS_SQL.format(
            store=store_purchases, site=site_purchases, view=VIEW_NAME
        )
    )
    return answers.unpivot([], None, "question", "answer")


def marketing_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the curated table as the ``marketing`` view and compute the standard metrics."""
    register_view(curate_customers(spark, data_dir))
    return answer_standard_questions(spark)


def query_view(
    spark: SparkSession, data_dir: str, sql: str, **parameters: object
) -> DataFrame:
    """Run an ad hoc SQL query against the view, binding ``parameters`` to its ``:name`` placeholders."""
    register_view(curate_customers(spark, data_dir))
    return spark.sql(sql, parameters)


def registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations for every calendar year in the data, including years the standard report omits."""
    return query_view(spark, data_dir, YEARLY_REGISTRATIONS_SQL)
