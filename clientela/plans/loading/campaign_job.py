"""End-to-end campaign job: ingest CSV exports, publish all outputs and register the SQL view."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clientela.operators.columns import format_dates
from clientela.plans.curation.customers import curate
from clientela.plans.loading.csv_exports import build_quarantine_writes
from clientela.plans.loading.raw_collection import restore_previous_load
from clientela.plans.reports.marketing_view import VIEW_NAME, register_view
from clientela.schema import AMOUNT_COLUMNS, RAW_SCHEMA, TYPED_AMOUNT_COLUMNS
from clientela.sinks import outputs
from clientela.sinks.document_store import DocumentStore
from clientela.sinks.outputs import Locations
from clientela.sources.csv_files import load_files
from clientela.workspace import new_folder_path, run_concurrently, stage

_RAW_AMOUNT_COLUMNS = [
    name for name in RAW_SCHEMA.names if name.lower() in AMOUNT_COLUMNS
]


def deliver_campaign(
    spark: SparkSession, input_dir: str, locations: Locations
) -> DataFrame:
    """Load the exports in ``input_dir``, overwrite all outputs, register the view and return control totals.

    The files are parsed and curated once, then reused for all outputs and later queries against the view.
    Each output is copied from the staged rows, so the job is safe to rerun after a failure at any point.
    """
    load = load_files(spark, input_dir, RAW_SCHEMA)

    def publish_curated() -> DataFrame:
        curated = stage(curate(load.accepted))
        writes = [
            partial(
                outputs.curated_csv(spark, locations.curated_csv).copy_from, curated
            ),
            partial(
                outputs.curated_collection(
                    spark, locations.curated_collection
                ).copy_from,
                format_dates(curated),
            ),
        ]
        run_concurrently(spark, writes)
        return curated

    publish_raw = partial(
        outputs.raw_collection(spark, locations.raw_collection).copy_from, load.accepted
    )
    curated, *_ = run_concurrently(
        spark,
        [
            publish_curated,
            publish_raw,
            *build_quarantine_writes(spark, load, locations),
        ],
    )
    register_view(curated)
    return compute_control_totals(spark, locations)


def publish_collections(
    spark: SparkSession, locations: Locations, store: DocumentStore
) -> None:
    """Copy the published raw and curated documents to separate collections in a document database."""
    store.replace(
        "raw_collection", outputs.raw_collection(spark, locations.raw_collection).read()
    )
    store.replace(
        "curated_collection",
        outputs.curated_collection(spark, locations.curated_collection).read(),
    )


def compute_control_totals(spark: SparkSession, locations: Locations) -> DataFrame:
    """Read back each published output and compute its row count, distinct id count and total spend."""
    published = {
        "raw_collection": (
            outputs.raw_collection(spark, locations.raw_collection).read(),
            _RAW_AMOUNT_COLUMNS,
        ),
        "curated_csv": (
            outputs.curated_csv(spark, locations.curated_csv).read(),
            TYPED_AMOUNT_COLUMNS,
        ),
        "curated_collection": (
            outputs.curated_collection(spark, locations.curated_collection).read(),
            TYPED_AMOUNT_COLUMNS,
        ),
        "marketing_view": (spark.table(VIEW_NAME), TYPED_AMOUNT_COLUMNS),
    }
    totals = [
        df.selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS n_rows",
            "count(DISTINCT ID) AS n_ids",
            " + ".join(f"coalesce(sum({column}), 0)" for column in amount_columns)
            + " AS total_spend",
        )
        for name, (df, amount_columns) in published.items()
    ]
    rejected = outputs.line_report(spark, locations.rejected_lines).read()
    totals.append(rejected.agg(lit("rejected_lines"), count("*"), lit(None), lit(None)))
    return reduce(DataFrame.union, totals)


def run_campaign_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the raw collection from its dump, then run the full job on the archived exports."""
    locations = Locations.below(output or new_folder_path(spark, "campaign"))
    return deliver_campaign(
        spark, restore_previous_load(spark, data_dir, locations), locations
    )
