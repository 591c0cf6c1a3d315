"""Load, audit, curate, publish and analyse customer campaign exports."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from clientela.catalog import JOBS
from clientela.plans.loading.campaign_job import deliver_campaign, publish_collections
from clientela.plans.loading.csv_exports import import_exports
from clientela.plans.reports.marketing_view import query_view
from clientela.session import build_session
from clientela.sinks.document_store import DocumentStore
from clientela.sinks.outputs import Locations
from clientela.sinks.stored_table import current_folders, obsolete_folders
from clientela.streaming import alerts, arriving_files, current_records
from clientela.streaming.runner import read_update_stream

_UPDATE_STREAMS = {
    "customers": current_records.start_current_customers,
    "wine": current_records.start_wine_profile,
    "incomes": alerts.start_income_monitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    options.command(options)


def list_jobs(_: argparse.Namespace) -> None:
    """List all jobs with their descriptions."""
    sections = (
        "\n".join(
            [
                _docstring_summary(module),
                *(f"  {job.__name__}: {_docstring_summary(job)}" for job in jobs),
            ]
        )
        for module, jobs in groupby(JOBS.values(), inspect.getmodule)
    )
    print("\n\n".join(sections))


def run_job(options: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    job = JOBS[options.job]
    kwargs = {"output": options.output} if options.output else {}
    if kwargs and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} takes no --output; use --save to keep its result"
        )
    _output_result(job(build_session(), options.data_dir, **kwargs), options)


def run_sql(options: argparse.Namespace) -> None:
    """Run a SQL query against the curated 'marketing' view."""
    _output_result(
        query_view(build_session(), options.data_dir, options.question), options
    )


def load(options: argparse.Namespace) -> None:
    """Ingest a folder of CSV exports into a new folder of input tables."""
    import_exports(build_session(), options.exports, options.data_dir)


def deliver(options: argparse.Namespace) -> None:
    """Build the raw collection and curated outputs from a folder of CSV exports."""
    spark = build_session()
    locations = Locations.below(options.output)
    deliver_campaign(spark, options.exports, locations).show(truncate=False)
    if options.store:
        publish_collections(
            spark, locations, DocumentStore(options.store, dict(options.store_option))
        )


def watch(options: argparse.Namespace) -> None:
    """Update a table from a stream of CSV exports ('files') or Parquet update files."""
    if options.stream == "twins" and not options.known:
        raise SystemExit("the stream 'twins' needs --known")
    spark = build_session()
    output = options.output
    interval = options.interval
    if options.stream == "files":
        query = arriving_files.start_file_curation(
            spark, options.inbox, output, interval
        )
    elif options.stream == "twins":
        known_df = spark.read.parquet(options.known)
        query = alerts.start_duplicate_alerts(
            read_update_stream(spark, options.inbox), known_df, output, interval
        )
    else:
        query = _UPDATE_STREAMS[options.stream](
            read_update_stream(spark, options.inbox), output, interval
        )
    query.awaitTermination()


def list_folders(options: argparse.Namespace) -> None:
    """List a stored table's current folders, or the obsolete ones that can be deleted."""
    for folder in (obsolete_folders if options.obsolete else current_folders)(
        build_session(), options.table
    ):
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clientela", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", list_jobs)

    run_parser = add_command("run", run_job)
    sql_parser = add_command("sql", run_sql)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'clientela list'"
    )
    run_parser.add_argument(
        "--output", help="where a job that publishes tables keeps them"
    )
    for query_parser in (run_parser, sql_parser):
        query_parser.add_argument("data_dir", help="the folder of input tables")
        query_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder, as Parquet",
        )
        query_parser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show if the result is not saved",
        )
    sql_parser.add_argument("question", help="a SELECT statement")

    load_parser = add_command("load", load)
    load_parser.add_argument("exports", help="the folder of CSV files")
    load_parser.add_argument(
        "data_dir", help="where the customer table, rejected lines and wrong headers go"
    )

    deliver_parser = add_command("deliver", deliver)
    deliver_parser.add_argument("exports", help="the folder of CSV files")
    deliver_parser.add_argument(
        "output", help="the folder below which the outputs are kept"
    )
    deliver_parser.add_argument(
        "--store",
        metavar="CONNECTOR",
        help="also copy both collections to a document database",
    )
    deliver_parser.add_argument(
        "--store-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )

    watch_parser = add_command("watch", watch)
    watch_parser.add_argument("stream", choices=["files", *_UPDATE_STREAMS, "twins"])
    watch_parser.add_argument("inbox", help="the folder in which files arrive")
    watch_parser.add_argument(
        "output", help="the folder of the tables and of the stream's progress"
    )
    watch_parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, work off what has arrived and end",
    )
    watch_parser.add_argument(
        "--known",
        metavar="TABLE",
        help="for 'twins': the Parquet table of known customers",
    )

    folders_parser = add_command("folders", list_folders)
    folders_parser.add_argument(
        "table",
        help="the location of a table that a stream keeps, such as <output>/alerts",
    )
    folders_parser.add_argument(
        "--obsolete",
        action="store_true",
        help="name the replaced and abandoned writes instead",
    )
    return parser


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=100)


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
