"""Command-line interface: ``python -m routeshift COMMAND``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.operators.profiling import profile_columns
from routeshift.plans import export, ingest, reports, split
from routeshift.plans.load import store_model
from routeshift.plans.model import Model, StoredModel, read_stored_study
from routeshift.plans.sql_api import register_sql
from routeshift.queries.catalog import all_queries
from routeshift.session import build_session
from routeshift.sources.csv_files import write_csv_report
from routeshift.sources.feed import Feed
from routeshift.sources.releases import finish_publishing
from routeshift.streaming import arrivals, stops
from routeshift.streaming.files import StreamOptions, read_table_stream
from routeshift.workspace import temporary_staging

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _sort_by_all_columns(summary: DataFrame) -> DataFrame:
    return summary.orderBy(*summary.columns)


def _read_feed_files(spark: SparkSession, args: argparse.Namespace) -> Feed:
    return Feed.from_files(
        spark,
        args.gtfs_dir,
        args.sheets,
        args.wards,
        keep_empty_text=args.keep_empty_text,
    )


def _resolve_study(spark: SparkSession, args: argparse.Namespace) -> Study:
    return args.study or read_stored_study(spark, args.data_dir) or DEFAULT_STUDY


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate GTFS files and quarantine invalid rows."""
    return _sort_by_all_columns(
        ingest.validate_feed(Feed.from_files(spark, args.gtfs_dir), args.quarantine_dir)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest GTFS files, correction sheets and a ward map into typed Parquet tables, and profile the feed."""
    return _sort_by_all_columns(
        profile_columns(ingest.ingest_feed(_read_feed_files(spark, args), args.out_dir))
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build and store the model from GTFS files, correction sheets and a ward map."""
    model = Model(_read_feed_files(spark, args), args.study or DEFAULT_STUDY)
    return _sort_by_all_columns(store_model(model, args.model_dir).row_counts())


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the standard analyses of a stored model as CSV reports."""
    written_reports = reports.write_reports(
        spark, args.model_dir, args.out_dir, args.only, args.windows, args.days
    )
    return _sort_by_all_columns(
        profile_columns({name: report.rows for name, report in written_reports.items()})
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the four web datasets from a stored model."""
    tables = export.export_web(StoredModel(spark, args.model_dir), args.out_dir)
    return _sort_by_all_columns(export.control_totals(tables))


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check whether the four fixed paths of an export are all at the same commit."""
    if args.finish:
        finish_publishing(spark, args.export_dir)
    return export.audit_export(spark, args.export_dir)


def _split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split a feed into one self-contained GTFS feed per schedule version."""
    return _sort_by_all_columns(
        split.split_feed(
            Model.from_folder(spark, args.data_dir, _resolve_study(spark, args)),
            args.out_dir,
        )
    )


def _to_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert an export to CSV and profile the result."""
    tables = export.export_to_csv(spark, args.export_dir, args.csv_dir)
    return _sort_by_all_columns(profile_columns(tables))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one SQL statement against the views and table functions of a stored model or any other data folder."""
    register_sql(Model.from_folder(spark, args.data_dir, _resolve_study(spark, args)))
    return spark.sql(args.statement)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job (frequency, headways, split or stops) on a landing folder of Parquet files."""
    model = Model.from_folder(spark, args.data_dir, _resolve_study(spark, args))
    options = StreamOptions(args.interval)
    input_stream = read_table_stream(
        spark, args.landing_dir, "feed_files" if args.job == "stops" else "stop_times"
    )
    match args.job:
        case "frequency":
            arrivals.keep_stop_frequency(
                input_stream, model, args.job_dir, options
            ).awaitTermination()
            return arrivals.frequency_table(spark, args.job_dir).read()
        case "headways":
            arrivals.keep_headway_spans(
                input_stream, model, args.job_dir, options
            ).awaitTermination()
            return arrivals.span_table(spark, args.job_dir).read()
        case "split":
            arrivals.split_arrivals(
                input_stream, model, args.job_dir, options
            ).awaitTermination()
            return arrivals.describe_split(
                arrivals.read_split_arrivals(spark, args.job_dir)
            )
        case _:
            stops.start_stop_upsert_stream(
                input_stream, model.feed.stops, args.job_dir, options
            ).awaitTermination()
            return stops.stop_table(spark, args.job_dir).read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    query = all_queries()[args.name]
    parameters = inspect.signature(query).parameters
    query_kwargs = (
        {"study": _resolve_study(spark, args)} if "study" in parameters else {}
    )
    for name, _, raw_value in (option.partition("=") for option in args.options):
        if name not in parameters:
            raise SystemExit(f"{args.name} takes {list(parameters)[2:]}, not {name!r}")
        param_type = parameters[name].annotation
        query_kwargs[name] = (
            raw_value
            if param_type is str or get_args(param_type) == (str, type(None))
            else json.loads(raw_value)
        )
    return query(spark, args.data_dir, **query_kwargs)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routeshift", description="Compare two versions of a transit timetable."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    choices = {
        "name": all_queries(),
        "job": ("frequency", "headways", "split", "stops"),
    }

    def add_command(
        name: str, handler: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(
                positional, choices=choices.get(positional), metavar=positional
            )
        subparser.add_argument(
            "--master", help="such as local[*]; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--study",
            type=lambda path: Study.from_json(Path(path).read_text("utf-8")),
            help="a JSON file of study settings; by default a stored model's own",
        )
        subparser.add_argument(
            "--csv",
            metavar="FOLDER",
            help="write the whole result to a new folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )
        return subparser

    add_command("validate", _validate, "gtfs_dir", "quarantine_dir")
    for feed_parser in (
        add_command("ingest", _ingest, "gtfs_dir", "out_dir"),
        add_command("load", _load, "gtfs_dir", "model_dir"),
    ):
        feed_parser.add_argument("--sheets", help="the folder of correction sheets")
        feed_parser.add_argument("--wards", help="the GeoJSON ward map")
        feed_parser.add_argument(
            "--keep-empty-text",
            action="store_true",
            help='read "" as empty text rather than null',
        )
    report_parser = add_command("report", _report, "model_dir", "out_dir")
    report_parser.add_argument(
        "--only",
        nargs="+",
        choices=reports.REPORTS,
        default=list(reports.REPORTS),
        metavar="REPORT",
    )
    report_parser.add_argument(
        "--windows",
        nargs="+",
        default=reports.HEADLINE_WINDOWS,
        help="the windows to compare",
    )
    report_parser.add_argument(
        "--days",
        nargs="+",
        default=reports.HEADLINE_DAYS,
        help="the service days to compare",
    )
    add_command("export", _export, "model_dir", "out_dir")
    add_command("audit", _audit, "export_dir").add_argument(
        "--finish",
        action="store_true",
        help="first make the moves that an interrupted export had committed to",
    )
    add_command("split", _split, "data_dir", "out_dir")
    add_command("to-csv", _to_csv, "export_dir", "csv_dir")
    add_command("sql", _sql, "data_dir", "statement")
    add_command(
        "stream", _stream, "job", "data_dir", "landing_dir", "job_dir"
    ).add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    add_command("query", _query, "name", "data_dir").add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="arguments of the query; numbers and lists in JSON",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    # The library logs the path of every output it publishes.
    logger = logging.getLogger(__package__)
    logger.handlers = [logging.StreamHandler(sys.stdout)]
    logger.setLevel(logging.INFO)
    with temporary_staging():
        result = args.run(build_session(args.master), args)
        if args.csv:
            write_csv_report(result, args.csv)
        else:
            result.show(args.rows, truncate=False)
