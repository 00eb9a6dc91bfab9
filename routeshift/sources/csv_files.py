"""CSV readers and writers for GTFS files, correction sheets and reports."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv
from pyspark.sql.types import StructType

from routeshift.functions.literals import literal
from routeshift.primitives.concurrency import run_concurrently
from routeshift.sources.csv_records import has_open_quotes, read_records
from routeshift.sources.parquet_files import order_for_export
from routeshift.sources.releases import publishing
from routeshift.sources.schemas import REQUIRED_COLUMNS, TABLES

# Spark reads a quoted empty field as null unless nullValue is set to another string. U+FFFF is a Unicode noncharacter.
_NULL_SENTINEL = chr(0xFFFF)
_HEADER_OPTIONS = {"header": "true", "enforceSchema": "false"}


def _csv_options(keep_empty_text: bool) -> dict[str, str]:
    return {"escape": '"', "nullValue": _NULL_SENTINEL if keep_empty_text else ""}


def _read_text_columns(
    spark: SparkSession, path: str, options: dict[str, str]
) -> DataFrame:
    if not has_open_quotes(spark, path):
        return spark.read.options(**_HEADER_OPTIONS, **options).csv(path)
    column_names, records_df = read_records(spark, path)
    fields = from_csv(
        "text",
        ", ".join(f"field{index} string" for index in range(len(column_names))),
        options,
    )
    return (
        records_df.select(fields.alias("fields")).select("fields.*").toDF(*column_names)
    )


def read_csv_table(
    spark: SparkSession, path: str, table: str, *, keep_empty_text: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as the named input table.

    Columns are matched by header name and cast to their declared types. There is no schema inference, so ``0512``
    stays ``0512``. Extra columns are ignored. Missing optional columns and unparseable numbers become null.

    A large file is split across tasks, even if it has multiline quoted fields. Rows are never dropped silently: an
    unclosed quote raises an error with its line number. See :mod:`routeshift.sources.csv_records`.

    Args:
        keep_empty_text: Read ``""`` as an empty string rather than null. An unquoted empty field is always null.
    """
    raw_df = _read_text_columns(spark, path, _csv_options(keep_empty_text))
    source_columns = set(raw_df.columns)
    missing_columns = [
        name for name in REQUIRED_COLUMNS[table] if name not in source_columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the {table} columns {missing_columns}")
    return raw_df.selectExpr(
        *(
            f"try_cast({name if name in source_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in TABLES[table].items()
        )
    )


def write_csv_report(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV with a header to a new folder, in a format that round-trips through :func:`read_csv_report`.

    There are two exceptions: arrays are written as JSON, and nulls in a single-column report are written as
    ``""``, because readers skip blank lines.
    """
    dtypes = dict(rows.dtypes)
    exprs = {
        name: f"to_json(`{name}`)" if dtype.startswith("array") else f"`{name}`"
        for name, dtype in dtypes.items()
    }
    if len(exprs) == 1:
        exprs = {name: f"coalesce(string({expr}), '')" for name, expr in exprs.items()}
    report_df = order_for_export(rows, order_by).selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in exprs.items())
    )
    report_df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


class Report(NamedTuple):
    rows: DataFrame
    order_by: Sequence[str] = ()


def publish_csv_reports(
    spark: SparkSession, reports: Mapping[str, Report], folder: str
) -> dict[str, str]:
    """Write or replace each report as ``NAME.csv`` in a folder, and return their paths."""
    with publishing(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            {
                name: partial(
                    write_csv_report, df, f"{staging_dir}/{name}.csv", order_by
                )
                for name, (df, order_by) in reports.items()
            },
        )
    return {name: f"{folder}/{name}.csv" for name in reports}


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **_HEADER_OPTIONS, **_csv_options(keep_empty_text=True)
    )
    return reader.csv(path, multiLine=True, lineSep="\n")


def parquet_to_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert a Parquet dataset to CSV, and return the CSV read back with the original schema."""
    df = spark.read.parquet(source)
    write_csv_report(df, target)
    return read_csv_report(spark, target, df.schema)
