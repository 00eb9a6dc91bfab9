"""Helpers for building small tables and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Event, Thread
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from routeshift.sources.schemas import TABLES

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows of an input table to a single Parquet file, padding short rows with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a complete feed, using empty tables for any that are omitted."""
    for table in TABLES:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(output_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls. `schema` is an input table name or a schema string."""
    columns = TABLES.get(schema) or dict(
        column.split() for column in schema.split(", ")
    )
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], arrow_schema)
    )


def edits(a: str, b: str) -> int:
    """Compute the Levenshtein distance with the standard dynamic programming algorithm."""
    row = list(range(len(b) + 1))
    for index, char_a in enumerate(a, 1):
        previous, row = row, [index]
        for char_b, diagonal, above in zip(b, previous, previous[1:]):
            row.append(min(row[-1] + 1, above + 1, diagonal + (char_a != char_b)))
    return row[-1]


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the `with` block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the sizes of the shuffle files written in the `with` block."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def poll_shuffle_files() -> None:
        # Spark deletes a finished job's shuffle files at the next garbage collection, so record them as they appear.
        is_final_poll = False
        while not is_final_poll:
            is_final_poll = stop_event.wait(0.2)
            for path in list_shuffle_files() - existing_files - size_by_path.keys():
                with suppress(FileNotFoundError):
                    size_by_path[path] = path.stat().st_size

    existing_files = list_shuffle_files()
    size_by_path = {}
    sizes = []
    stop_event = Event()
    watcher = Thread(target=poll_shuffle_files)
    watcher.start()
    try:
        yield sizes
    finally:
        stop_event.set()
        watcher.join()
    sizes += size_by_path.values()


def read_csv_rows(report_dir: str | Path) -> list[list[str]]:
    """Return the header followed by the records of a CSV report, reading part files in filename order."""
    texts = (
        part.read_bytes().decode() for part in sorted(Path(report_dir).glob("part-*"))
    )
    parts = [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]
    assert len({tuple(part[0]) for part in parts}) == 1
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in (
            table for table in TABLES if Path(data_dir, f"{table}.parquet").exists()
        ):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = tuple(
        repr(value) for value in row if not isinstance(value, float)
    )
    return non_float_values, tuple(
        value for value in row if isinstance(value, float) and not math.isnan(value)
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    left, right = (
        sorted(
            (
                tuple(row)
                for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that the column names, types and rows match those of a DuckDB query, and return the row count."""
    columns, rows = run_sql(data_dir, sql)
    assert result.dtypes == columns, f"got {result.dtypes}, expected {columns}"
    assert_same_rows(result, rows)
    return len(rows)
