"""Upsert incoming stop files into the stored stop table, keeping the latest export of each stop."""

from pyspark.sql import DataFrame, SparkSession

from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.sources.schemas import STOPS
from routeshift.sources.upserts import UpsertTable

# Lineage of a stored stop, in order of precedence. All three are null for rows from the initial load.
LINEAGE_COLUMNS = {
    "exported_at": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "int",
}

_ATTRIBUTE_COLUMNS = [name for name in STOPS if name != "stop_id"]


def with_empty_lineage(stops: DataFrame) -> DataFrame:
    """Conform the initial stops to the stored schema with null lineage, so any incoming record takes precedence."""
    return stops.selectExpr(
        *STOPS,
        *(
            f"cast(NULL AS {dtype}) AS {name}"
            for name, dtype in LINEAGE_COLUMNS.items()
        ),
    )


def merge_stop_lines(
    stored_stops: DataFrame, updates: DataFrame, **aggregates: str
) -> DataFrame:
    """Return the latest record for each stop in ``updates``, with any additional named ``aggregates``.

    The stored record is included in the comparison, so a late or duplicate file cannot overwrite a newer export.
    """
    matched_stops = lookup_join(
        stored_stops, updates.select("stop_id").distinct(), ["stop_id"], "semi"
    )
    candidates = matched_stops.union(updates.selectExpr(*stored_stops.columns))
    latest_expr = f"max_by(struct({', '.join([*_ATTRIBUTE_COLUMNS, *LINEAGE_COLUMNS])}), struct({', '.join(LINEAGE_COLUMNS)}))"
    return summarize(
        candidates, ["stop_id"], newest=latest_expr, **aggregates
    ).selectExpr("stop_id", "newest.*", *aggregates)


def open_stop_table(
    spark: SparkSession, table_dir: str, initial_stops: DataFrame
) -> UpsertTable:
    """Open the stop table in ``table_dir``, creating it from ``initial_stops`` if it does not exist."""
    table = UpsertTable(spark, table_dir, {**STOPS, **LINEAGE_COLUMNS}, ["stop_id"])
    table.upsert(with_empty_lineage(initial_stops), version=0)
    return table


def upsert_stop_lines(table: UpsertTable, updates: DataFrame) -> DataFrame:
    """Upsert validated stop file records and return the updated table."""
    table.upsert(merge_stop_lines(table.read(), updates), table.next_version())
    return table.read()


def classify_merge_outcomes(
    stored_stops: DataFrame, initial_stops: DataFrame
) -> DataFrame:
    """Return the stored stops with their ``file_id`` and an ``outcome``: inserted, updated or unchanged."""
    attribute_struct = f"struct({', '.join(_ATTRIBUTE_COLUMNS)})"
    originals = initial_stops.selectExpr("stop_id", f"{attribute_struct} AS original")
    outcome = f"if(original IS NULL, 'inserted', if(original = {attribute_struct}, 'unchanged', 'updated'))"
    return lookup_join(stored_stops, originals, ["stop_id"], "left").selectExpr(
        *STOPS, "file_id", f"{outcome} AS outcome"
    )
