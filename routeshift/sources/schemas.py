"""Schemas of the stored tables. IDs and codes are strings even when they look numeric."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import WEEKDAY_FLAGS


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


STOPS = {
    **_string_columns("stop_id", "stop_code", "stop_name"),
    "stop_lat": "double",
    "stop_lon": "double",
    "platform_code": "string",
}
TRIPS = {
    **_string_columns("trip_id", "route_id", "service_id", "trip_headsign"),
    "direction_id": "int",
}
STOP_TIMES = {
    **_string_columns("trip_id", "arrival_time", "departure_time", "stop_id"),
    "stop_sequence": "int",
    "pickup_type": "int",
    "drop_off_type": "int",
}

GTFS_TABLES = {
    "calendar": {
        "service_id": "string",
        **dict.fromkeys(WEEKDAY_FLAGS, "int"),
        **_string_columns("start_date", "end_date"),
    },
    "calendar_dates": {
        **_string_columns("service_id", "date"),
        "exception_type": "int",
    },
    "stops": STOPS,
    "trips": TRIPS,
    "stop_times": STOP_TIMES,
}

# In the correction sheets, ``source`` is the version of the fix rather than of the schedule.
SHEETS = {
    "null_code_fixes": _string_columns("source", "stop_id", "stop_code", "notes"),
    "errant_code_fixes": _string_columns(
        "source", "stop_id", "stop_code_current", "stop_code_corrected", "notes"
    ),
    "station_name_fixes": _string_columns(
        "source",
        "stop_code",
        "stop_id_normalized",
        "stop_name_normalized",
        "stop_name_corrected",
    ),
    "forced_trips": _string_columns(
        "route_id", "arrival_time", "representative_trip_id"
    ),
    "forced_routes": _string_columns("route_id"),
}

TABLES = {
    **GTFS_TABLES,
    **SHEETS,
    "stop_versions": {**STOPS, "source": "string"},
    "wards": {"objectid": "bigint", **_string_columns("name", "ward", "geometry_json")},
    "feed_files": {
        "file_id": "bigint",
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "content": "string",
    },
}

_ARRIVAL_COLUMNS = {
    **STOP_TIMES,
    "arrival_time_frac": "double",
    **_string_columns("service_window", "source", "service_id", "stop_code"),
}

# Output tables of the load job. In ``trips`` and ``stop_times``, ``service_id`` is the service day.
MODEL_TABLES = {
    "service_ids_oi": _string_columns("service_id", "day_of_week", "source"),
    "trips": {
        **_string_columns("route_id", "service_id", "trip_id", "trip_headsign"),
        "direction_id": "int",
        **_string_columns("source", "service_id_original"),
    },
    "stops": STOPS,
    "stop_times": _ARRIVAL_COLUMNS,
    "stop_times_unused": _ARRIVAL_COLUMNS,
    "stops_normalized": {
        **_string_columns("stop_code", "stop_name_normalized"),
        "stop_lat_normalized": "double",
        "stop_lon_normalized": "double",
        "ward_number": "string",
    },
}

# Columns that are read as yyyyMMdd strings and parsed to dates.
DATE_COLUMNS = {"calendar": ("start_date", "end_date"), "calendar_dates": ("date",)}

# Columns that a CSV file must contain to be read as the given table.
REQUIRED_COLUMNS = {
    "calendar": ("service_id",),
    "calendar_dates": ("service_id",),
    "stops": ("stop_id",),
    "trips": ("trip_id", "route_id", "service_id"),
    "stop_times": ("trip_id", "stop_id", "stop_sequence"),
    "null_code_fixes": ("source", "stop_id", "stop_code"),
    "errant_code_fixes": (
        "source",
        "stop_id",
        "stop_code_current",
        "stop_code_corrected",
    ),
    "station_name_fixes": tuple(SHEETS["station_name_fixes"]),
    "forced_trips": ("representative_trip_id",),
    "forced_routes": ("route_id",),
    "stop_versions": ("stop_id", "source"),
    "feed_files": tuple(TABLES["feed_files"]),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    return spark.range(0).selectExpr(
        *(f"cast(NULL AS {dtype}) AS {name}" for name, dtype in columns.items())
    )
