"""Data quality rules for validating a raw feed before it is loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from routeshift.functions.clock import (
    parse_clock_seconds,
    parse_feed_date,
    is_clock_time,
)
from routeshift.functions.geo import is_valid_position
from routeshift.functions.literals import literal
from routeshift.operators.services import ADDED, REMOVED
from routeshift.primitives.blocks import block_key, stage_in_blocks
from routeshift.primitives.groups import over, stretch, summarize
from routeshift.primitives.joins import (
    apply_by_group,
    lookup_join,
    stage_for_size_estimate,
    union_all,
)
from routeshift.sources.feed import Feed
from routeshift.sources.schemas import GTFS_TABLES, STOP_TIMES
from routeshift.workspace import stage

RULES = {
    "bad_date_range": "a calendar row lacks a real start or end date, or starts after it ends",
    "bad_exception": "an exception lacks a real date, or is neither an addition nor a removal",
    "bad_position": "a stop lacks a latitude or longitude in range",
    "unknown_service": "a trip's service is in neither calendar table",
    "unknown_trip": "a call's trip is not in trips",
    "unknown_stop": "a call's stop is not in stops",
    "bad_time": "an arrival time is filled in but is no clock time",
    "repeated_row": "a call is an exact copy of another",
    "conflicting_sequence": "a trip has different calls at one stop_sequence",
    "backward_trip": "a trip arrives somewhere earlier than at a lower stop_sequence",
}


def find_violations(feed: Feed) -> DataFrame:
    """Return the rows that violate any rule, formatted for the quarantine table.

    Each has ``table_name``, ``rule_name``, the source row as JSON in ``record``, and the number of feed rows it
    represents in ``n_rows``. Rows that share a non-null ``case_id`` count as a single violation.
    """
    services = (
        feed.calendar.select("service_id")
        .union(feed.calendar_dates.select("service_id"))
        .distinct()
    )
    is_valid_range = f"{parse_feed_date('start_date')} <= {parse_feed_date('end_date')}"
    is_valid_exception = f"{parse_feed_date('date')} IS NOT NULL AND exception_type IN ({ADDED}, {REMOVED})"
    calls = stage_in_blocks(feed.stop_times)
    violation_dfs = [
        _apply_rules(
            feed.raw_table("calendar"),
            "calendar",
            {"bad_date_range": f"({is_valid_range}) IS NOT TRUE"},
        ),
        _apply_rules(
            feed.raw_table("calendar_dates"),
            "calendar_dates",
            {"bad_exception": f"({is_valid_exception}) IS NOT TRUE"},
        ),
        _apply_rules(
            feed.stops,
            "stops",
            {"bad_position": f"NOT {is_valid_position('stop_lat', 'stop_lon')}"},
        ),
        _apply_rules(
            lookup_join(feed.trips, services, ["service_id"], "anti"),
            "trips",
            {"unknown_service": "true"},
        ),
        _find_invalid_calls(calls, feed),
        _find_inconsistent_calls(calls),
    ]
    return union_all(violation_dfs)


def count_violations(violations: DataFrame) -> DataFrame:
    """Return the violation count ``n_bad`` for every rule, including rules with zero violations."""
    rules = violations.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode(array({', '.join(map(literal, RULES))})) AS rule_name",
        "string(NULL) AS case_id",
        "0L AS n_rows",
    )
    case_counts = summarize(
        rules.unionByName(violations.select(*rules.columns)),
        ["rule_name", "case_id"],
        n="sum(n_rows)",
    )
    return summarize(case_counts, ["rule_name"], n_bad="sum(if(case_id IS NULL, n, 1))")


def _apply_rules(
    df: DataFrame,
    table_name: str,
    rules: Mapping[str, str],
    case_id: str = "string(NULL)",
    n_rows: str = "1L",
) -> DataFrame:
    """Return one violation for each row and rule whose condition is true."""
    violated_rules_sql = ", ".join(
        f"if({condition}, {literal(rule)}, NULL)" for rule, condition in rules.items()
    )
    return (
        df.filter(" OR ".join(f"({condition})" for condition in rules.values()))
        .selectExpr("*", f"explode(array({violated_rules_sql})) AS rule_name")
        .filter("rule_name IS NOT NULL")
        .selectExpr(
            f"{literal(table_name)} AS table_name",
            "rule_name",
            f"{case_id} AS case_id",
            f"{n_rows} AS n_rows",
            f"to_json(struct({', '.join(GTFS_TABLES[table_name])}), map('ignoreNullFields', 'false')) AS record",
        )
    )


def _find_invalid_calls(stop_times: DataFrame, feed: Feed) -> DataFrame:
    """Check each call's foreign keys and arrival time format in a single pass."""
    calls = lookup_join(
        stop_times,
        feed.trips.selectExpr("trip_id", "true AS has_trip"),
        ["trip_id"],
        "left",
    )
    calls = lookup_join(
        calls, feed.stops.selectExpr("stop_id", "true AS has_stop"), ["stop_id"], "left"
    )
    rules = {
        "unknown_trip": "has_trip IS NULL",
        "unknown_stop": "has_stop IS NULL",
        "bad_time": f"NOT {is_clock_time('arrival_time')}",
    }
    return _apply_rules(calls, "stop_times", rules)


def _find_inconsistent_calls(stop_times: DataFrame) -> DataFrame:
    """Check trips for duplicate, conflicting or out-of-order calls. Full rows are compared only for suspect trips."""
    suspect_calls = lookup_join(
        stop_times,
        stage_for_size_estimate(
            apply_by_group(stop_times, ["trip_id"], _find_suspect_trips)
        ),
        ["trip_id"],
    )
    distinct_calls = stage(
        summarize(suspect_calls, [*STOP_TIMES, "backward"], copies="count(*)"),
        "suspect-calls",
    )
    call_key = ["trip_id", "stop_sequence"]
    return _apply_rules(
        lookup_join(
            distinct_calls,
            summarize(distinct_calls, call_key, n_variants="count(*)").filter(
                "n_variants > 1"
            ),
            call_key,
            "left",
        ),
        "stop_times",
        {
            "repeated_row": "copies > 1",
            "conflicting_sequence": "n_variants > 1",
            "backward_trip": "backward",
        },
        case_id="""CASE rule_name WHEN 'conflicting_sequence' THEN concat(trip_id, '#', stop_sequence)
                                  WHEN 'backward_trip' THEN trip_id END""",
        n_rows="if(rule_name = 'repeated_row', copies - 1, copies)",
    )


def _find_suspect_trips(stop_times: DataFrame) -> DataFrame:
    """Return trips with a duplicate ``stop_sequence`` or decreasing arrival times (``backward``).

    To handle skew, time ranges are aggregated from sequences to buckets (``stretch``) and from buckets to the trip.
    No window partition exceeds 65,536 rows, even if one trip id accounts for a third of all calls.
    """
    trip_key = ["trip_id", *block_key(stop_times)]
    timed_calls = stop_times.selectExpr(
        *trip_key,
        "stop_sequence",
        f"{parse_clock_seconds('arrival_time')} AS arrival_s",
    )
    time_ranges = summarize(
        timed_calls,
        [*trip_key, "stop_sequence"],
        first_s="min(arrival_s)",
        last_s="max(arrival_s)",
        crowded="count(*) > 1",
    ).selectExpr("*", f"{stretch('stop_sequence')} AS stretch", "false AS backward")
    for keys, order_column in (
        ([*trip_key, "stretch"], "stop_sequence"),
        (trip_key, "stretch"),
    ):
        time_ranges = summarize(
            time_ranges.selectExpr(
                "*",
                f"lag(last_s) IGNORE NULLS {over(keys, [order_column])} AS previous_s",
            ),
            keys,
            first_s="min(first_s)",
            last_s="max(last_s)",
            crowded="bool_or(crowded)",
            backward="bool_or(backward OR (first_s < previous_s) IS TRUE)",
        )
    return time_ranges.filter("crowded OR backward").select("trip_id", "backward")
