"""Timetable repair: deduplicate to one row per call (trip and stop sequence) and make times non-decreasing."""

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame

from routeshift.functions.clock import parse_clock_seconds
from routeshift.primitives.groups import PRECEDING_ROWS_FRAME, over, summarize
from routeshift.primitives.joins import lookup_join, stage_for_size_estimate
from routeshift.primitives.python_tasks import apply_sequential_udf
from routeshift.workspace import stage

CALL_KEY = ("trip_id", "stop_sequence")
REPAIRED_COLUMNS = (*CALL_KEY, "stop_id", "arrival_s", "status")

# Midnight rollover: a time before 06:00 that follows one at or after 18:00 belongs to the next day.
_MORNING_S = 6 * 3600
_EVENING_S = 18 * 3600
_DAY_S = 24 * 3600
_MISSING_TIME_SENTINEL = 2**31 - 1
_MALFORMED_TIME_CONDITION = "(arrival_time IS NOT NULL AND row_s IS NULL)"


def out_of_order(times: Sequence[int]) -> list[int]:
    """Return the indices outside the longest non-decreasing subsequence, choosing the earliest subsequence on ties.

    Patience sorting in reverse gives the length of the longest subsequence starting at each index in ``O(n log n)``.
    """
    tails, lengths = [], [0] * len(times)
    for i in reversed(range(len(times))):
        tail_index = bisect_right(tails, -times[i])
        tails[tail_index : tail_index + 1], lengths[i] = [-times[i]], tail_index + 1
    remaining = len(tails)
    previous_time = 0
    discarded_indices = []
    for i, time in enumerate(times):
        if lengths[i] == remaining and time >= previous_time:
            remaining, previous_time = remaining - 1, time
        else:
            discarded_indices.append(i)
    return discarded_indices


def _with_row_seconds(stop_times: DataFrame) -> DataFrame:
    return stop_times.selectExpr("*", f"{parse_clock_seconds('arrival_time')} AS row_s")


def _merge_and_unwrap_calls(stop_times: DataFrame) -> DataFrame:
    """Deduplicate calls and correct their times for midnight rollover.

    Each call gets the selected ``stop_id`` and ``given_s``, its index in the trip (``place``) and its corrected
    seconds past midnight (``time_s``). Rows are aggregated before the shuffle, so window partitions contain only a
    trip's distinct calls.
    """
    candidate_expr = f"struct(nvl(row_s, {_MISSING_TIME_SENTINEL}) AS time, stop_id)"
    preceding_window = over(["trip_id"], CALL_KEY[1:], PRECEDING_ROWS_FRAME)
    calls = summarize(
        _with_row_seconds(stop_times),
        CALL_KEY,
        best=f"min({candidate_expr})",
        contested=f"min({candidate_expr}) != max({candidate_expr}) OR bool_or({_MALFORMED_TIME_CONDITION})",
    )
    rollover_condition = (
        f"given_s < {_MORNING_S} AND max(given_s) {preceding_window} >= {_EVENING_S}"
    )
    return (
        calls.selectExpr(
            *CALL_KEY,
            "contested",
            "best.stop_id",
            f"nullif(best.time, {_MISSING_TIME_SENTINEL}) AS given_s",
        )
        .selectExpr(
            "*",
            f"count(*) {preceding_window} AS place",
            f"given_s + if({rollover_condition}, {_DAY_S}, 0) AS time_s",
        )
        .selectExpr(
            "*", f"(time_s < max(time_s) {preceding_window}) IS TRUE AS backward"
        )
        .selectExpr(
            "* EXCEPT (backward)",
            "bool_or(backward) OVER (PARTITION BY trip_id) AS disordered",
            "bool_or(time_s IS NULL) OVER (PARTITION BY trip_id) AS incomplete",
        )
    )


def _find_discarded_times(calls: DataFrame) -> DataFrame:
    timed_calls = calls.filter("disordered AND time_s IS NOT NULL")
    calls_by_trip = summarize(
        timed_calls,
        ["trip_id"],
        calls="sort_array(collect_list(struct(stop_sequence, time_s)))",
    )
    discarded_indices = apply_sequential_udf(
        calls.sparkSession, out_of_order, "array<int>", "calls.time_s"
    )
    sequence_expr = (
        "explode(transform(positions, at -> calls[at].stop_sequence)) AS stop_sequence"
    )
    return calls_by_trip.withColumn("positions", discarded_indices).selectExpr(
        "trip_id", sequence_expr, "true AS discarded"
    )


def repair_calls(stop_times: DataFrame) -> DataFrame:
    """Return one row per call, with ``REPAIRED_COLUMNS`` and the columns that :func:`find_rejected_rows` needs.

    Duplicates are resolved by earliest valid time, then by smallest stop id. Times that rolled over at midnight are
    shifted by a day. The longest non-decreasing subsequence of times is kept, and the other calls are linearly
    interpolated between their nearest kept neighbours. ``status`` is ``given``, ``unwrapped``, ``estimated``, or
    ``untimed`` if either neighbour is missing.

    Only the few trips with missing or out-of-order times are processed beyond the first pass.
    """
    calls = stage(_merge_and_unwrap_calls(stop_times), "calls")
    valid_calls = calls.filter("NOT disordered AND NOT incomplete")
    calls_to_repair = lookup_join(
        calls.filter("disordered OR incomplete"),
        _find_discarded_times(calls),
        CALL_KEY,
        "left",
        growth=None,
    )
    nearest_kept_expr = "last(if(kept, struct(place, time_s), NULL), true)"
    interpolation_expr = "before.time_s + (after.time_s - before.time_s) * (place - before.place) DIV (after.place - before.place)"
    repaired_calls = (
        calls_to_repair.selectExpr(
            "*", "time_s IS NOT NULL AND discarded IS NULL AS kept"
        )
        .selectExpr(
            "*",
            f"{nearest_kept_expr} {over(['trip_id'], ['place'], PRECEDING_ROWS_FRAME)} AS before",
        )
        .selectExpr(
            "*",
            f"{nearest_kept_expr} {over(['trip_id'], ['-place'], PRECEDING_ROWS_FRAME)} AS after",
        )
        .selectExpr(
            *calls.columns,
            "kept",
            f"if(kept, time_s, int({interpolation_expr})) AS arrival_s",
        )
    )
    status_expr = """CASE WHEN kept THEN if(arrival_s = given_s, 'given', 'unwrapped')
                     WHEN arrival_s IS NULL THEN 'untimed' ELSE 'estimated' END AS status"""
    all_calls = stage(repaired_calls, "mended").union(
        valid_calls.selectExpr("*", "true", "time_s")
    )
    return all_calls.selectExpr(
        *REPAIRED_COLUMNS[:-1],
        status_expr,
        "given_s",
        "contested",
        "given_s IS NOT NULL AND NOT kept AS discarded",
    )


def find_rejected_rows(stop_times: DataFrame, repaired_calls: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`repair_calls` rejected, each with the first ``reason`` that applies.

    The reasons are ``garbled_time``, ``overruled`` (another row of the same call was selected) and ``out_of_order``.
    Duplicates of an accepted row are not rejected.
    """
    flagged_calls = repaired_calls.filter("contested OR discarded").selectExpr(
        *CALL_KEY, "stop_id AS chosen", "given_s", "discarded"
    )
    reason_expr = f"""CASE WHEN {_MALFORMED_TIME_CONDITION} THEN 'garbled_time'
                      WHEN NOT (row_s <=> given_s AND stop_id <=> chosen) THEN 'overruled'
                      WHEN discarded THEN 'out_of_order' END AS reason"""
    flagged_rows = _with_row_seconds(
        lookup_join(stop_times, stage_for_size_estimate(flagged_calls), CALL_KEY)
    )
    return flagged_rows.selectExpr(*stop_times.columns, reason_expr).filter(
        "reason IS NOT NULL"
    )
