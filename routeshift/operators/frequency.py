"""Arrival frequency per station and its change between feed versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routeshift.config import Study
from routeshift.functions.literals import is_in, literal
from routeshift.operators.arrivals import count_platform_arrivals, with_stop_code
from routeshift.operators.trips import LABEL_COLUMNS
from routeshift.primitives.blocks import block_key
from routeshift.primitives.groups import ascending, summarize
from routeshift.primitives.joins import apply_by_group, fits_broadcast, lookup_join
from routeshift.sources.schemas import STOP_TIMES

WINDOW_KEY = (*LABEL_COLUMNS, "service_window")
FREQUENCY_KEY = (*WINDOW_KEY, "stop_code")


def sum_station_arrivals(platform_counts: DataFrame, stops: DataFrame) -> DataFrame:
    """Sum platform-level ``n_stops`` into ``n_stop_times`` per version, service day, window and station."""
    with_codes = with_stop_code(
        platform_counts.selectExpr(*WINDOW_KEY, "stop_id", "n_stops"), stops
    )
    return summarize(with_codes, FREQUENCY_KEY, n_stop_times="sum(n_stops)")


def raw_stop_frequency(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute ``n_stop_times`` per version, service day, window and station, including duplicate rows."""
    # Pre-aggregating by platform adds a shuffle, so only do it if the join would otherwise shuffle every arrival.
    counts = (
        arrivals.selectExpr("*", "1L AS n_stops")
        if fits_broadcast(stops)
        else count_platform_arrivals(arrivals, WINDOW_KEY)
    )
    return sum_station_arrivals(counts, stops)


def stop_frequency(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute :func:`raw_stop_frequency` after dropping exact duplicate rows."""
    return raw_stop_frequency(
        arrivals.selectExpr(*STOP_TIMES, *WINDOW_KEY).distinct(), stops
    )


def platform_frequency(arrivals: DataFrame) -> DataFrame:
    """Count distinct arrivals (``n_stops``) and all rows (``n_rows``) per version, service day, window and platform."""
    deduplicated = apply_by_group(arrivals, ["trip_id"], _deduplicate_arrivals)
    return summarize(
        deduplicated, [*WINDOW_KEY, "stop_id"], n_stops="count(*)", n_rows="sum(copies)"
    )


def station_frequency(arrivals: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`stop_frequency` for arrivals that already have ``stop_code``.

    ``carried`` lists station columns to pass through. Counts are pre-aggregated per block and then
    range-partitioned by the frequency key, so sorting by that key needs no further shuffle.
    """
    group_keys = [*FREQUENCY_KEY, *carried]

    def count_distinct_arrivals(rows: DataFrame) -> DataFrame:
        return summarize(
            _deduplicate_arrivals(rows, ["stop_code", *carried]),
            [*group_keys, *block_key(rows)],
            n="count(*)",
        )

    projected = arrivals.select(*STOP_TIMES, *group_keys, *block_key(arrivals))
    partial_counts = apply_by_group(
        projected, ["trip_id"], count_distinct_arrivals, position="stop_sequence"
    )
    return summarize(
        partial_counts.repartitionByRange(*ascending(FREQUENCY_KEY)),
        group_keys,
        n_stop_times="sum(n)",
    )


def _deduplicate_arrivals(rows: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    return summarize(
        rows, [*STOP_TIMES, *WINDOW_KEY, *carried, *block_key(rows)], copies="count(*)"
    )


def with_ward(frequency: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's ``ward_number`` between the key columns and the count."""
    joined = lookup_join(
        frequency, stations.select("stop_code", "ward_number"), ["stop_code"], "left"
    )
    return joined.selectExpr(*FREQUENCY_KEY, "ward_number", "n_stop_times")


def filter_service_slice(
    rows: DataFrame, windows: Sequence[str], days: Sequence[str]
) -> DataFrame:
    """Filter rows to the given service windows and service days."""
    return rows.filter(
        f"{is_in('service_window', windows)} AND {is_in('service_id', days)}"
    )


def _source_total_sql(source: str, fill: int | None) -> str:
    total_sql = f"sum(n_stop_times) FILTER (WHERE source = {literal(source)})"
    return total_sql if fill is None else f"coalesce({total_sql}, {fill})"


def frequency_pivot(
    frequency: DataFrame,
    windows: Sequence[str],
    days: Sequence[str],
    study: Study,
    fill: int | None = None,
) -> DataFrame:
    """Pivot a slice's arrivals per station into one column per published version, replacing nulls with ``fill``."""
    aggregates = {
        f"n_{source}": _source_total_sql(source, fill) for source in study.published
    }
    return summarize(
        filter_service_slice(frequency, windows, days), ["stop_code"], **aggregates
    )


def compare_stop_frequency(
    stations: DataFrame,
    frequency: DataFrame,
    windows: Sequence[str],
    days: Sequence[str],
    study: Study,
    fill: int | None = 0,
) -> DataFrame:
    """Add a slice's arrival counts per version to every station, using ``fill`` if it has none in either version."""
    joined = lookup_join(
        stations,
        frequency_pivot(frequency, windows, days, study, fill=0),
        ["stop_code"],
        "left",
    )
    fill_value = "NULL" if fill is None else fill
    return joined.selectExpr(
        *stations.columns,
        *(
            f"coalesce(n_{source}, {fill_value}) AS n_stops_{source}"
            for source in study.published
        ),
    )


def ward_service_change(frequency: DataFrame, study: Study) -> DataFrame:
    """Compare the published versions' arrivals per ward, service day and window, with ``all`` subtotals."""
    ward = "ward_number"
    day = "service_id"
    window = "service_window"
    old_col, new_col = (f"n_{source}" for source in study.published)
    totals = frequency.groupingSets(
        [[ward, day, window], [ward, day], [ward, window], [ward]], ward, day, window
    ).agg(
        *(
            expr(f"{_source_total_sql(source, 0)} AS n_{source}")
            for source in study.published
        )
    )
    return totals.selectExpr(
        ward,
        *(f"coalesce({name}, 'all') AS {name}" for name in (day, window)),
        old_col,
        new_col,
        f"try_divide(100 * ({new_col} - {old_col}), {old_col}) AS pct_change",
    )
