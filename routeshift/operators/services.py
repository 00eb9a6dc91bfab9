"""GTFS calendar resolution: the services that represent the sample dates, and those active on any date."""

from datetime import date

from pyspark.sql import DataFrame

from routeshift.config import WEEKDAY_FLAGS, Study, service_day
from routeshift.functions.literals import is_in, literal
from routeshift.primitives.groups import over, summarize
from routeshift.primitives.joins import lookup_join, repartition_across_cores

# GTFS exception types.
ADDED, REMOVED = 1, 2

_PATTERN_COLUMNS = (*WEEKDAY_FLAGS, "start_date", "end_date")


def _sampled_flags(study: Study) -> list[str]:
    return [
        WEEKDAY_FLAGS[index]
        for index in sorted({day.weekday() for day in study.sample_dates})
    ]


def _source_for_date_sql(date_col: str, study: Study) -> str:
    return f"if({date_col} < {literal(study.cutover)}, {literal(study.old_source)}, {literal(study.new_source)})"


def _date_labels_sql(date_col: str, study: Study) -> list[str]:
    day_names = ", ".join(literal(service_day(flag)) for flag in WEEKDAY_FLAGS)
    return [
        f"array({day_names})[weekday({date_col})] AS day_of_week",
        f"{_source_for_date_sql(date_col, study)} AS source",
    ]


def _pattern_covers_sql(date_col: str) -> str:
    """Build a predicate that checks whether a calendar row's date range and weekly pattern include a date."""
    return f"({date_col} BETWEEN start_date AND end_date AND array({', '.join(WEEKDAY_FLAGS)})[weekday({date_col})] = 1)"


def filter_active_services(calendar: DataFrame, study: Study) -> DataFrame:
    """Keep calendar rows that run on a sampled day of the week and whose date range covers any sample date."""
    weekday_filter = " OR ".join(f"{flag} = 1" for flag in _sampled_flags(study))
    date_filter = " OR ".join(
        f"{literal(day)} BETWEEN start_date AND end_date" for day in study.sample_dates
    )
    return calendar.filter(f"({weekday_filter}) AND ({date_filter})")


def label_services(active_services: DataFrame, study: Study) -> DataFrame:
    """Label each active service with its first sampled day of the week and the version in effect on its end date."""
    when_clauses = " ".join(
        f"WHEN {flag} THEN {literal(service_day(flag))}"
        for flag in _sampled_flags(study)
    )
    return active_services.selectExpr(
        "service_id",
        f"CASE 1 {when_clauses} END AS day_of_week",
        f"{_source_for_date_sql('end_date', study)} AS source",
    )


def label_exceptions(calendar_dates: DataFrame, study: Study) -> DataFrame:
    """Return the exceptions on sample dates, labelled with each date's service day and version."""
    return calendar_dates.filter(is_in("date", study.sample_dates)).selectExpr(
        "*", *_date_labels_sql("date", study)
    )


def add_exception_services(
    labelled_services: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Append the labels from ``ADDED`` exceptions without deduplicating."""
    added = exceptions.filter(f"exception_type = {ADDED}").select(
        "service_id", "day_of_week", "source"
    )
    return labelled_services.unionByName(added)


def resolve_services(labelled_services: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Collect distinct ``labels`` per service, dropping services that have sampled exceptions but only removals."""
    combined = labelled_services.selectExpr(
        "service_id", "struct(source, day_of_week) AS label"
    ).unionByName(
        exceptions.selectExpr("service_id", f"exception_type <=> {REMOVED} AS removal"),
        allowMissingColumns=True,
    )
    services = summarize(
        combined,
        ["service_id"],
        labels="collect_set(label)",
        cancelled="bool_and(removal)",
    )
    return services.filter("size(labels) > 0 AND cancelled IS NOT TRUE").drop(
        "cancelled"
    )


def running_services(
    calendar: DataFrame, calendar_dates: DataFrame, days: tuple[date, ...]
) -> DataFrame:
    """Return active ``service_id``, ``service_date`` pairs under GTFS rules: regular or added, and not removed."""
    regular = (
        calendar.selectExpr(
            "*", f"explode(array({', '.join(map(literal, days))})) AS service_date"
        )
        .filter(_pattern_covers_sql("service_date"))
        .selectExpr("service_id", "service_date", "true AS runs")
    )
    exceptions = _exception_effects(calendar_dates).filter(is_in("service_date", days))
    service_status = summarize(
        regular.unionByName(exceptions),
        ["service_id", "service_date"],
        runs="bool_and(runs)",
    )
    return service_status.filter("runs").drop("runs")


def _exception_effects(calendar_dates: DataFrame) -> DataFrame:
    return calendar_dates.filter(
        f"date IS NOT NULL AND exception_type IN ({ADDED}, {REMOVED})"
    ).selectExpr(
        "service_id", "date AS service_date", f"exception_type = {ADDED} AS runs"
    )


def clip_calendars(
    calendar: DataFrame, calendar_dates: DataFrame, start_date: date, end_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return valid calendar ranges clipped to the inclusive date range, and the distinct valid exceptions in it."""
    start_sql = literal(start_date)
    end_sql = literal(end_date)
    overlapping = calendar.filter(
        f"start_date <= end_date AND start_date <= {end_sql} AND end_date >= {start_sql}"
    )
    clipped_bounds = (
        f"greatest(start_date, {start_sql}) AS start_date",
        f"least(end_date, {end_sql}) AS end_date",
    )
    exceptions = calendar_dates.filter(
        f"date BETWEEN {start_sql} AND {end_sql} AND exception_type IN ({ADDED}, {REMOVED})"
    )
    return (
        overlapping.selectExpr("service_id", *WEEKDAY_FLAGS, *clipped_bounds),
        exceptions.distinct(),
    )


def count_service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Compute ``n_days`` for each ``service_id`` that runs at least once, without exploding date ranges."""
    regular_days_sql = " + ".join(
        f"if({flag} = 1, (datediff(end_date, start_date) + 7 - pmod({weekday} - weekday(start_date), 7)) DIV 7, 0)"
        for weekday, flag in enumerate(WEEKDAY_FLAGS)
    )
    regular = calendar.filter("start_date <= end_date").selectExpr(
        "service_id", f"{regular_days_sql} AS days"
    )
    exceptions = summarize(
        _exception_effects(calendar_dates),
        ["service_id", "service_date"],
        runs="bool_and(runs)",
    )
    corrections = lookup_join(exceptions, calendar, ["service_id"], "left").selectExpr(
        "service_id",
        f"int(runs) - int({_pattern_covers_sql('service_date')} IS TRUE) AS days",
    )
    return summarize(
        regular.union(corrections), ["service_id"], n_days="sum(days)"
    ).filter("n_days > 0")


def exact_service_days(
    calendar: DataFrame, calendar_dates: DataFrame, study: Study
) -> DataFrame:
    """Return the services active on each sample date under GTFS rules, with the date's service day and version."""
    running = running_services(calendar, calendar_dates, study.sample_dates)
    return running.selectExpr("*", *_date_labels_sql("service_date", study))


def sampled_services(
    calendar: DataFrame, calendar_dates: DataFrame, study: Study
) -> DataFrame:
    """Return one row per sampled service, with up to six (``source``, ``day_of_week``) pairs in ``labels``."""
    if study.calendar_mode == "exact":
        service_days = exact_service_days(calendar, calendar_dates, study)
        return summarize(
            service_days,
            ["service_id"],
            labels="collect_set(struct(source, day_of_week))",
        )
    exceptions = label_exceptions(calendar_dates, study)
    labelled_services = label_services(filter_active_services(calendar, study), study)
    return resolve_services(
        add_exception_services(labelled_services, exceptions), exceptions
    )


def mark_modelled(service_days: DataFrame, services: DataFrame) -> DataFrame:
    """Add an ``in_model`` flag indicating whether ``services`` has the row's service, service day and version."""
    modelled = services.selectExpr("*", "true AS found")
    joined = lookup_join(
        service_days, modelled, ["service_id", "day_of_week", "source"], "left"
    )
    return joined.selectExpr("* EXCEPT (found)", "found IS NOT NULL AS in_model")


def daily_service_levels(
    calendar: DataFrame,
    calendar_dates: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
) -> DataFrame:
    """Count services, trips and calls for every date with active service.

    Each service emits a start and an end delta per day of the week it runs, and each exception does so for one date.
    Running totals of the deltas give the levels, so each date is generated once however long the service ranges are.
    """
    call_counts = summarize(stop_times, ["trip_id"], n_calls="count(*)")
    trips_with_counts = lookup_join(
        trips, call_counts, ["trip_id"], "left", hot_keys=False
    )
    service_totals = summarize(
        trips_with_counts, ["service_id"], trips="count(*)", calls="sum(n_calls)"
    )
    exceptions = summarize(
        _exception_effects(calendar_dates),
        ["service_id", "service_date"],
        runs="bool_and(runs)",
    )
    # Model each exception as a one-day pattern whose weight cancels regular service or adds missing service.
    corrections = lookup_join(exceptions, calendar, ["service_id"], "left").selectExpr(
        "service_id",
        *(f"1 AS {flag}" for flag in WEEKDAY_FLAGS),
        "service_date AS start_date",
        "service_date AS end_date",
        f"int(runs) - int({_pattern_covers_sql('service_date')} IS TRUE) AS weight",
    )
    regular = calendar.filter("start_date <= end_date").selectExpr(
        "service_id", *_PATTERN_COLUMNS, "1 AS weight"
    )
    patterns = lookup_join(
        regular.unionByName(corrections), service_totals, ["service_id"], "left"
    )
    weekdays = patterns.selectExpr(
        "*", f"posexplode(array({', '.join(WEEKDAY_FLAGS)})) AS (weekday, flag)"
    )
    start_sql, exclusive_end_sql = (
        f"unix_date({bound}) + pmod(weekday - weekday({bound}), 7)"
        for bound in ("start_date", "date_add(end_date, 1)")
    )
    deltas = summarize(
        weekdays.filter("flag = 1").selectExpr(
            "*",
            f"stack(2, {start_sql}, weight, {exclusive_end_sql}, -weight) AS (day, change)",
        ),
        ["weekday", "day"],
        n_services="sum(change)",
        n_trips="sum(change * coalesce(trips, 0))",
        n_stop_times="sum(change * coalesce(calls, 0))",
    )
    # Window partitions are bounded by the calendar: each has at most one row per week.
    running_window = over(["weekday"], ["day"])
    measures = ("n_services", "n_trips", "n_stop_times")
    levels = deltas.selectExpr(
        "day",
        f"lead(day) {running_window} AS next_change",
        *(f"sum({name}) {running_window} AS {name}" for name in measures),
    )
    daily_levels = repartition_across_cores(
        levels.filter("n_services > 0"), "day"
    ).selectExpr("explode(sequence(day, next_change - 7, 7)) AS day", *measures)
    return daily_levels.selectExpr(
        "date_from_unix_date(day) AS service_date", *measures
    )
