"""Timetable time and date expressions. Clock times are relative to the service day's start and may exceed 24:00."""

from math import gcd

from routeshift.config import Study
from routeshift.functions.literals import literal

_CLOCK_TIME_PATTERN = literal(r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z")
_FEED_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{8}\z")


def is_clock_time(text: str) -> str:
    """Check whether the string exactly matches ``H:MM:SS`` or ``HH:MM:SS``."""
    return f"({text} RLIKE {_CLOCK_TIME_PATTERN})"


def parse_clock_seconds(text: str) -> str:
    """Parse a clock time into seconds since the start of the service day (below 360,000); null if invalid."""
    return f"""CASE WHEN {is_clock_time(text)} THEN
        try_cast(substring_index({text}, ':', 1) AS INT) * 3600
        + try_cast(substring({text}, -5, 2) AS INT) * 60
        + try_cast(substring({text}, -2, 2) AS INT) END"""


def format_clock_time(seconds: str) -> str:
    """Format seconds as zero-padded ``HH:MM:SS``."""
    parts = (f"{seconds} DIV 3600", f"{seconds} DIV 60 % 60", f"{seconds} % 60")
    return (
        "concat("
        + ", ':', ".join(f"lpad(string({part}), 2, '0')" for part in parts)
        + ")"
    )


def to_decimal_hours(seconds: str) -> str:
    """Truncate seconds to whole minutes and convert to hours with two decimals. Integer rounding is exact and cheap."""
    return f"(({seconds} DIV 60 * 100 + 30) DIV 60 / 100D)"


def service_window(decimal_hours: str, study: Study) -> str:
    """Map decimal hours to a service window; nulls and hours outside all windows get ``study.other_window``.

    The day is split into equal-width buckets and the name is looked up by index. Unlike a chain of comparisons, this
    evaluates its input once, so a filter on the window does not re-parse the clock time for every bound.
    """
    scaled_windows = [
        (name, round(start * 100), round(end * 100))
        for name, start, end in study.windows
    ]
    bucket_width = gcd(
        100, *(bound for _, start, end in scaled_windows for bound in (start, end))
    )
    bucket_labels = [
        next(
            (name for name, start, end in scaled_windows if start <= hundredths < end),
            study.other_window,
        )
        for hundredths in range(0, scaled_windows[-1][2] + 1, bucket_width)
    ]
    bucket_index = f"int(floor({decimal_hours} * 100 + 0.5D) DIV {bucket_width})"
    return f"coalesce(get(array({', '.join(map(literal, bucket_labels))}), {bucket_index}), {literal(study.other_window)})"


def parse_feed_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` string; null unless it is a valid eight-digit date."""
    iso_date = f"concat_ws('-', substring({text}, 1, 4), substring({text}, 5, 2), substring({text}, 7, 2))"
    return f"CASE WHEN {text} RLIKE {_FEED_DATE_PATTERN} THEN try_cast({iso_date} AS DATE) END"
