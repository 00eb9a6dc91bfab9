"""Configuration for a before-and-after study."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date
from itertools import pairwise
from typing import NamedTuple

WEEKDAY_FLAGS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
SERVICE_DAYS = ("weekday", "saturday", "sunday")
CALENDAR_MODES = ("simple", "exact")


class ServiceWindow(NamedTuple):
    """A time window in the service day, from ``start_hour`` (inclusive) to ``end_hour`` (exclusive)."""

    name: str
    start_hour: float
    end_hour: float


# One non-holiday Friday, Saturday and Sunday for each schedule version.
DEFAULT_SAMPLE_DATES = (
    date(2025, 4, 11),
    date(2025, 4, 12),
    date(2025, 4, 13),
    date(2025, 5, 9),
    date(2025, 5, 10),
    date(2025, 5, 11),
)

# Peak and off-peak service windows, in decimal hours.
DEFAULT_WINDOWS = (
    ServiceWindow("off_peak_morning", 5, 6.5),
    ServiceWindow("peak_morning", 6.5, 9),
    ServiceWindow("off_peak_midday", 9, 15),
    ServiceWindow("peak_afternoon", 15, 18.5),
    ServiceWindow("off_peak_evening", 18.5, 23),
)


def service_day(weekday_flag: str) -> str:
    """Map a calendar day column to its service day. Monday to Friday all map to ``weekday``."""
    return weekday_flag if weekday_flag in ("saturday", "sunday") else "weekday"


@dataclass(frozen=True)
class Study:
    """Job configuration for analyzing one network change.

    Attributes:
        sample_dates: The dates that represent the two schedule versions.
        cutover: The first day of the new schedule.
        old_source, new_source: Version names used inside the model.
        old_published, new_published: Version names used in the published datasets.
        calendar_mode: ``simple`` assigns one label per calendar row, which suits feeds with one service per
            day and version. ``exact`` applies the GTFS rules to each date and works for any feed.
        new_marker: The suffix that the new version appends to its route and service ids.
        route_variants: Additional route suffixes that are not shown to riders.
        forced_routes: Routes whose manually listed trips are included in the sample regardless of when they run.
        forced_day: The service day assigned to those trips.
        fix_version: The ``source`` value of the active correction rows.
        windows: The service windows; any time outside them falls in ``other_window``.
    """

    sample_dates: tuple[date, ...] = DEFAULT_SAMPLE_DATES
    cutover: date = date(2025, 4, 27)
    old_source: str = "legacy"
    new_source: str = "revised"
    old_published: str = "current"
    new_published: str = "new"
    calendar_mode: str = "simple"
    new_marker: str = "-1"
    route_variants: tuple[str, ...] = ("-350", "-354")
    forced_routes: tuple[str, ...] = ("301", "302", "303", "304")
    forced_day: str = "weekday"
    fix_version: str = "revised-2025-04"
    windows: tuple[ServiceWindow, ...] = DEFAULT_WINDOWS
    other_window: str = "off_peak_night"

    def __post_init__(self) -> None:
        if not self.sample_dates:
            raise ValueError("A study needs at least one sample date")
        if self.calendar_mode not in CALENDAR_MODES:
            raise ValueError(
                f"calendar_mode must be one of {CALENDAR_MODES}, not {self.calendar_mode!r}"
            )
        for old, new in (self.sources, self.published):
            if old == new or not (old.isidentifier() and new.isidentifier()):
                raise ValueError(
                    f"Version names end up in column names, so {old!r} and {new!r} won't do"
                )
        bounds = [
            hour
            for window in self.windows
            for hour in (window.start_hour, window.end_hour)
        ]
        if not bounds or any(
            earlier > later for earlier, later in pairwise([0, *bounds])
        ):
            raise ValueError(
                "Service windows must be given in time order and must not overlap"
            )

    @property
    def sources(self) -> tuple[str, str]:
        return self.old_source, self.new_source

    @property
    def published(self) -> tuple[str, str]:
        return self.old_published, self.new_published

    def source_on(self, day: date) -> str:
        return self.old_source if day < self.cutover else self.new_source

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat, indent=2)

    @classmethod
    def from_json(cls, text: str) -> Study:
        """Build a study from a JSON object of settings that override the defaults."""
        converters = {
            "sample_dates": lambda days: tuple(map(date.fromisoformat, days)),
            "cutover": date.fromisoformat,
            "route_variants": tuple,
            "forced_routes": tuple,
            "windows": lambda windows: tuple(
                ServiceWindow(*window) for window in windows
            ),
        }
        return cls(
            **{
                name: converters.get(name, str)(value)
                for name, value in json.loads(text).items()
            }
        )


DEFAULT_STUDY = Study()
