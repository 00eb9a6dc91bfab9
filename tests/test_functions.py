"""Tests for row-level expressions against hand-computed expected values."""

import csv
from datetime import date

import pytest

from routeshift import DEFAULT_STUDY, ServiceWindow, Study
from routeshift.functions import clock, geo, labels, text
from routeshift.functions.literals import is_in, literal
from tests.support import make_df


def evaluate(spark, expression: str, inputs) -> dict:
    rows = (
        make_df(spark, "x string", [(value,) for value in inputs])
        .selectExpr("x", expression)
        .collect()
    )
    return dict(map(tuple, rows))


def assert_evaluates_to(spark, expression: str, expected: dict) -> None:
    assert evaluate(spark, expression, expected) == expected


def test_clock_times_support_hours_past_midnight_and_return_null_if_malformed(spark):
    valid = {"25:10:30": 90630, "7:05:00": 25500, "00:00:00": 0, "99:59:59": 359999}
    invalid = [
        None,
        "",
        "07:45",
        "12:60:00",
        "12:00:60",
        " 9:00:00",
        "09:00:00\n",
        "100:00:00",
        "-1:00:00",
    ]
    assert_evaluates_to(
        spark, clock.parse_clock_seconds("x"), valid | dict.fromkeys(invalid)
    )
    assert_evaluates_to(
        spark,
        clock.format_clock_time(clock.parse_clock_seconds("x")),
        {"7:05:09": "07:05:09", "26:00:00": "26:00:00", None: None},
    )


def test_decimal_hours_ignore_seconds(spark):
    expected = {
        f"{hour}:{minute:02}:59": round(hour + minute / 60, 2)
        for hour in (0, 6, 29, 99)
        for minute in range(60)
    }
    assert_evaluates_to(
        spark, clock.to_decimal_hours(clock.parse_clock_seconds("x")), expected
    )


def test_service_windows_are_start_inclusive_and_end_exclusive(spark):
    expected = {
        "04:59:59": "off_peak_night",
        "05:00:00": "off_peak_morning",
        "06:29:59": "off_peak_morning",
        "06:30:00": "peak_morning",
        "09:00:00": "off_peak_midday",
        "15:00:00": "peak_afternoon",
        "18:30:00": "off_peak_evening",
        "22:59:59": "off_peak_evening",
        "23:00:00": "off_peak_night",
        "29:30:00": "off_peak_night",
        None: "off_peak_night",
    }
    assert_evaluates_to(
        spark,
        clock.service_window(
            clock.to_decimal_hours(clock.parse_clock_seconds("x")), DEFAULT_STUDY
        ),
        expected,
    )


def test_service_windows_support_gaps_and_fractional_bounds(spark):
    study = Study(
        windows=(ServiceWindow("early", 6.33, 7), ServiceWindow("owl's", 24, 26.25)),
        other_window="rest",
    )
    expected = {
        "6:19:59": "rest",
        "6:20:00": "early",
        "7:00:00": "rest",
        "26:14:00": "owl's",
        "26:15:00": "rest",
    }
    assert_evaluates_to(
        spark,
        clock.service_window(
            clock.to_decimal_hours(clock.parse_clock_seconds("x")), study
        ),
        expected,
    )


def test_parse_feed_date_requires_valid_yyyymmdd(spark):
    invalid = [
        None,
        "20250229",
        "2025411",
        "2025-04-11",
        "20250411\n",
        "202504110",
        "00000101",
        "20251301",
    ]
    assert_evaluates_to(
        spark,
        clock.parse_feed_date("x"),
        {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_normalize_route_id_strips_each_suffix_once_in_order(spark):
    expected = {
        "5-350-1": "5",
        "5-1-350": "5-1",
        "5-10": "5-10",
        "5-1-1": "5-1",
        "5-354": "5",
        "5-1\n": "5-1\n",
    }
    assert_evaluates_to(spark, labels.normalize_route_id("x", DEFAULT_STUDY), expected)
    assert_evaluates_to(
        spark,
        labels.normalize_route_id("x", Study(new_marker=".n", route_variants=())),
        {"5.n": "5", "5xn": "5xn"},
    )


def test_parse_route_number_accepts_only_digits(spark):
    assert_evaluates_to(
        spark,
        labels.parse_route_number("x"),
        {"007": 7} | dict.fromkeys(["1.6", "1E1", " 7", "+7", "1234567890", "R1"]),
    )


def test_unmapped_source_names_are_unchanged(spark):
    assert_evaluates_to(
        spark,
        labels.get_published_source("x", DEFAULT_STUDY),
        {"legacy": "current", "revised": "new", "draft": "draft"},
    )


def test_similarity_is_rounded_twice(spark):
    assert_evaluates_to(
        spark,
        text.rounded_similarity("2", "int(x)"),
        {"19": 0.9, "10": 0.8, "400": 1.0, "300": 0.99},
    )


def test_name_helpers_operate_on_unicode_code_points(spark):
    assert_evaluates_to(
        spark,
        text.trigrams("x"),
        {"ab": [], "aaaa": ["aaa"], "\U0001f68cé\nb": ["\U0001f68cé\n", "é\nb"]},
    )
    assert_evaluates_to(
        spark,
        text.flip_intersection("x"),
        {"A / B": "B / A", "A/B": None, "A / B / C": None},
    )
    assert_evaluates_to(spark, text.sort_name_words("x"), {"OAK  /Élm 2": "2 oak élm"})


def test_distance_handles_antimeridian_and_returns_null_for_invalid_coordinates(spark):
    actual = evaluate(
        spark,
        geo.distance_m("0", "179.5", "0", "double(x)"),
        ["-179.5", "181", "NaN", None],
    )
    assert actual == {
        "-179.5": pytest.approx(111_194.93),
        "181": None,
        "NaN": None,
        None: None,
    }


def test_sql_literals_escape_special_characters(spark):
    for value in [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "' OR true --",
        "line\nbreak",
        "\\u0041",
        "{x}",
    ]:
        assert spark.sql(f"SELECT {literal(value)}").first()[0] == value
    assert_evaluates_to(spark, is_in("x", []), {"a": False})


def test_study_parses_json_and_validates_settings():
    study = Study.from_json(
        '{"sample_dates": ["2026-01-06"], "cutover": "2026-02-01", "windows": [["day", 6, 20]]}'
    )
    assert study == Study(
        (date(2026, 1, 6),), date(2026, 2, 1), windows=(ServiceWindow("day", 6, 20),)
    )
    overlapping = (ServiceWindow("a", 5, 9), ServiceWindow("b", 8, 10))
    for settings in (
        {"calendar_mode": "loose"},
        {"sample_dates": ()},
        {"new_source": "a b"},
        {"windows": overlapping},
    ):
        with pytest.raises(ValueError):
            Study(**settings)
