"""Tests for physical plan properties and behaviour on an empty feed."""

import re

import pytest

from routeshift import Model
from routeshift.operators import wards
from routeshift.queries import lookups, service
from routeshift.session import temporary_settings
from tests.support import NO_BROADCAST, final_plan


def test_join_on_unique_keys_reuses_aggregation_shuffle(spark, small_dir):
    with temporary_settings(spark, NO_BROADCAST):
        assert final_plan(service.trip_stats(spark, small_dir)).count("Exchange") == 2


def test_name_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "StringStartsWith(stop_name" in final_plan(
        lookups.search_stops(spark, small_dir)
    )
