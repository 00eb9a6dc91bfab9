"""Test that hot keys produce complete results and that their work is distributed across tasks."""

from datetime import date, timedelta
from random import Random

from routeshift import Model
from routeshift.operators import lookups, name_matching, reconcile
from routeshift.primitives import skew
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.primitives.skew import ROWS_PER_SALT, pair_join, salted_join
from routeshift.queries import service
from routeshift.session import temporary_settings
from routeshift.workspace import stage
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    final_plan,
    make_df,
    write_tables,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_lookup_join_broadcasts_only_below_threshold(spark):
    lookup_df = stage(spark.range(1000).selectExpr("id AS key"), "keys")
    df = spark.range(10**6).selectExpr("id AS key")
    assert "broadcast" in str(
        lookup_join(df, lookup_df, ["key"])._jdf.queryExecution().analyzed()
    )
    assert "broadcast" not in str(
        lookup_join(df, lookup_df, ["key"], growth=10**6)
        ._jdf.queryExecution()
        .analyzed()
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in final_plan(lookup_join(df, lookup_df, ["key"]))


def test_aqe_splits_hot_key_when_joined_to_its_own_aggregate(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    with temporary_settings(spark, NO_BROADCAST | TINY_PARTITIONS):
        assert "skew=true" in final_plan(
            lookup_join(df, summarize(df, ["key"], n="count(*)"), ["key"])
        )


def test_salting_matches_plain_join_and_distributes_hot_key(spark):
    left_df = spark.range(60).selectExpr("nullif(id % 20, 7) AS key", "id AS a")
    right_df = spark.range(18 * ROWS_PER_SALT).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", "id AS b"
    )
    with temporary_settings(spark, NO_BROADCAST | NO_COALESCING):
        pairs = (
            pair_join(left_df, right_df, ["key"])
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert_same_rows([row[:3] for row in pairs], left_df.join(right_df, "key"))
    assert len({row.task for row in pairs if row.key == 0}) > 2


def test_many_hot_keys_are_salted_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1)
    left_df = spark.range(12_000).selectExpr("id AS key")
    right_df = spark.range(240_000).selectExpr("id % 12000 AS key", "id")
    with temporary_settings(spark, NO_BROADCAST | NO_COALESCING):
        pairs_df = pair_join(left_df, right_df, ["key"]).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        distribution_df = (
            summarize(pairs_df, ["key"], n="count(*)", shared="min(task) < max(task)")
            .groupBy("n", "shared")
            .count()
        )
        assert "Broadcast" not in final_plan(distribution_df)
        assert_same_rows(distribution_df, [(20, True, 12_000)])


def test_journey_segment_distributes_skewed_trip_across_partitions(spark):
    stop_times_df = spark.range(6 * ROWS_PER_SALT).selectExpr(
        "'hot' AS trip_id", "string(id) AS stop_id", "id AS stop_sequence"
    )
    with temporary_settings(spark, NO_BROADCAST | NO_COALESCING):
        segments_df = lookups.journey_segment(
            stop_times_df, stop_times_df, after=0, before=3
        ).selectExpr("*", "spark_partition_id() AS task")
        rows = segments_df.collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(str(n), "hot", stop) for n in range(6 * ROWS_PER_SALT) for stop in "12"],
    )
    assert len({row.task for row in rows}) > 2


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(2000).selectExpr("'hot' AS trip_id", "rand(0) AS lot")
    with temporary_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(
            duplicates_df,
            make_df(spark, "trips", [("hot", "7")]),
            ["trip_id"],
            "inner",
            by="lot",
            salts=8,
        )
        partition_ids = [
            row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
        ]
    assert len(partition_ids) == 2000 and len(set(partition_ids)) > 2


def test_far_future_end_dates_expand_to_unique_dates_across_partitions(spark, tmp_path):
    start_dates = [date(2025, 1, 1) + timedelta(offset) for offset in range(300)]
    calendar = [
        (str(day), 1, 1, 1, 1, 1, 1, 0, f"{day:%Y%m%d}", "20991231")
        for day in start_dates
    ]
    feed_dir = write_tables(
        tmp_path,
        calendar=[*calendar, ("last", 0, 0, 0, 0, 1, 0, 0, "99991230", "99991231")],
    )
    rows = (
        service.daily_service_levels(spark, feed_dir)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    days = (
        start_dates[0] + timedelta(offset)
        for offset in range((date(2100, 1, 1) - start_dates[0]).days)
    )
    expected = [
        (day, min((day - start_dates[0]).days + 1, 300))
        for day in days
        if day.weekday() < 6
    ]
    assert_same_rows([row[:2] for row in rows], [*expected, (date.max, 1)])
    assert len({row.task for row in rows if row.service_date.year == 2050}) > 2


def test_frequent_stop_name_avoids_quadratic_join(spark):
    """These 60,000 stops with matching names would yield 900 million cross-version pairs, too many to materialize."""
    stops_df = spark.range(100_000, 160_000).selectExpr(
        "string(id) AS stop_id",
        "string(NULL) AS stop_code",
        "if(id % 4 < 2, 'CENTRAL STATION', 'CENTRAL STATION.') AS stop_name",
        "if(id % 2 = 0, 'legacy', 'revised') AS source",
    )
    clusters_df = (
        reconcile.cluster_stop_identities(stops_df)
        .select("cluster_id", "cluster_size")
        .distinct()
    )
    assert_same_rows(clusters_df, [("100000", 60_000)])
    top_matches_df = name_matching.top_stop_matches(
        stops_df.drop("source"), stops_df, k=2
    ).select("match_kind", "match_rank", "id1", "id2")
    expected = [
        ("across", 1, "100001"),
        ("across", 2, "100005"),
        ("within", 1, "100002"),
        ("within", 2, "100003"),
    ]
    assert_same_rows(
        top_matches_df,
        [(kind, rank, "100000", matched_id) for kind, rank, matched_id in expected],
    )


def test_cross_source_matching_skips_duplicate_names_within_one_source(spark):
    stops_df = spark.range(200_000).selectExpr(
        "string(id) AS stop_id",
        "string(id) AS stop_code",
        "if(id < 2, 'FERRY', 'UNNAMED STOP') AS stop_name",
        "if(id = 1, 'revised', 'legacy') AS source",
    )
    assert_same_rows(
        name_matching.match_stops_across_sources(stops_df).select("id1", "id2"),
        [("0", "1")],
    )
