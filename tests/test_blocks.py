"""Test that DataFrames staged in blocks produce the same results as unstaged ones, regardless of row order."""

import pytest

from routeshift.primitives import blocks, joins
from routeshift.primitives.blocks import (
    BLOCK_COLUMN,
    block_key,
    create_block_session,
    stage_in_blocks,
    bind_to_session,
)
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import apply_by_group, lookup_join
from routeshift.session import temporary_settings
from tests.support import NO_BROADCAST, assert_same_rows, final_plan


@pytest.fixture
def session(spark, monkeypatch):
    for module in (blocks, joins):
        monkeypatch.setattr(module, "ROWS_PER_BLOCK", 64)
    with temporary_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return create_block_session(spark, 0)


@pytest.fixture
def rows(spark):
    """Return a DataFrame with a hot key, null keys, scattered keys and clustered keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 = 1 THEN NULL WHEN id % 7 = 0 THEN -(id % 20) ELSE id DIV 10 END"
    return spark.range(0, 1500, 1, 3).selectExpr(f"{key_expr} AS key", "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [[], ["key"]])
def test_lookup_join_does_not_shuffle_staged_rows(
    spark, session, rows, how, match_nulls
):
    lookup_df = spark.range(150).selectExpr(
        "nullif(id % 100 - 10, 5) AS key", "id AS value"
    )
    options = {"match_nulls": match_nulls, "where": "(id + value) % 4 > 0"}
    joined_df = lookup_join(
        stage_in_blocks(bind_to_session(rows, session)),
        lookup_df,
        ["key"],
        how,
        **options,
    ).drop(BLOCK_COLUMN)
    assert_same_rows(joined_df, lookup_join(rows, lookup_df, ["key"], how, **options))
    assert final_plan(joined_df).count("Exchange") == 1


def test_groups_aggregate_across_blocks_and_hot_key_spans_partitions(session, rows):
    def count_by_kind(df):
        return summarize(
            df.selectExpr("*", "id % 40 AS kind"),
            ["key", "kind", *block_key(df)],
            n="count(*)",
        )

    counts_df = apply_by_group(
        stage_in_blocks(bind_to_session(rows, session)), ["key"], count_by_kind
    ).selectExpr("*", "spark_partition_id()")
    count_rows = counts_df.collect()
    assert_same_rows([row[:3] for row in count_rows], count_by_kind(rows))
    assert len({row[3] for row in count_rows if row.key == 0}) > 2


def test_group_is_shuffled_only_if_position_is_duplicated_across_blocks(session):
    # Both groups span two blocks. Group 1 has position 1 in both, while group 0 has no duplicate positions.
    input_df = session.range(0, 100, 1, 1).selectExpr(
        "id % 2 AS key", "if(id = 99, 1, id DIV 2) AS step"
    )

    def count_by_step(df):
        counts_df = summarize(df, ["key", "step", *block_key(df)], n="count(*)")
        return counts_df.selectExpr("*", f"{not block_key(df)} AS moved")

    counts_df = apply_by_group(
        stage_in_blocks(input_df), ["key"], count_by_step, position="step"
    )
    assert_same_rows(
        counts_df, count_by_step(input_df).selectExpr("key", "step", "n", "key = 1")
    )


def test_shuffle_partitions_scale_with_table_size_and_caller_session_is_unchanged(
    spark, rows
):
    settings = spark.conf.getAll
    tables = spark.sql("SHOW TABLES").collect()
    small_partition_count, large_partition_count = (
        int(create_block_session(spark, size).conf.get("spark.sql.shuffle.partitions"))
        for size in (2**30, 2**33)
    )
    assert large_partition_count == 8 * small_partition_count
    assert (
        stage_in_blocks(bind_to_session(rows, create_block_session(spark, 0))).count()
        == 1500
    )
    assert stage_in_blocks(rows) is rows
    assert (spark.conf.getAll, spark.sql("SHOW TABLES").collect()) == (settings, tables)
