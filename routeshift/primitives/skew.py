"""Salted joins that distribute skewed keys across many tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routeshift.primitives.blocks import estimate_partition_count, stage_in_buckets
from routeshift.primitives.graphs import stage_and_check_any
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import (
    fits_broadcast,
    estimate_input_bytes,
    lookup_join,
)

ROWS_PER_SALT = 1_000

# Each task holds one bucket of the replicated table in memory, where it is tens of times larger than on disk.
_BYTES_PER_BUCKET = 2**22


def pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    where: str | None = None,
    growth: int | None = 1,
) -> DataFrame:
    """Run a many-to-many inner :func:`lookup_join`, salting any skewed keys.

    A key's cost is the product of its row counts on the two sides, which Spark's size-based skew detection misses.
    Unless ``right`` is broadcast, its skewed keys are found in one pass. Their rows are salted, and the matching left
    rows are replicated for each salt. The table of skewed keys is staged, and is broadcast only if it is small.
    """
    if fits_broadcast(right, growth):
        return lookup_join(left, right, keys, where=where, growth=growth)
    salt_counts = summarize(
        right.dropna(subset=list(keys)),
        keys,
        _salts=f"ceil(count(*) / {ROWS_PER_SALT})",
    )
    skewed_keys, has_skew = stage_and_check_any(
        salt_counts.filter("_salts > 1"), "crowded-keys", "true"
    )
    if not has_skew:
        skewed_keys.discard()
        return lookup_join(left, right, keys, where=where, growth=growth)
    replicated = lookup_join(left, skewed_keys.rows, keys, "left").selectExpr(
        *left.columns, "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    )
    salted = lookup_join(right, skewed_keys.rows, keys, "left").selectExpr(
        *right.columns,
        f"pmod(xxhash64({', '.join(right.columns)}), coalesce(_salts, 1)) AS _salt",
    )
    return lookup_join(
        replicated, salted, [*keys, "_salt"], where=where, growth=growth
    ).drop("_salt")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    by: str,
    salts: int,
) -> DataFrame:
    """Run a :func:`lookup_join` for stateful streams, which have no adaptive execution or up-front key counts.

    Unless the table is broadcast, it is replicated ``salts`` times and ``rows`` are salted by a hash of column ``by``.
    The replicated table is staged once in buckets, so each micro-batch shuffles only its own rows and needs no sort.
    """
    if fits_broadcast(table):
        return lookup_join(rows, table, keys, how)
    salted = rows.selectExpr("*", f"pmod(hash({by}), {salts}) AS _salt")
    replicated = table.selectExpr("*", f"explode(sequence(0, {salts - 1})) AS _salt")
    join_keys = [*keys, "_salt"]
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    num_buckets = estimate_partition_count(
        salts * estimate_input_bytes(table), _BYTES_PER_BUCKET, num_cores
    )
    bucketed = stage_in_buckets(
        replicated.repartition(num_buckets, *join_keys),
        join_keys,
        num_buckets,
        "salted",
    )
    return salted.join(bucketed.hint("shuffle_hash"), join_keys, how).drop("_salt")
