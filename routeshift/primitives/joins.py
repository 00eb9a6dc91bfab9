"""Joins between a large table and a smaller one that scale with the size of either side."""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from routeshift.primitives.blocks import (
    BLOCK_COLUMN,
    ROWS_PER_BLOCK,
    block_key,
    is_block_session,
)
from routeshift.primitives.packs import pack, unpack
from routeshift.workspace import stage

_PARALLELISM_BYTES = 2**20


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the plan's total input size from file listings. Sources of unknown size are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def fits_broadcast(table: DataFrame, growth: int | None = 1) -> bool:
    """Whether ``growth`` times the table's inputs stays within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate multiplies the sizes of joined tables, so it takes every derived table for huge and
    shuffles the large side before it finds out otherwise. It also ignores ``explode``. As in Spark, files count by
    their size times ``spark.sql.sources.fileCompressionFactor``; raise that for tables of long, repeated texts.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return growth is not None and growth * estimate_input_bytes(table) <= threshold


def stage_for_size_estimate(table: DataFrame) -> DataFrame:
    """Stage an aggregate of a large input so that the broadcast decision uses its size rather than the input's."""
    return table if fits_broadcast(table) else stage(table, "summary")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: Collection[str] = (),
    where: str | None = None,
    growth: int | None = 1,
    hot_keys: bool = True,
) -> DataFrame:
    """Equi-join ``table`` to ``rows`` on ``keys``, with an optional extra join condition.

    The table is broadcast if its source files fit the session's threshold. Otherwise both sides are shuffled in a
    way that lets adaptive execution split hot keys across tasks, unless ``rows`` are stored in blocks (see
    :mod:`routeshift.primitives.blocks`). Blocks are not shuffled: the lookup rows for each block are staged eagerly
    and sent to that block, which suits a table with few rows per key.

    Args:
        match_nulls: The join keys to compare with null-safe equality.
        growth: Upper bound on the ratio of the table's size to its input size, for tables built with ``explode``.
            ``None`` means unbounded, in which case its size at run time determines the join strategy.
        hot_keys: Set to False only if every key has few rows on both sides; this can save a shuffle.
    """
    can_broadcast = fits_broadcast(table, growth)
    if block_key(rows) and not can_broadcast:
        keys_per_block = (
            rows.select(BLOCK_COLUMN, *keys)
            .distinct()
            .withColumnRenamed(BLOCK_COLUMN, "_wanted_by")
        )
        matched = lookup_join(
            keys_per_block,
            table,
            keys,
            match_nulls=match_nulls,
            growth=growth,
            hot_keys=False,
        )
        table, keys = stage(
            matched.withColumnRenamed("_wanted_by", BLOCK_COLUMN), "lookups"
        ), [BLOCK_COLUMN, *keys]
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        f"{key} {'<=>' if key in match_nulls else '='} {alias}"
        for key, alias in aliases.items()
    ]
    lookup = table.withColumnsRenamed(aliases)
    if can_broadcast:
        lookup = lookup.hint("broadcast")
    elif block_key(rows):
        lookup = lookup.hint("shuffle_hash")
    else:
        if hot_keys:
            # Spark only splits a skewed join if both sides come directly from a shuffle. This redundant join key
            # stops it from reusing the partitioning of a table that was just aggregated on the same keys.
            conditions.append(
                f"(string({keys[0]}) = '') <=> (string({aliases[keys[0]]}) = '')"
            )
            if is_block_session(rows.sparkSession):
                # Block sessions can reuse a partitioning on a subset of the keys, so wrap each key in a no-op too.
                lookup = lookup.withColumns(
                    {alias: greatest(alias, alias) for alias in aliases.values()}
                )
        if growth not in (1, None):
            # Without the hint, Spark would broadcast an exploded table based on its size before the explode.
            lookup = lookup.hint("merge")
    if where:
        conditions.append(f"({where})")
    joined = rows.join(lookup, expr(" AND ".join(conditions)), how)
    return joined if how in ("semi", "anti") else joined.drop(*aliases.values())


def apply_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    *,
    position: str | None = None,
    packed_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to ``rows``. The transform must never combine rows with different ``keys``.

    If the rows are stored in blocks, a group within a single block is processed without a shuffle, provided that
    ``transform`` adds the ``block_key`` of its input to its groupings and windows. Any other group is co-located by
    one shuffle, unless it is larger than a block, in which case ``transform`` is responsible for distributing it.

    Args:
        position: An integer column that is also equal across any rows that ``transform`` combines. A group can then
            span several blocks without a shuffle, as long as they hold different positions.
        packed_by: A group's rows that also share these columns are shuffled as one pack; see
            :mod:`routeshift.primitives.packs`.
    """
    if not block_key(rows):
        return transform(rows)
    agg_exprs = ["count(*) AS _size"]
    is_split = "count(*) > 1 AS _parted"
    if position:
        # A bit collision only causes an unnecessary shuffle. A prime modulus spreads out evenly spaced positions.
        agg_exprs.append(
            f"bit_or(shiftleft(1L, int(pmod(nvl({position}, 0), 61)))) AS _bits"
        )
        is_split = "sum(bit_count(_bits)) > bit_count(bit_or(_bits)) AS _parted"
    block_stats = rows.groupBy(BLOCK_COLUMN, *keys).agg(*map(expr, agg_exprs))
    group_stats = block_stats.groupBy(*keys).agg(
        expr(is_split), expr(f"sum(_size) > {ROWS_PER_BLOCK} AS _large")
    )
    split_groups = stage(group_stats.filter("_parted").drop("_parted"), "parted-groups")
    flagged = lookup_join(rows, split_groups, keys, "left", match_nulls=keys)
    subsets = [
        flagged.filter("_large IS NULL"),
        _shuffle_by_keys(flagged.filter("NOT _large").drop("_large"), keys, packed_by),
    ]
    if not split_groups.filter("_large").isEmpty():
        subsets.append(flagged.filter("_large").drop(BLOCK_COLUMN))
    return union_all(
        transform(subset.drop("_large")).drop(BLOCK_COLUMN) for subset in subsets
    )


def _shuffle_by_keys(
    rows: DataFrame, keys: Sequence[str], packed_by: Sequence[str]
) -> DataFrame:
    if not packed_by:
        return rows.drop(BLOCK_COLUMN).repartition(*keys)
    pack_keys = [*keys, *packed_by, BLOCK_COLUMN]
    value_cols = [name for name in rows.columns if name not in pack_keys]
    # Without an explicit count, Spark would coalesce partitions by packed size, which understates the unpacked size.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return unpack(
        pack(rows, pack_keys, value_cols)
        .drop(BLOCK_COLUMN)
        .repartition(num_partitions, *keys),
        value_cols,
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size."""
    spark = rows.sparkSession
    partitions_by_size = min(
        estimate_input_bytes(rows) // _PARALLELISM_BYTES,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, partitions_by_size)
    # Unhashed keys could match an earlier shuffle; Spark would then drop this shuffle and coalesce the earlier one.
    return rows.repartition(num_partitions, expr(f"xxhash64({', '.join(keys)})"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda rows, df: rows.unionByName(df), dfs)
