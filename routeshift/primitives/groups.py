"""Skew-resistant aggregation, top-row selection and ranking within groups.

A window function sorts each group in a single task. Here one group can hold a third of the table (the uncoded stops,
or a route that recurs across the region), so row selection uses aggregation and ranking runs in two phases.

Sort orders are lists of SQL expressions, each ascending with nulls last. Negate a number to sort it descending.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeshift.primitives.joins import lookup_join
from routeshift.workspace import stage

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute one named SQL aggregate per keyword argument."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def over(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause. Use only for window partitions of known, bounded size."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(f'{expr} NULLS LAST' for expr in order_by)} {frame})"


def ascending(order_by: Iterable[str]) -> list[Column]:
    return [F.expr(expr).asc_nulls_last() for expr in order_by]


def sort_rows(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return rows.orderBy(*ascending(order_by))


def stretch(position: str) -> str:
    """Return SQL that maps a 32-bit position to one of at most 65,536 ranges of 65,536 values each."""
    return f"shiftright({position}, 16)"


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Partial aggregation leaves one row per group and task before the shuffle."""
    value_cols = ", ".join(name for name in rows.columns if name not in keys)
    sort_key = ", ".join(f"isnull({expr}), {expr}" for expr in order_by)
    return summarize(
        rows, keys, _best=f"min_by(struct({value_cols}), struct({sort_key}))"
    ).selectExpr(*keys, "_best.*")


def count_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    *,
    nullable: Sequence[str] = (),
    growth: int | None = 1,
) -> DataFrame:
    """Add the number of rows in the group that sort strictly before each row, equivalent to ``rank() - 1``.

    The window runs only over a histogram of ``order_by``, so it is the cardinality of ``order_by`` that must be
    moderate. ``nullable`` must list every key that can be null. See :func:`lookup_join` for ``growth``.
    ``rows`` is read twice.
    """
    sort_cols = [f"_step{index}" for index in range(len(order_by))]
    with_sort_cols = rows.selectExpr(
        "*", *(f"{expr} AS {col}" for expr, col in zip(order_by, sort_cols))
    )
    histogram = summarize(with_sort_cols, [*keys, *sort_cols], _size="count(*)")
    preceding_count = f"coalesce(sum(_size) {over(keys, sort_cols, PRECEDING_ROWS_FRAME)}, 0) AS {output_col}"
    offsets = histogram.selectExpr(*keys, *sort_cols, preceding_count)
    nullable_keys = [
        *nullable,
        *(col for col in sort_cols if with_sort_cols.schema[col].nullable),
    ]
    # Every row has an offset, but a left join lets Spark eliminate the join when the count is unused.
    return lookup_join(
        with_sort_cols,
        offsets,
        [*keys, *sort_cols],
        "left",
        match_nulls=nullable_keys,
        growth=growth,
    ).drop(*sort_cols)


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    dtype: str = "int",
) -> DataFrame:
    """Add a 1-based row number per group without moving the group into one task. ``order_by`` must have no ties.

    A range sort distributes the rows evenly, splitting large groups across partitions. The result is staged so that
    positions stay stable on retry. Each partition's numbers are then offset by the group's row count in earlier
    partitions. ``dtype`` is the SQL type of the output column.
    """
    sorted_df = sort_rows(rows, [*keys, *order_by])
    staged_df = stage(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _piece",
            "monotonically_increasing_id() AS _place",
        ),
        "ranks",
    )
    partition_stats = summarize(
        staged_df, [*keys, "_piece"], _size="count(*)", _first="min(_place)"
    )
    preceding_count = (
        f"coalesce(sum(_size) {over(keys, ['_piece'], PRECEDING_ROWS_FRAME)}, 0)"
    )
    offsets = partition_stats.selectExpr(
        *keys, "_piece", f"{preceding_count} + 1 - _first AS _shift"
    )
    return lookup_join(
        staged_df, offsets, [*keys, "_piece"], match_nulls=keys
    ).selectExpr(
        "* EXCEPT (_piece, _place, _shift)", f"{dtype}(_place + _shift) AS {output_col}"
    )


def dense_rank_integers(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the dense rank of an integer column within each group. The column and the keys must be non-null.

    Each group's values are aggregated into 64-bit masks before the shuffle, and a row's rank is the number of
    set bits up to and including its own. The rows themselves are never sorted. ``rows`` is read twice.
    """
    with_word_index = rows.selectExpr("*", f"shiftright({value_col}, 6) AS _word")
    masks = summarize(
        with_word_index,
        [*keys, "_word"],
        _mask=f"bit_or(shiftleft(1L, {value_col} & 63))",
    ).selectExpr(
        "*",
        f"coalesce(sum(bit_count(_mask)) {over(keys, ['_word'], PRECEDING_ROWS_FRAME)}, 0) AS _before_word",
    )
    rank_expr = (
        f"int(_before_word + bit_count(shiftleft(_mask, 63 - ({value_col} & 63))))"
    )
    return lookup_join(with_word_index, masks, [*keys, "_word"], "left").selectExpr(
        "* EXCEPT (_word, _mask, _before_word)", f"{rank_expr} AS {output_col}"
    )


def with_next_value(
    rows: DataFrame, keys: Sequence[str], position: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the ``lead`` of the non-null ``value_col``, ordered by a 32-bit ``position`` that is unique in each group.

    The lead is first computed and staged within each position range (see :func:`stretch`). Only the first and last
    rows of each range then go through a window over the whole group.
    """
    window = over([*keys, "_stretch"], [position])
    with_lead = rows.selectExpr("*", f"{stretch(position)} AS _stretch").selectExpr(
        "* EXCEPT (_stretch)",
        f"lag({position}) {window} IS NULL AS _opens",
        f"lead({value_col}) {window} AS {output_col}",
    )
    with_lead = stage(
        with_lead.selectExpr("*", f"{output_col} IS NULL AS _closes"), "successors"
    )
    boundary_rows = with_lead.filter("_opens OR _closes").withColumn(
        output_col, F.expr(f"lead({value_col}) {over(keys, [position])}")
    )
    return (
        with_lead.filter("NOT _closes")
        .union(boundary_rows.filter("_closes"))
        .drop("_opens", "_closes")
    )
