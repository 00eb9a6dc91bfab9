"""Parallel parsing of large text files in which the parser state depends on all preceding text.

Each task divides its input split into *fragments* at a separator. Whether a fragment starts inside quotes is not yet
known, so its state transition is computed for both cases. Transitions compose: those in a *block* of fragments are
reduced to one, a prefix scan over the blocks gives each block's initial state, and fragment states are then resolved
per block in parallel. No task sees more than one block of text, or more than one summary row per block of a file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from routeshift.primitives.groups import PRECEDING_ROWS_FRAME, over, stretch, summarize
from routeshift.primitives.joins import lookup_join
from routeshift.workspace import stage

_BLOCK_KEYS = ["file", "split", "block"]


class StateTransition(NamedTuple):
    """SQL expressions over a fragment's ``text``: whether it ends ``quoted``, and its change in nesting ``depth``."""

    quoted: str
    depth: str = "0"


def read_fragments(
    spark: SparkSession, path: str, separator: str, min_file_bytes: int = 0
) -> DataFrame:
    """Read the ``text`` between separators, in order within each ``split`` of each ``file``."""
    raw_df = spark.read.text(path, lineSep=separator).filter(
        f"_metadata.file_size >= {min_file_bytes}"
    )
    return raw_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS text",
    )


@dataclass(frozen=True)
class SplitScan:
    """Staged file fragments, and their blocks with the initial parser state of each.

    The state is the first fragment's 1-based ``number`` in its file, whether it starts ``quoted``, and its ``depth``.
    A block is ``quiet`` if none of its fragments transitions from unquoted to quoted.
    """

    pieces: DataFrame
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        fragments_df: DataFrame,
        from_outside: StateTransition,
        from_inside: StateTransition,
    ) -> Self:
        """Scan the output of :func:`read_fragments`. Rows are staged as read, so their order is stable on retries."""
        transitions = from_outside, from_inside
        transitions_sql = ", ".join(
            f"struct({t.quoted} AS quoted, bigint({t.depth}) AS depth)"
            for t in transitions
        )
        transitions_df = fragments_df.selectExpr(
            "file",
            "split",
            "text",
            f"array({transitions_sql}) AS effects",
            "monotonically_increasing_id() AS position",
        )
        staged_df = stage(
            transitions_df.selectExpr("*", f"{stretch('position')} AS block"), "pieces"
        )
        is_noop = (
            "effects.quoted = array(false, true) AND effects.depth = array(0L, 0L)"
        )
        block_steps_df = summarize(
            staged_df,
            _BLOCK_KEYS,
            size="count(*)",
            quiet="NOT bool_or(effects[0].quoted)",
            steps=f"sort_array(collect_list(if({is_noop}, NULL, struct(position, effects))))",
        )
        step_expr = "step.effects[int(state.quoted)]"
        composed_expr = f"""transform(array(false, true), start -> aggregate(steps, struct(start AS quoted, 0L AS depth),
            (state, step) -> struct({step_expr}.quoted AS quoted, state.depth + {step_expr}.depth AS depth)))"""
        initial_state = "struct(1L AS number, false AS quoted, 0L AS depth) AS start"
        blocks_df = block_steps_df.selectExpr(
            "* EXCEPT (steps)", f"{composed_expr} AS effects", initial_state
        )
        return cls(
            staged_df,
            stage(
                _with_parser_states(blocks_df, ["file"], ["split", "block"]), "blocks"
            ),
        )

    def endings(self) -> DataFrame:
        """Return the final ``quoted`` state and ``depth`` of each ``file``."""
        return summarize(self.blocks, ["file"], after="max_by(after, number)").select(
            "file", "after.*"
        )

    def pieces_in(self, condition: str) -> DataFrame:
        """Return the ``file`` and ``text`` of the fragments in blocks that match ``condition``."""
        return lookup_join(
            self.pieces, self.blocks.filter(condition), _BLOCK_KEYS, "semi"
        ).select("file", "text")

    def settled(self, condition: str = "true") -> DataFrame:
        """Stage and return the fragments in matching blocks, each with its start state and end state (``after``)."""
        states_df = self.blocks.filter(condition).selectExpr(
            *_BLOCK_KEYS, "struct(number, quoted, depth) AS start"
        )
        fragments_df = lookup_join(self.pieces, states_df, _BLOCK_KEYS).selectExpr(
            "*", "1L AS size"
        )
        return stage(
            _with_parser_states(fragments_df, _BLOCK_KEYS, ["position"]).drop(
                "position"
            ),
            "settled",
        )


def _with_parser_states(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add parser states by applying each group's transitions (``effects``) in order from its ``start`` state.

    A transition preserves, toggles or overwrites the quote state. The current state is therefore the last overwritten
    value, flipped once for each later toggle, which running window aggregates can compute.
    """
    window = over(partition_by, order_by, PRECEDING_ROWS_FRAME)
    from_outside = "effects[0].quoted"
    from_inside = "effects[1].quoted"
    last_overwrite = f"last(if({from_outside} = {from_inside}, {from_outside} != swapped, NULL), true) {window}"
    return (
        df.selectExpr(
            "*",
            f"count_if({from_outside} AND NOT {from_inside}) {window} % 2 = 1 AS swapped",
        )
        .selectExpr("*", f"nvl({last_overwrite}, start.quoted) != swapped AS quoted")
        .selectExpr("*", "effects[int(quoted)] AS effect")
        .selectExpr(
            "* EXCEPT (swapped, effects, start, size)",
            f"start.number + nvl(sum(size) {window}, 0) AS number",
            f"start.depth + nvl(sum(effect.depth) {window}, 0) AS depth",
        )
        .selectExpr(
            "* EXCEPT (effect)",
            "struct(effect.quoted AS quoted, depth + effect.depth AS depth) AS after",
        )
    )


def with_forward_fill(resolved_df: DataFrame, **exprs: str) -> DataFrame:
    """Add a column per named expression, holding its last non-null value over the file's preceding fragments."""
    values_df = resolved_df.selectExpr(
        "*", *(f"{sql} AS _own_{name}" for name, sql in exprs.items())
    )
    last_value_aggs = {
        name: f"max_by(_own_{name}, number) FILTER (WHERE _own_{name} IS NOT NULL)"
        for name in exprs
    }
    block_window = over(["file"], _BLOCK_KEYS[1:], PRECEDING_ROWS_FRAME)
    fragment_window = over(_BLOCK_KEYS, ["number"], PRECEDING_ROWS_FRAME)
    inherited_df = summarize(values_df, _BLOCK_KEYS, **last_value_aggs).selectExpr(
        *_BLOCK_KEYS,
        *(f"last({name}, true) {block_window} AS _inherited_{name}" for name in exprs),
    )
    fill_exprs = (
        f"nvl(last(_own_{name}, true) {fragment_window}, _inherited_{name}) AS {name}"
        for name in exprs
    )
    return lookup_join(values_df, inherited_df, _BLOCK_KEYS, hot_keys=False).selectExpr(
        *resolved_df.columns, *fill_exprs
    )


def concat_text_expr(separator: str = "") -> str:
    """Return a SQL aggregate that concatenates the ``text`` of resolved fragments in file order."""
    return f"array_join(sort_array(collect_list(struct(number, text))).text, '{separator}')"
