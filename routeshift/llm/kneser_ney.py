"""Scalable n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

A symbol is any 32-bit integer, such as a code point or a word's rank, and sequences are zero-padded at both ends. Spark
counts every n-gram and estimates all models at once, without sampling or pruning. The result maps each n-gram hash to
its surprisal. The most frequent rows are broadcast as sorted hash arrays, and the rest are looked up with a join.

A model assigns high probability to its own training data, even noise. To avoid this leakage, each n-gram occurrence
belongs to one of two *folds*. Each fold is a separate model, and an occurrence is scored out of fold.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from routeshift.llm.batches import Columns, batch_column
from routeshift.llm.ragged import Ragged
from routeshift.llm.tallies import aggregate_counts
from routeshift.llm.words import mix64
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join, union_all
from routeshift.workspace import StagedTable, stage

FOLDS = (0, 1)
# Vocabulary size of the uniform base distribution, large enough to cover all code points.
NUM_SYMBOLS = 2**21
_SYMBOL_BYTES = 4


class NGrams:
    """The n-grams of a batch of sequences: one ending at each symbol and one at the end of each sequence."""

    def __init__(self, sequences: Ragged, models: np.ndarray, order: int) -> None:
        self._order, self._models = order, models
        self._padded = np.insert(
            sequences.values.astype("<u4"), np.repeat(sequences.bounds, order), 0
        )
        starts = sequences.bounds[:-1] + order * np.arange(len(sequences)) + 1
        self._starts = Ragged.of_ranges(starts, sequences.lengths + 1)
        window_hashes = np.zeros(len(self._padded) - order + 1, np.uint64)
        for shift, factor in enumerate(mix64(-np.arange(1, order + 1)) | 1):
            window_hashes += self._padded[shift : shift + len(window_hashes)] * factor
        ngram_hashes = window_hashes[self._starts.values] + np.repeat(
            mix64(models), self._starts.lengths
        )
        encoded = pa.array(ngram_hashes.view(np.int64)).dictionary_encode()
        self.hashes = encoded.dictionary.to_numpy()
        self.ids = Ragged(encoded.indices.to_numpy(), self._starts.bounds)

    def counts(self, n0: np.ndarray, n1: np.ndarray, uses: np.ndarray) -> Columns:
        """Return one row per distinct n-gram with nonzero ``uses``, including its weight in each fold."""
        positions = np.empty(len(self.hashes), np.int64)
        used_ids = np.flatnonzero(uses)
        positions[self.ids.values] = np.arange(len(self.ids.values))
        symbols = self._padded[
            self._starts.values[positions[used_ids], None] + np.arange(self._order)
        ]
        return {
            "gram": Ragged(
                symbols.ravel(), np.arange(len(used_ids) + 1) * self._order
            ).to_binary(),
            "model": self._models[self.ids.owners[positions[used_ids]]].astype(
                np.int32
            ),
            **{
                name: sums[used_ids].astype(np.int64)
                for name, sums in (("n0", n0), ("n1", n1), ("uses", uses))
            },
        }


def gram_hashes(grams: pa.Array, models: pa.Array) -> Columns:
    """Recompute the ``hashes`` of :class:`NGrams` from its count rows."""
    symbols = Ragged.of_bytes(grams, "<u4")
    factors = (
        mix64(
            -Ragged.of_ranges(np.ones(len(symbols), np.int64), symbols.lengths).values
        )
        | 1
    )
    sums = Ragged((symbols.values * factors).view(np.int64), symbols.bounds).sums()
    return {"hash": sums + mix64(models.to_numpy()).view(np.int64)}


def estimate_ngram_model(
    df: DataFrame, count_fn: Callable[..., Iterable[Columns]], max_order: int
) -> DataFrame:
    """Return the ``hash``, ``uses`` and per-fold surprisal in nats of each n-gram emitted by ``count_fn``.

    ``count_fn`` maps a slice of ``df`` to :meth:`NGrams.counts` results. All n-grams in a model have the same order.
    An n-gram that occurs but has zero weight in a fold is not learned by that fold and is scored by backoff.
    """
    counts = StagedTable(
        aggregate_counts(df, count_fn, "gram binary, model int", ["n0", "n1", "uses"]),
        "ngram-counts",
    )
    weights = StagedTable(
        _compute_interpolation_weights(_compute_adjusted_counts(counts.rows)),
        "ngram-weights",
    )
    counts.discard()
    lower_order = weights.rows.filter("uses IS NULL")
    probs_by_order = [
        _interpolate(lower_order.filter(f"bytes = {_SYMBOL_BYTES}"), None)
    ]
    for order in range(2, max_order):
        probs_by_order.append(
            _interpolate(
                lower_order.filter(f"bytes = {order * _SYMBOL_BYTES}"),
                probs_by_order[-1],
            )
        )
    highest_order = weights.rows.filter("uses IS NOT NULL")
    probabilities = _interpolate(
        highest_order.filter(f"bytes > {_SYMBOL_BYTES}"),
        stage(union_all(probs_by_order), "shorter-ngrams"),
    ).union(_interpolate(highest_order.filter(f"bytes = {_SYMBOL_BYTES}"), None))
    hash_col = batch_column(df.sparkSession, gram_hashes, "hash long", "gram", "model")[
        "hash"
    ].alias("hash")
    surprisal_cols = (expr(f"float(-ln(p{fold})) AS surprise{fold}") for fold in FOLDS)
    surprisals = stage(
        probabilities.select(hash_col, "uses", *surprisal_cols), "ngrams"
    )
    weights.discard()
    return surprisals


def _compute_adjusted_counts(highest_order: DataFrame) -> DataFrame:
    """Keep raw counts for the highest order and add lower-order continuation counts (distinct preceding symbols)."""
    suffixes = (
        highest_order.filter(f"length(gram) > {_SYMBOL_BYTES}")
        .selectExpr(
            "*", f"explode(sequence(2, length(gram) DIV {_SYMBOL_BYTES})) AS size"
        )
        .selectExpr("*", f"substring(gram, -{_SYMBOL_BYTES} * size) AS suffix")
    )
    proper_suffixes = summarize(
        suffixes.filter("suffix != gram"),
        ["model", "suffix"],
        **{f"n{k}": f"max(n{k})" for k in FOLDS},
    )
    distinct_suffixes = proper_suffixes.union(
        suffixes.filter("suffix = gram").select(*proper_suffixes.columns)
    )
    continuations = distinct_suffixes.selectExpr(
        "model", f"substring(suffix, {_SYMBOL_BYTES + 1}) AS gram", "n0", "n1"
    )
    lower_order = summarize(
        continuations,
        ["model", "gram"],
        **{f"n{k}": f"count_if(n{k} > 0)" for k in FOLDS},
    )
    return highest_order.unionByName(
        stage(lower_order, "continuations"), allowMissingColumns=True
    )


def _compute_interpolation_weights(adjusted_counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability ``direct`` and its context's ``backoff`` weight, per fold."""
    with_context = adjusted_counts.selectExpr(
        "*",
        "length(gram) AS bytes",
        f"substring(gram, 1, bytes - {_SYMBOL_BYTES}) AS context",
    )
    # The broadcast has one row per model and order, and each context partition has at most one row per symbol.
    with_discounts = with_context.join(
        broadcast(_estimate_discounts(with_context)), ["model", "bytes"]
    ).selectExpr(
        *with_context.columns,
        *(f"discounts{fold}[least(n{fold}, 3)] AS discount{fold}" for fold in FOLDS),
    )

    def build_weight_exprs(fold: int) -> list[str]:
        window = "OVER (PARTITION BY model, context)"
        return [
            f"float(nvl(try_divide(n{fold} - discount{fold}, sum(n{fold}) {window}), 0)) AS direct{fold}",
            f"float(nvl(try_divide(sum(discount{fold}) {window}, sum(n{fold}) {window}), 1)) AS backoff{fold}",
        ]

    return with_discounts.selectExpr(
        "model", "gram", "bytes", "uses", *build_weight_exprs(0), *build_weight_exprs(1)
    )


def _interpolate(weights: DataFrame, lower_order: DataFrame | None) -> DataFrame:
    """Compute ``p0`` and ``p1`` by interpolating with the next lower order, or a uniform distribution if ``None``."""
    if lower_order is None:
        with_backoff = weights.selectExpr(
            "*", *(f"{1 / NUM_SYMBOLS}D AS p{fold}" for fold in FOLDS)
        )
    else:
        with_suffix = weights.selectExpr(
            "*", f"substring(gram, {_SYMBOL_BYTES + 1}) AS tail"
        )
        with_backoff = lookup_join(
            with_suffix,
            lower_order.selectExpr("model", "gram AS tail", "p0", "p1"),
            ["model", "tail"],
        )
    return with_backoff.selectExpr(
        "model",
        "gram",
        "uses",
        *(f"direct{k} + backoff{k} * p{k} AS p{k}" for k in FOLDS),
    )


def _estimate_discounts(adjusted_counts: DataFrame) -> DataFrame:
    """Estimate discounts for counts of 0, 1, 2 and 3+. Fall back to half the count if rare n-grams are too few."""

    def build_discount_expr(fold: int, count: int) -> str:
        n1, n2, n_current, n_next = (
            f"count_if(n{fold} = {frequency})" for frequency in (1, 2, count, count + 1)
        )
        discount = f"{count} - {count + 1} * try_divide({n1}, {n1} + 2 * {n2}) * try_divide({n_next}, {n_current})"
        return f"if({discount} > 0 AND {discount} < {count}, {discount}, {count} / 2)"

    agg_exprs = {
        f"discounts{k}": f"array(0D, {', '.join(build_discount_expr(k, count) for count in (1, 2, 3))})"
        for k in FOLDS
    }
    return summarize(adjusted_counts, ["model", "bytes"], **agg_exprs)


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by sorted 64-bit hashes and queried with binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, *columns: np.ndarray) -> Self:
        order = np.argsort(hashes)
        return cls(
            hashes[order],
            np.column_stack(
                [np.append(values[order], np.float32("nan")) for values in columns]
            ),
        )

    @classmethod
    def most_used(cls, surprisals: DataFrame, limit: int) -> Self:
        """Collect up to ``limit`` of the most frequent :func:`estimate_ngram_model` rows, using a histogram cutoff."""
        bucket_expr = "int(8 * log2(uses))"
        histogram = sorted(
            surprisals.groupBy(expr(bucket_expr)).count().collect(), reverse=True
        )
        running_totals = np.cumsum([size for _, size in histogram])
        cutoff = max(
            (
                bucket
                for (bucket, _), total in zip(histogram, running_totals)
                if total > limit
            ),
            default=-1,
        )
        top_ngrams = (
            surprisals.filter(f"{bucket_expr} > {cutoff}").drop("uses").toArrow()
        )
        return cls.of(*(values.to_numpy() for values in top_ngrams.columns))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or NaNs if missing. Sorting the keys makes the search several times faster."""
        row_indices = np.full(len(hashes), -1)
        order = np.argsort(hashes)
        if len(self.hashes):
            positions = np.searchsorted(self.hashes[:-1], hashes[order])
            row_indices[order] = np.where(
                self.hashes[positions] == hashes[order], positions, -1
            )
        return self.values[row_indices]
