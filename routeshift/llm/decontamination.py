"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and skips those at its 0 positions, so it tolerates substitutions
there. Training and benchmark seeds are joined on their hashes, and each candidate match is verified against its
context. Hot seeds, shared by many items, are verified once per class; see :mod:`routeshift.llm.seed_classes`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeshift.llm.batches import (
    Columns,
    batch_column,
    column,
    map_groups,
    sanitize_text_column,
)
from routeshift.llm.ragged import Ragged, split_into_lists
from routeshift.llm.seed_classes import (
    HOT_SEED_THRESHOLD,
    PROBES_SCHEMA,
    distinct_pairs,
    extend_seeds,
    split_crowd,
)
from routeshift.llm.words import (
    tokenize_alphanumeric,
    to_code_points,
    hash_strings,
    mix64,
)
from routeshift.primitives.groups import number_rows, summarize
from routeshift.primitives.joins import lookup_join, repartition_across_cores
from routeshift.primitives.skew import pair_join
from routeshift.workspace import stage

# Each mask selects six words. For any three substitutions in a 13-word window, at least one mask avoids them all.
MASKS = ("111111", "11101011", "110100111", "1100011011", "1110000000111")

# The Bloom filter has one 64-bit block per benchmark seed, up to this limit. Beyond it, false positives increase.
_MAX_FILTER_BLOCKS = 2**22
_FILTER_SHIFTS = (40, 46, 52, 58)
_SEEDS_SCHEMA = "seeds array<struct<seed long, position int, context array<int>>>"


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for an overlap between a document and a benchmark item.

    A document must contain ``window`` consecutive words of the item with at most ``max_substitutions`` substitutions.
    Words are case-insensitive alphanumeric runs; in scripts without spaces, each character is a word. An item shorter
    than the window must match in full, with proportionally fewer substitutions. A *short* item (fewer than
    ``min_words`` words) must match exactly. Items of fewer than ``conclusive_words`` words may be common phrases, so
    their overlaps are only *conclusive* if they cover at least half of the document.

    Raises:
        ValueError: If ``masks`` could miss a valid overlap.
    """

    window: int = 13
    max_substitutions: int = 3
    min_words: int = 6
    masks: tuple[str, ...] = MASKS
    conclusive_words: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.min_words <= self.window <= 32:
            raise ValueError("The window must have between min_words and 32 words")
        if not all(
            set(mask) <= set("01") and mask[0] == mask[-1] == "1" for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, and has a one at either end"
            )
        if not self._finds_all(
            self.window, self.max_substitutions
        ) or not self._finds_all(self.min_words, 0):
            raise ValueError("These masks can miss an overlap")

    def _finds_all(self, length: int, substitutions: int) -> bool:
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        patterns = map(
            sum,
            combinations([1 << position for position in range(length)], substitutions),
        )
        return all(
            any(not shifted_mask & pattern for shifted_mask in shifted_masks)
            for pattern in patterns
        )

    def tolerance(self, length: int) -> int:
        """Return the prorated substitution limit for ``length`` words, capped so that the masks miss no overlap."""
        prorated_limit = (
            length * self.max_substitutions // self.window
            if length >= self.min_words
            else 0
        )
        return max(
            (
                allowed
                for allowed in range(prorated_limit + 1)
                if self._finds_all(length, allowed)
            ),
            default=0,
        )

    @property
    def lookbehind(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


@dataclass(frozen=True)
class _SeedFilter:
    """Blocked Bloom filter of benchmark seeds, used only to drop non-matching seeds before the join."""

    blocks: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, num_seeds: int) -> "_SeedFilter":
        size = min(1 << num_seeds.bit_length(), _MAX_FILTER_BLOCKS)
        bits_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        blocks_df = summarize(
            seeds.selectExpr("seed", f"seed & {size - 1} AS block"),
            ["block"],
            bits=f"bit_or({bits_expr})",
        )
        block_ids, block_bits = (
            values.to_numpy() for values in blocks_df.toArrow().columns
        )
        blocks = np.zeros(size, np.uint64)
        blocks[block_ids] = block_bits.view(np.uint64)
        return cls(blocks)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        blocks = self.blocks[seeds & len(self.blocks) - 1]
        seeds = seeds.view(np.uint64)
        indices = np.flatnonzero(blocks >> (seeds >> _FILTER_SHIFTS[-1]) & 1)
        for shift in _FILTER_SHIFTS[:-1]:
            indices = indices[
                blocks[indices] >> (seeds[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def _compute_seed_hashes(
    hashes: np.ndarray, masks: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield each mask's seed hashes at every position where the mask fits within the input."""
    for mask_idx, mask in enumerate(masks):
        multipliers = mix64(np.arange(1, len(mask) + 1) + (mask_idx << 8)) | 1
        seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
        for shift in (shift for shift, bit in enumerate(mask) if bit == "1"):
            seeds += hashes[shift : shift + len(seeds)] * multipliers[shift]
        yield seeds.view(np.int64)


@dataclass(frozen=True)
class _Wanted:
    """Benchmark-derived criteria for extracting document seeds: Bloom filters of all ``seeds`` and of the hot
    (``crowded``) seeds, the maximum number of words a hot seed is extended by, and the lengths of short items.
    """

    seeds: _SeedFilter
    crowded: _SeedFilter | None
    extensions: int
    short_lengths: Sequence[int]

    @classmethod
    def of(cls, probes: DataFrame, rule: OverlapRule) -> "_Wanted":
        short_expr = f"collect_set(if(length < {rule.min_words}, length, NULL))"
        stats = probes.selectExpr(
            "count(*)",
            "count_if(extensions > 0)",
            "nvl(max(extensions), 0)",
            short_expr,
        )
        num_probes, num_hot_seeds, extensions, short_lengths = stats.first()
        hot_seed_filter = (
            _SeedFilter.of(probes.filter("extensions > 0"), num_hot_seeds)
            if num_hot_seeds
            else None
        )
        return cls(
            _SeedFilter.of(probes, num_probes),
            hot_seed_filter,
            extensions,
            short_lengths,
        )


def _hash_contexts(hashes: Ragged, places: np.ndarray, rule: OverlapRule) -> np.ndarray:
    """Return odd 32-bit hashes of the words around each position, zero-padded outside the text."""
    row_ids = hashes.owners_of(places)
    row_starts = hashes.bounds[row_ids]
    row_ends = hashes.bounds[row_ids + 1]
    contexts = np.empty((len(places), rule.lookbehind + rule.window), np.int32)
    for offset in range(contexts.shape[1]):
        positions = places + offset - rule.lookbehind
        word_hashes = hashes.values.take(positions, mode="clip").astype(np.int32) | 1
        contexts[:, offset] = word_hashes * (
            (positions >= row_starts) & (positions < row_ends)
        )
    return contexts


def _iter_seed_positions(
    hashes: Ragged, rule: OverlapRule, wanted: _Wanted | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of positions and their seeds.

    Benchmark items produce every seed, or a single whole-item seed if short. Document seeds are filtered by ``wanted``.
    """
    short_lengths = wanted.short_lengths if wanted else range(1, rule.min_words)
    for length, masks in (
        (0, rule.masks),
        *((length, ["1" * length]) for length in short_lengths),
    ):
        for mask, candidates in zip(masks, _compute_seed_hashes(hashes.values, masks)):
            positions = (
                wanted.seeds.passing(candidates)
                if wanted
                else np.arange(len(candidates))
            )
            row_ids = hashes.owners_of(positions)
            is_valid = positions + len(mask) <= hashes.bounds[row_ids + 1]
            if not wanted:
                is_valid &= (
                    hashes.lengths[row_ids] == length
                    if length
                    else hashes.lengths[row_ids] >= rule.min_words
                )
            yield positions[is_valid], candidates[positions[is_valid]]


def _extract_seeds(
    rule: OverlapRule, wanted: _Wanted | None, texts: pa.Array
) -> Columns:
    """Extract the seeds of each text, with their positions and contexts."""
    words = tokenize_alphanumeric(to_code_points(texts), cut_unspaced=True)
    hashes = words.ids.translate(hash_strings(words.vocabulary))
    levels = [
        tuple(map(np.concatenate, zip(*_iter_seed_positions(hashes, rule, wanted))))
    ]
    for _ in range(wanted.extensions if wanted else 0):
        positions, seeds = (
            values[wanted.crowded.passing(levels[-1][1])] for values in levels[-1]
        )
        extended = extend_seeds(seeds, _hash_contexts(hashes, positions, rule))
        candidate_idx = wanted.seeds.passing(extended.ravel())
        levels.append(
            distinct_pairs(
                positions[candidate_idx // extended.shape[1]],
                extended.ravel()[candidate_idx],
            )
        )
    positions, seeds = distinct_pairs(*map(np.concatenate, zip(*levels)))
    contexts = _hash_contexts(hashes, positions, rule)
    seed_fields = {
        "seed": seeds,
        "position": (positions - hashes.bounds[hashes.owners_of(positions)]).astype(
            np.int32
        ),
        "context": split_into_lists(
            pa.array(contexts.ravel()),
            np.arange(len(positions) + 1) * contexts.shape[1],
        ),
    }
    seed_lists = split_into_lists(
        pa.record_batch(seed_fields).to_struct_array(),
        np.searchsorted(positions, hashes.bounds),
    )
    return {"n_words": hashes.lengths, "seeds": seed_lists}


def _explode_seeds(
    rows: DataFrame, key: str, text: str, rule: OverlapRule, wanted: _Wanted | None
) -> DataFrame:
    seeds_col = batch_column(
        rows.sparkSession,
        partial(_extract_seeds, rule, wanted),
        f"n_words long, {_SEEDS_SCHEMA}",
        sanitize_text_column(text),
    )
    keyed_seeds = rows.select(column(key).alias("key"), seeds_col.alias("found"))
    return keyed_seeds.selectExpr("key", "found.n_words", "inline(found.seeds)")


def _build_overlap_starts_expr(rule: OverlapRule) -> str:
    """Build SQL for the context offsets at which an overlap starts. ``differs`` is a bitmask of mismatched words."""
    tolerances = ", ".join(
        str(rule.tolerance(length)) for length in range(rule.window + 1)
    )
    in_bounds = " AND ".join(
        f"{side}[{offset}] != 0"
        for side in ("context", "item_context")
        for offset in ("at", "at + length - 1")
    )
    in_tolerance = f"bit_count(shiftright(differs, at) & (shiftleft(1L, length) - 1)) <= array({tolerances})[length]"
    return (
        f"filter(sequence(0, {rule.lookbehind}), at -> {in_tolerance} AND {in_bounds})"
    )


class BenchmarkIndex:
    """Staged seed index for a benchmark of any size, reusable across corpora.

    Texts are read once and never shuffled: Bloom filters of at most 32 MiB drop most non-matching seeds before the
    join. Texts with no words never match. On either side, rows with duplicate or null IDs are searched individually
    and their results are aggregated by ID.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        rule: OverlapRule = OverlapRule(),
        item_id: str = "item_id",
        item_text: str = "text",
    ) -> None:
        self.rule = rule
        items = benchmark.select(
            column(item_id).alias("item_id"), column(item_text).alias("text")
        )
        self._names = stage(
            number_rows(items.select("item_id").distinct(), [], ["item_id"], "item"),
            "items",
        )
        indexed_items = lookup_join(
            items, self._names, ["item_id"], match_nulls=["item_id"]
        )
        item_seeds = _explode_seeds(
            indexed_items, "item", "text", rule, None
        ).selectExpr(
            "seed",
            "context",
            f"int(least(n_words, {rule.window})) AS length",
            "key AS item",
        )
        # Bucket items so that each class fits in one Spark bitmap. This also caps a hot seed group at 32,768 items.
        seeds = stage(
            item_seeds.distinct().selectExpr(
                "*", "xxhash64(seed, bitmap_bucket_number(item)) crowd"
            ),
            "seeds",
        )
        hot_keys = stage(
            summarize(seeds, ["crowd"], n="count(*)").filter(
                f"n > {HOT_SEED_THRESHOLD}"
            ),
            "crowds",
        )
        cold_probes = lookup_join(seeds, hot_keys, ["crowd"], "anti").selectExpr(
            "seed", "context", "length", "array(item)", "0"
        )
        hot_probes = map_groups(
            lookup_join(seeds, hot_keys, ["crowd"], "semi"),
            "crowd",
            split_crowd,
            PROBES_SCHEMA,
        )
        self._probes = stage(
            hot_probes.union(cold_probes).selectExpr("*", "xxhash64(items) AS members"),
            "probes",
        )

    def hits(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return unverified candidate matches: each document seed joined to every item class with that seed."""
        seeds = _explode_seeds(
            docs, doc_id, text, self.rule, _Wanted.of(self._probes, self.rule)
        )
        return pair_join(
            seeds,
            self._probes.selectExpr(
                "seed", "context item_context", "length", "members"
            ),
            ["seed"],
        )

    def _matches(self, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
        """Return the overlap span and ``conclusive`` and ``short`` flags per document and item set (``members``)."""
        rule = self.rule
        offsets = range(self.rule.lookbehind + self.rule.window)
        mismatch_expr = " + ".join(
            f"if(context[{i}] = item_context[{i}], 0L, {1 << i}L)" for i in offsets
        )
        overlaps = (
            self.hits(docs, doc_id, text)
            .selectExpr("*", f"{mismatch_expr} AS differs")
            .selectExpr("*", f"explode({_build_overlap_starts_expr(rule)}) AS at")
            .selectExpr(
                "key AS doc_id",
                "members",
                "length",
                "n_words",
                f"position - {rule.lookbehind} + at AS start",
            )
        )
        return summarize(
            overlaps,
            ["doc_id", "members"],
            first_word="min(start)",
            last_word="max(start + length - 1)",
            conclusive=f"bool_or(length >= {rule.conclusive_words} OR 2 * length >= n_words)",
            short=f"min(length) < {rule.min_words}",
        )

    def _memberships(self) -> DataFrame:
        memberships = self._probes.selectExpr(
            "members", "explode(items) AS item"
        ).distinct()
        return lookup_join(memberships, self._names, ["item"])

    def contaminated(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each distinct ``doc_id`` with a conclusive overlap, without resolving individual items."""
        return (
            self._matches(docs, doc_id, text)
            .filter("conclusive")
            .select("doc_id")
            .distinct()
        )

    def overlaps(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return one row per overlapping ``doc_id`` and ``item_id`` pair, with no limit on the number of pairs.

        ``first_word`` and ``last_word`` are the zero-based document positions that bound the pair's overlaps.
        ``conclusive`` is true if any of those overlaps is conclusive.
        """
        pairs = pair_join(
            self._matches(docs, doc_id, text),
            stage(self._memberships(), "members"),
            ["members"],
        )
        aggs = {
            "first_word": "min(first_word)",
            "last_word": "max(last_word)",
            "conclusive": "bool_or(conclusive)",
        }
        return summarize(pairs, ["doc_id", "item_id"], **aggs)

    def flags(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated`` flag and count of conclusively matched items (``n_items``).

        ``first_item_id`` is the smallest ID of those items, and ``first_word`` and ``last_word`` bound their overlaps;
        all three are null for a clean document. ``n_short_items`` counts matched short items, conclusive or not. Counts
        use bitmap unions, so a document that overlaps thousands of items is not joined to each one.
        """
        bitmap_expr = "bitmap_construct_agg(bitmap_bit_position(item))"
        item_sets = summarize(
            self._memberships(),
            ["members"],
            least="min(item)",
            item_id="min(item_id)",
            bitmap=bitmap_expr,
        )
        # Force a sort-merge join: Spark would estimate broadcast size from the source lists, but bitmaps are far larger.
        matches = lookup_join(
            self._matches(docs, doc_id, text),
            item_sets.hint("merge"),
            ["members"],
            growth=None,
        )
        bound_aggs = {
            "first_item_id": "min(item_id)",
            "first_word": "min(first_word)",
            "last_word": "max(last_word)",
        }
        bucket_stats = summarize(
            matches.selectExpr("*", "bitmap_bucket_number(least) AS bucket"),
            ["doc_id", "bucket"],
            n_items="bitmap_count(bitmap_or_agg(bitmap) FILTER (WHERE conclusive))",
            n_short="bitmap_count(bitmap_or_agg(bitmap) FILTER (WHERE short))",
            **{
                name: f"{sql} FILTER (WHERE conclusive)"
                for name, sql in bound_aggs.items()
            },
        ).withColumnRenamed("first_item_id", "item_id")
        doc_stats = summarize(
            bucket_stats,
            ["doc_id"],
            n_items="sum(n_items)",
            n_short="sum(n_short)",
            **bound_aggs,
        )
        doc_ids = docs.select(column(doc_id).alias("doc_id"))
        return lookup_join(
            doc_ids, doc_stats, ["doc_id"], "left", match_nulls=["doc_id"], growth=None
        ).selectExpr(
            "doc_id",
            "nvl(n_items, 0) > 0 AS contaminated",
            "nvl(n_items, 0) AS n_items",
            *bound_aggs,
            "nvl(n_short, 0) AS n_short_items",
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Run :meth:`BenchmarkIndex.overlaps` with the default column names."""
    return BenchmarkIndex(benchmark, rule).overlaps(docs)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Run :meth:`BenchmarkIndex.flags` with the default column names."""
    return BenchmarkIndex(benchmark, rule).flags(docs)
