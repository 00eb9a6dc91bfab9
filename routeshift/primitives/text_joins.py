"""String similarity joins that avoid all-pairs comparison within a block."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import DataFrame

from routeshift.functions.literals import as_ratio
from routeshift.functions.text import rounded_similarity, trigrams
from routeshift.primitives.graphs import stage_and_check_any
from routeshift.primitives.groups import first_per_group, over, summarize
from routeshift.primitives.joins import (
    lookup_join,
    stage_for_size_estimate,
    repartition_across_cores,
    union_all,
)
from routeshift.primitives.skew import pair_join
from routeshift.workspace import stage

# Below this many names per bucket, an all-pairs comparison is cheaper than another split.
LARGE_BUCKET_SIZE = 1_000
# Cost of one extra row, relative to comparing a name against a bucket at the split threshold.
_ROW_COST = 1 / 32
# A bucket is split again only if the estimated cost is below this fraction of its current cost.
_MAX_COST = 0.8
# A name's character bitmasks track up to this many occurrences of each character.
_COUNTED_OCCURRENCES = 4


@dataclass(frozen=True)
class EditRule:
    """Thresholds for fuzzy matching two names that have the same first character.

    Attributes:
        min_similarity: The minimum value of ``1 - distance / longer length``, compared exactly.
        max_distance: The maximum Levenshtein distance between the lower-cased names.
        max_length_gap: The maximum difference in length.
    """

    min_similarity: float
    max_distance: int = 5
    max_length_gap: int = 3

    def allowed_edits(self, length: str) -> str:
        """Return SQL for the maximum edit distance allowed for a pair whose longer name has this length."""
        max_edit_ratio = 1 - as_ratio(self.min_similarity)
        return f"int(least({self.max_distance}, {length} * {max_edit_ratio.numerator}L DIV {max_edit_ratio.denominator}))"


def edit_distance_pairs(
    names: DataFrame, rule: EditRule, crowd_size: int = LARGE_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs of distinct ``name`` values that satisfy the rule, with ``name1 < name2``.

    The result is exact. Following Li et al., "Pass-Join" (2011), the longer name of a pair is split into one
    more segment than the number of allowed edits, so at least one segment must appear unchanged in the other name,
    at nearly the same offset. The distance is computed only for names that share such a segment (a *bucket*), and
    names are deduplicated first so that each is processed once.

    In addition, some matching segment ``i`` has at most ``i`` edits to its left and at most the remaining edits to
    its right. So when a common street name or prefix puts ``crowd_size`` or more names in one bucket, their remaining
    substrings are split recursively under these smaller edit budgets, for as long as that lowers the estimated cost.
    """
    distinct_names = repartition_across_cores(
        names.select("name").filter("name != ''").distinct(), "name"
    )
    mask_cols = [
        "bits",
        *(f"seen{occurrence}" for occurrence in range(_COUNTED_OCCURRENCES)),
    ]
    lowercased = distinct_names.selectExpr("name", "lower(name) AS folded").selectExpr(
        "*", f"inline(array({_bitmasks_sql('folded')}))"
    )

    def build_root_buckets(max_gap: int) -> DataFrame:
        lengths = lowercased.selectExpr(
            "*",
            f"explode(sequence(length(folded), length(folded) + {max_gap})) AS full",
        )
        return lengths.selectExpr(
            "*",
            "xxhash64(left(name, 1), full) AS bucket",
            "folded AS text",
            f"{rule.allowed_edits('full')} AS edits",
            "CAST(NULL AS array<int>) AS cuts",
            "CAST(array() AS array<struct<text: string, edits: int>>) AS parts",
        )

    def find_matches(index: DataFrame, probes: DataFrame) -> DataFrame:
        index_side = index.selectExpr(
            "bucket",
            "name AS other",
            *(f"{column} AS other_{column}" for column in ("folded", *mask_cols)),
        )
        probe_side = probes.select(
            "bucket", "name", "folded", "gap", "budget", *mask_cols
        )
        return pair_join(
            probe_side,
            index_side,
            ["bucket"],
            where=is_match,
            growth=rule.max_distance + 2,
        ).select("name", "other")

    # Generate one probe per name for each length that an equally long or longer match could have.
    root_probes = build_root_buckets(rule.max_distance).selectExpr(
        "*", "full - length(folded) AS gap", "edits AS budget"
    )
    # Predicates are ordered from cheapest to most expensive. An edit removes at most two bigrams and one character,
    # so the bitmask checks prune most candidates before any strings are compared.
    max_edits = rule.allowed_edits("greatest(length(name), length(other))")
    missing_chars = " + ".join(
        f"bit_count(other_{mask} & ~{mask})" for mask in mask_cols[1:]
    )
    is_match = f"""bit_count(bits & ~other_bits) <= 2 * budget AND bit_count(other_bits & ~bits) <= 2 * budget
        AND {missing_chars} <= budget
        AND (name < other OR gap > 0)
        AND startswith(other, left(name, 1)) AND abs(length(name) - length(other)) <= {rule.max_length_gap}
        AND levenshtein(folded, other_folded, {max_edits}) >= 0"""
    return (
        union_all(
            starmap(
                find_matches,
                _iter_leaf_buckets(build_root_buckets(0), root_probes, crowd_size),
            )
        )
        .selectExpr("least(name, other) AS name1", "greatest(name, other) AS name2")
        .distinct()
        .selectExpr(
            "*",
            f"levenshtein(lower(name1), lower(name2), {rule.max_distance}) AS distance",
        )
        .selectExpr(
            "*",
            f"{rounded_similarity('distance', 'greatest(length(name1), length(name2))')} AS similarity",
        )
    )


def _bitmasks_sql(text: str) -> str:
    """Return SQL for a struct of 64-bit masks: ``bits`` for bigrams, ``seenN`` for characters seen over N times."""
    char_masks = [f"seen{occurrence}" for occurrence in range(_COUNTED_OCCURRENCES)]
    char_bit = "shiftleft(1L, ascii(bigram) % 64)"
    updated_masks = [
        "if(length(bigram) = 2, masks.bits | shiftleft(1L, int(crc32(bigram) % 1021 % 64)), masks.bits) AS bits",
        *(
            f"masks.{mask} | {prev_mask} & {char_bit} AS {mask}"
            for mask, prev_mask in zip(
                char_masks, ["-1L", *(f"masks.{mask}" for mask in char_masks)]
            )
        ),
    ]
    initial_masks = ", ".join(f"0L AS {mask}" for mask in ("bits", *char_masks))
    bigrams = f"regexp_extract_all({text}, '(?s)(?=(..?)).', 1)"
    return f"aggregate({bigrams}, struct({initial_masks}), (masks, bigram) -> struct({', '.join(updated_masks)}))"


def _iter_leaf_buckets(
    index: DataFrame, probes: DataFrame, crowd_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the index and probe rows of the buckets that are not split further, one level at a time.

    Each level consumes at least one character, so the loop terminates.
    """
    while True:
        index, probes = _bucket_by_segment(index, shifting=False), _bucket_by_segment(
            probes, shifting=True
        )
        split_plan = _plan_cuts(index, crowd_size)
        if split_plan is None:
            yield index, probes
            return
        yield lookup_join(index, split_plan, ["bucket"], "anti"), lookup_join(
            probes, split_plan, ["bucket"], "anti"
        )
        index, probes = (
            repartition_across_cores(
                stage(_extract_split_part(side, split_plan), "crowds"), "name"
            )
            for side in (index, probes)
        )


def _bucket_by_segment(rows: DataFrame, shifting: bool) -> DataFrame:
    """Assign each row to one bucket per segment of its ``text``, appending the text on either side to ``parts``.

    Segment boundaries assume a string of ``full`` characters, split at ``cuts`` or evenly if that is null. Edits before
    a segment shift it by at most its index, and edits after it must account for the remaining length difference.
    """

    def boundary_sql(segment_index: str) -> str:
        return f"coalesce(cuts[{segment_index}], int(bigint(full) * ({segment_index}) DIV (edits + 1)))"

    shifts = """explode_outer(sequence(greatest(-segment, segment - edits - lack),
                                       least(segment, edits - segment - lack)))"""
    prefix_and_suffix = """array(struct(left(text, start) AS text, segment AS edits),
                     struct(substring(text, start + width + 1) AS text, edits - segment AS edits))"""
    return (
        rows.selectExpr("*", "full - length(text) AS lack")
        .filter("abs(lack) <= edits")
        .selectExpr("*", "explode(sequence(0, edits)) AS segment")
        .selectExpr("*", f"{shifts if shifting else 0} AS shift")
        .selectExpr(
            "*",
            f"{boundary_sql('segment')} + shift AS start",
            f"{boundary_sql('segment + 1')} - {boundary_sql('segment')} AS width",
        )
        .filter("start >= 0 AND start + width <= full - lack")
        .selectExpr(
            *(
                column
                for column in rows.columns
                if column not in ("bucket", "parts", "text", "edits", "full", "cuts")
            ),
            "xxhash64(bucket, segment, substring(text, start + 1, width)) AS bucket",
            f"concat(parts, {prefix_and_suffix}) AS parts",
        )
    )


def _extract_split_part(rows: DataFrame, split_plan: DataFrame) -> DataFrame:
    """Return the rows of the planned buckets, moving the part to split from ``parts`` into ``text`` and ``edits``."""
    remaining_parts = (
        "concat(slice(parts, 1, part), slice(parts, part + 2, size(parts))) AS parts"
    )
    rows_to_split = lookup_join(rows, split_plan, ["bucket"])
    selected_part = "parts[part].text AS text", "parts[part].edits AS edits"
    return rows_to_split.selectExpr(
        "* EXCEPT (part, parts)", *selected_part, remaining_parts
    )


def _plan_cuts(index: DataFrame, crowd_size: int) -> DataFrame | None:
    """Return the ``part`` to split, its ``full`` length and its ``cuts`` for each large bucket worth splitting.

    Split points balance entropy across segments, where each position contributes the conditional entropy of its
    character given the previous one. Each shift of a segment then retains about ``exp(-entropy)`` of the bucket's
    comparisons and adds one row. Returns ``None`` if no bucket is worth splitting.
    """
    large_buckets = summarize(index, ["bucket"], n="count(*)").filter(
        f"n >= {crowd_size}"
    )
    if large_buckets.isEmpty():
        return None
    part_key = ["bucket", "n", "part", "edits", "full"]
    positions = (
        lookup_join(index, stage(large_buckets, "crowd-sizes"), ["bucket"])
        .selectExpr("bucket", "n", "posexplode(parts) AS (part, rest)")
        .selectExpr("*", "rest.*", "length(rest.text) AS full")
        .filter("full > edits")
        .selectExpr("*", "explode(sequence(1, full)) AS place")
    )
    prev_char, bigram = (
        f"substring(concat(' ', text), place, {width})" for width in (1, 2)
    )
    grams = positions.selectExpr(
        *part_key, "place", f"stack(2, 1, {prev_char}, -1, {bigram}) AS (sign, gram)"
    )
    gram_counts = summarize(
        grams, [*part_key, "place", "sign", "gram"], uses="count(*)"
    )
    entropies = summarize(
        gram_counts, [*part_key, "place"], news="sum(sign * uses * ln(uses) / n) + 0.01"
    )
    cumulative_fraction = f"(sum(news) {over(part_key, ['place'])} - news / 2) / sum(news) OVER (PARTITION BY {', '.join(part_key)})"
    segmented = entropies.selectExpr(
        "*", f"int({cumulative_fraction} * (edits + 1)) AS segment"
    )
    candidates = summarize(
        summarize(
            segmented, [*part_key, "segment"], start="min(place) - 1", news="sum(news)"
        ),
        part_key,
        cuts="array_append(sort_array(collect_list(start)), full)",
        cost=f"sum((2 * least(segment, edits - segment) + 1) * (exp(-news) + {crowd_size * _ROW_COST}D / n))",
    )
    best_splits = first_per_group(
        candidates.filter(f"size(cuts) = edits + 2 AND cost < {_MAX_COST}"),
        ["bucket"],
        ["cost", "part"],
    )
    # Stage the plan so both sides of the join get identical split points; recomputed floating-point sums could differ.
    split_plan, has_splits = stage_and_check_any(
        best_splits.select("bucket", "part", "full", "cuts"), "cuts", "true"
    )
    return split_plan.rows if has_splits else None


def trigram_pairs(names: DataFrame, min_jaccard: float) -> DataFrame:
    """Return all pairs of distinct names with a ``jaccard`` of at least ``min_jaccard`` on lower-cased trigram sets.

    ``names`` has one row per ``name``, with flags ``on_left`` and ``on_right`` for the join sides it belongs to.

    Uses the prefix filter from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With
    trigrams sorted by ascending frequency, two matching sets must share one of their first few. Names are joined only
    on those prefixes, so common trigrams, such as those of a street in thousands of names, generate no candidates.
    """
    threshold = as_ratio(min_jaccard)
    if not 0 < threshold <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    # Minimum overlap of a matching pair, as a fraction of the larger set and of the smaller set.
    min_overlap_large = threshold
    min_overlap_small = 2 * threshold / (1 + threshold)
    grams = (
        stage(_build_trigram_sets(names), "trigrams")
        .selectExpr("*", "posexplode(grams) AS (place, gram)")
        .drop("grams")
    )
    large, small = (
        grams.filter(
            f"(size - place) * {min_overlap.denominator}L >= size * {min_overlap.numerator}L"
        ).selectExpr(
            "gram",
            *(
                f"{column} AS {side}_{column}"
                for column in grams.columns
                if column != "gram"
            ),
        )
        for side, min_overlap in (
            ("large", min_overlap_large),
            ("small", min_overlap_small),
        )
    )

    def meets_threshold_sql(
        overlap: str, total_size: str = "(large_size + small_size)"
    ) -> str:
        return f"({overlap}) * {threshold.numerator + threshold.denominator}L >= {total_size} * {threshold.numerator}L"

    # Each trigram sets one of 128 bits, so the Hamming distance is a lower bound on the number of unshared trigrams.
    hamming_distance = (
        "bit_count(large_low ^ small_low) + bit_count(large_high ^ small_high)"
    )
    is_candidate = f"""{meets_threshold_sql("least(large_size - large_place, small_size - small_place)")}
        AND {meets_threshold_sql(f"(large_size + small_size - ({hamming_distance})) DIV 2")}
        AND (small_size < large_size OR small_size = large_size AND small_name < large_name)"""
    candidates = pair_join(
        repartition_across_cores(large, "large_name"),
        small,
        ["gram"],
        where=is_candidate,
        growth=8,
    ).selectExpr(
        "large_size + small_size AS sizes",
        """stack(2, large_name, small_name, large_on_left AND small_on_right,
                    small_name, large_name, small_on_left AND large_on_right) AS (left_name, right_name, wanted)""",
    )
    overlap = f"size(array_intersect({trigrams('lower(left_name)')}, {trigrams('lower(right_name)')}))"
    # Deduplicate pairs that joined on several trigrams so that each is verified once.
    pairs = summarize(
        candidates.filter("wanted"), ["left_name", "right_name"], sizes="max(sizes)"
    )
    return pairs.filter(meets_threshold_sql(overlap, "sizes")).selectExpr(
        "left_name", "right_name", f"{overlap} / (sizes - {overlap}) AS jaccard"
    )


def _build_trigram_sets(names: DataFrame) -> DataFrame:
    """Return each name's hashed trigrams ``grams`` (rarest first), their ``size``, and bitmasks ``low`` and ``high``."""
    grams = (
        repartition_across_cores(names, "name")
        .selectExpr("*", f"explode({trigrams('lower(name)')}) AS gram")
        .selectExpr("* EXCEPT (gram)", "xxhash64(gram) AS gram")
    )
    return summarize(
        lookup_join(
            grams,
            stage_for_size_estimate(summarize(grams, ["gram"], uses="count(*)")),
            ["gram"],
        ),
        ["name", "on_left", "on_right"],
        grams="sort_array(collect_list(struct(uses, gram))).gram",
        size="count(*)",
        low="bit_or(if(gram < 0, shiftleft(1L, int(gram & 63)), 0))",
        high="bit_or(if(gram < 0, 0, shiftleft(1L, int(gram & 63))))",
    )
