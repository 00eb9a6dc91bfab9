"""Measure vocabulary divergence between a corpus's sources and find each source's most overrepresented terms.

The L1 distance between two sources is the sum of ``|p - q|`` over all terms, where ``p`` and ``q`` are the term's
smoothed relative frequencies (*shares*). Counts are sparse, and a term absent from a source gets that source's minimum
share, its *floor*. With floors ``y`` and ``z``::

    |p - q| = |p - z| + |y - q| - |y - z| + correction

The first three components are computed from each source's share histogram. The correction is zero unless both sources
contain the term. It is summed over a frequent-pattern tree of term rows, so terms with equal counts reuse the work.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from routeshift.llm.batches import (
    LARGE_SLICE_BYTES,
    Columns,
    map_slices,
    sanitize_text_column,
)
from routeshift.llm.pattern_tree import PatternTree
from routeshift.llm.ragged import Ragged, find_run_starts
from routeshift.llm.words import dictionary_encode_runs
from routeshift.primitives.groups import over, summarize
from routeshift.primitives.joins import lookup_join
from routeshift.primitives.skew import pair_join
from routeshift.workspace import stage

# During term counting, each source is identified by a 64-bit hash of its name.
_GROUP_KEYS = ["lang", "source"]
_SOURCE_COUNT_DTYPE = np.dtype([("source", "<i8"), ("n", "<i8")])


@dataclass(frozen=True)
class AuditSettings:
    """Settings for computing and reporting term shares.

    Attributes:
        min_documents: Minimum document frequency for a term to be included in a language's vocabulary.
        smoothing: Pseudocount added to every vocabulary term.
        scale: Fixed-point scale for shares, which are rounded down and incremented by one. Keeps all sums exact.
        top_terms: Number of most overrepresented terms to report per source.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 10**9
    top_terms: int = 50

    def __post_init__(self) -> None:
        if min(self.smoothing, self.scale) < 1:
            raise ValueError("smoothing and scale must be positive")

    def share(self, count_expr: str, total_expr: str) -> str:
        """Build SQL for a smoothed share over a vocabulary of size ``terms``. The product can exceed 64 bits."""
        scaled_count = (
            f"CAST({count_expr} + {self.smoothing} AS decimal(19)) * {self.scale}BD"
        )
        return f"(1 + {scaled_count} DIV greatest({total_expr} + {self.smoothing} * terms, 1))"


def _pack_source_counts(
    keys: np.ndarray, sources: pa.Array, counts: np.ndarray
) -> pa.Array:
    """Pack per-source counts into one binary value per term.

    ``keys`` must be sorted ascending, with the term ID in the high 32 bits and an index into ``sources`` in the low 32.
    """
    records = np.rec.fromarrays(
        [sources.to_numpy()[keys & 2**32 - 1], counts], _SOURCE_COUNT_DTYPE
    )
    return Ragged(
        records, np.append(find_run_starts(keys >> 32), len(keys))
    ).to_binary()


def _count_terms(slices: Iterator[Sequence[pa.Array]]) -> Iterator[Columns]:
    """Yield each term's document frequency and per-source counts for every slice and language."""
    for texts, langs, sources in slices:
        for lang in langs.unique():
            in_lang = pc.equal(langs, lang)
            data = Ragged.of_bytes(pc.ascii_lower(texts.filter(in_lang)))
            encoded_sources = sources.filter(in_lang).dictionary_encode()
            in_term = (data.values >= 0x80) | (
                (data.values >= ord("a")) & (data.values <= ord("z"))
            )
            terms, term_ids = dictionary_encode_runs(data, in_term)[:2]
            term_bits = term_ids.values.astype(np.int64) << 32
            row_ids = term_ids.owners
            term_doc_keys = np.sort(term_bits | row_ids)
            keys, counts = np.unique(
                term_bits | encoded_sources.indices.to_numpy()[row_ids],
                return_counts=True,
            )
            yield {
                "term": terms.view(pa.string()),
                "lang": pa.repeat(lang, len(terms)),
                "documents": np.bincount(
                    term_doc_keys[find_run_starts(term_doc_keys)] >> 32
                ),
                "uses": _pack_source_counts(keys, encoded_sources.dictionary, counts),
            }


def _sum_term_counts(
    terms: pa.Array, langs: pa.Array, doc_counts: pa.Array, packed_counts: pa.Array
) -> list[pa.Array]:
    """Aggregate sorted :func:`_count_terms` output into one row per term and language."""
    same_as_previous = pc.and_(
        pc.equal(terms[1:], terms[:-1]), pc.equal(langs[1:], langs[:-1])
    )
    is_start = np.append(True, ~same_as_previous.to_numpy(zero_copy_only=False))
    starts = np.flatnonzero(is_start)
    records = Ragged.of_bytes(packed_counts, _SOURCE_COUNT_DTYPE)
    encoded_sources = pa.array(records.values["source"]).dictionary_encode()
    keys, key_idx = np.unique(
        np.cumsum(is_start)[records.owners] << 32 | encoded_sources.indices.to_numpy(),
        return_inverse=True,
    )
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_idx, records.values["n"])
    doc_totals = pa.array(np.add.reduceat(doc_counts.to_numpy(), starts))
    return [
        terms.take(starts),
        langs.take(starts),
        doc_totals,
        _pack_source_counts(keys, encoded_sources.dictionary, totals).cast(
            packed_counts.type
        ),
    ]


def _filter_frequent_terms(
    min_documents: int, slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Columns]:
    """Aggregate a sorted partition in one pass and keep terms that occur in at least ``min_documents`` documents.

    The last term of each slice is buffered because it may continue in the next slice.
    """

    def filter_and_unpack(columns: Sequence[pa.Array]) -> Columns:
        terms, langs, _, packed_counts = (
            values.filter(pc.greater_equal(columns[2], min_documents))
            for values in columns
        )
        records = Ragged.of_bytes(packed_counts, _SOURCE_COUNT_DTYPE)
        counts = {name: records.values[name] for name in _SOURCE_COUNT_DTYPE.names}
        return {
            "lang": langs.take(records.owners),
            "term": terms.take(records.owners),
        } | counts

    pending_row = None
    for columns in slices:
        aggregated = _sum_term_counts(
            *(
                map(pa.concat_arrays, zip(pending_row, columns))
                if pending_row
                else columns
            )
        )
        pending_row = [values[-1:] for values in aggregated]
        yield filter_and_unpack([values[:-1] for values in aggregated])
    if pending_row:
        yield filter_and_unpack(pending_row)


def _count_frequent_terms(corpus: DataFrame, settings: AuditSettings) -> DataFrame:
    """Return the non-zero count ``n`` of each vocabulary ``term`` per group.

    A term's per-source counts are shuffled as a single binary value.
    """
    schema = "term string, lang string, documents long, uses binary"
    partial_counts = map_slices(
        corpus.select("text", *_GROUP_KEYS),
        _count_terms,
        schema,
        slice_bytes=4 * LARGE_SLICE_BYTES,
    )
    return map_slices(
        partial_counts.repartition("term", "lang").sortWithinPartitions("term", "lang"),
        partial(_filter_frequent_terms, settings.min_documents),
        "lang string, term string, source long, n long",
        slice_bytes=LARGE_SLICE_BYTES,
    )


def _compute_group_stats(
    corpus: DataFrame, counts: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Compute each group's totals, ``floor`` and ``number``. Small sources sort first, as their counts vary least."""
    totals = summarize(counts, _GROUP_KEYS, used="sum(n)")
    groups = lookup_join(
        corpus.select(*_GROUP_KEYS, "name").distinct(),
        totals,
        _GROUP_KEYS,
        "left",
        growth=None,
    )
    lang_stats = summarize(
        summarize(counts, ["lang", "term"], n="sum(n)"),
        ["lang"],
        kept="count(*)",
        lang_total="sum(n)",
    )
    return (
        lookup_join(groups, lang_stats, ["lang"], "left", growth=None)
        .selectExpr(
            "* EXCEPT (kept, used)", "nvl(kept, 0) AS terms", "nvl(used, 0) AS total"
        )
        .orderBy("lang", "total", "name")
        .selectExpr(
            "*",
            f"{settings.share('0', 'total')} AS floor",
            "monotonically_increasing_id() AS number",
        )
    )


def _compute_pair_corrections(
    slices: Iterator[Sequence[pa.Array]],
) -> Iterator[Columns]:
    for paths, multiplicities in slices:
        entries = np.column_stack(
            [field.to_numpy() for field in paths.flatten().flatten()]
        )
        encoded_entries = (
            Ragged.of_lengths(entries.ravel(), np.full(len(entries), 3))
            .to_binary()
            .dictionary_encode()
        )
        group_ids, shares, floors = (
            Ragged.of_bytes(encoded_entries.dictionary, np.int64)
            .values.reshape(-1, 3)
            .T
        )
        encoded_paths = Ragged.of_lengths(
            encoded_entries.indices.to_numpy(), paths.value_lengths().to_numpy()
        )
        unique_ids, group_idx = np.unique(group_ids, return_inverse=True)
        for ancestor, descendant, support in PatternTree.of(
            encoded_paths, multiplicities.to_numpy()
        ).pairs():
            p = shares[ancestor]
            y = floors[ancestor]
            q = shares[descendant]
            z = floors[descendant]
            pairs, pair_idx = np.unique(
                group_idx[ancestor] * len(unique_ids) + group_idx[descendant],
                return_inverse=True,
            )
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(
                sums,
                pair_idx,
                support * (abs(p - q) - abs(p - z) - abs(y - q) + abs(y - z)),
            )
            yield {
                "first": unique_ids[pairs // len(unique_ids)],
                "second": unique_ids[pairs % len(unique_ids)],
                "value": sums,
            }


def _aggregate_corrections(term_rows: DataFrame) -> DataFrame:
    """Compute partial correction sums for each source pair.

    Sorting co-locates paths with a common prefix in one tree and splits hot prefixes across several trees.
    """
    paths = summarize(term_rows, ["path"], multiplicity="count(*)").orderBy("path")
    return map_slices(
        paths,
        _compute_pair_corrections,
        "first long, second long, value long",
        slice_bytes=LARGE_SLICE_BYTES,
    )


def _compute_baseline_distances(
    shares: DataFrame, groups: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Compute the components of each source pair's distance that do not depend on common terms.

    No floor exceeds the uniform-distribution share, so all of a source's larger shares go into a single histogram
    bin. A source with fewer tokens than the language's vocabulary size therefore has only two bins.
    """
    binned_shares = shares.selectExpr(
        "*", f"least(share, {settings.share('0', '0')}) AS bar"
    )
    observed_bins = summarize(
        binned_shares,
        ["lang", "number", "floor", "bar"],
        mass="sum(share)",
        size="count(*)",
    )
    # Initialize every term at the floor; each observed bin then replaces that contribution for its own terms.
    floor_bins = groups.selectExpr(
        "lang",
        "number",
        "floor",
        "terms * floor AS mass",
        "terms AS size",
        "true AS start",
    )
    histograms = observed_bins.selectExpr(
        "* EXCEPT (bar)", "false AS start"
    ).unionByName(floor_bins)
    other_groups = groups.selectExpr("lang", "number AS other", "floor AS other_floor")
    pairs = pair_join(
        histograms,
        other_groups,
        ["lang"],
        where="if(start, number < other, number != other)",
    )
    return pairs.selectExpr(
        "least(number, other) AS first",
        "greatest(number, other) AS second",
        "abs(mass - size * other_floor) - if(start, 0, size * abs(floor - other_floor)) AS value",
    )


def audit_sources(
    docs: DataFrame,
    settings: AuditSettings = AuditSettings(),
    *,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Rank source distances and overrepresented terms for each ``lang`` and ``source`` group, using exact integers.

    Where ``part`` is ``pair``, ``item`` is another source in the same language and ``value`` is their distance, from 0
    to about twice the scale. Where ``part`` is ``term``, the items are the source's terms whose shares most exceed
    their language-wide shares, and ``value`` is the difference. ``rank`` starts at 1 and orders by descending value,
    with ties broken by the byte order of ``item``.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Null texts, languages and sources
    are treated as empty strings, and rows are not deduplicated. A group with no terms has a uniform distribution, and
    all distances are 0 in a language with an empty vocabulary. Empty input produces no rows. Texts are read once and
    never shuffled.
    """
    sanitized = docs.select(
        sanitize_text_column(text).alias("text"),
        sanitize_text_column(lang).alias("lang"),
        sanitize_text_column(source).alias("name"),
    )
    corpus = sanitized.selectExpr("*", "xxhash64(name) AS source")
    counts = stage(_count_frequent_terms(corpus, settings), "term-counts")
    groups = stage(_compute_group_stats(corpus, counts, settings), "groups")
    shares = lookup_join(counts, groups, _GROUP_KEYS).selectExpr(
        "*", f"{settings.share('n', 'total')} AS share"
    )
    # The collected list is bounded: at most one entry per source in the term's language.
    term_paths = summarize(
        shares,
        ["lang", "term", "terms", "lang_total"],
        path="sort_array(collect_list(struct(number, share, floor)))",
        overall=settings.share("sum(n)", "lang_total"),
    )
    term_rows = stage(term_paths.select("term", "path", "overall"), "term-rows")

    components = _compute_baseline_distances(shares, groups, settings).union(
        _aggregate_corrections(term_rows.filter("size(path) > 1"))
    )
    distances = summarize(
        components, ["first", "second"], value="sum(value)"
    ).selectExpr("stack(2, first, second, second, first) AS (number, other)", "value")
    pairs = lookup_join(
        distances, groups.selectExpr("number AS other", "name AS item"), ["other"]
    )
    overrepresented = term_rows.selectExpr(
        "term AS item", "overall", "inline(path)"
    ).filter("share > overall")

    def rank_items(part: str, items: DataFrame, value_expr: str) -> DataFrame:
        scored_items = items.selectExpr(
            "number", f"'{part}' AS part", "item", f"{value_expr} AS value"
        )
        return scored_items.selectExpr(
            "*", f"row_number() {over(['number'], ['-value', 'item'])} AS rank"
        )

    top_terms = rank_items("term", overrepresented, "share - overall").filter(
        f"rank <= {settings.top_terms}"
    )
    report = lookup_join(
        rank_items("pair", pairs, "value").union(top_terms), groups, ["number"]
    )
    return report.selectExpr("lang", "name AS source", "part", "item", "value", "rank")
