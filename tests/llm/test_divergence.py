"""Tests for the source audit against a dense SQL reference, and the pattern tree against brute-force pair counts."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np

from routeshift.llm import queries
from routeshift.llm.divergence import AuditSettings, audit_sources
from routeshift.llm.pattern_tree import PatternTree
from routeshift.llm.ragged import Ragged
from routeshift.session import temporary_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_reference_sql,
    with_extra_columns,
)
from tests.support import NO_BROADCAST, assert_same_rows, make_df


def test_pattern_tree_shares_prefixes_and_counts_weighted_pairs():
    rng = Random(1)
    rows = [sorted(rng.sample(range(7), rng.randrange(6))) for _ in range(300)]
    weights = np.array([rng.randint(1, 9) for _ in rows])
    tree = PatternTree.of(Ragged.of_lists(rows, np.int32), weights)
    expected = Counter()
    actual = Counter()
    for row, weight in zip(rows, weights):
        expected.update(dict.fromkeys(combinations(row, 2), weight))
    for ancestor, descendant, support in (
        pair for batch in tree.pairs() for pair in zip(*batch)
    ):
        actual[ancestor, descendant] += support
    assert actual == expected
    assert len(tree.item) == len(
        {tuple(row[: end + 1]) for row in rows for end in range(len(row))}
    )


def test_audit_matches_hand_computed_example(spark):
    rows = [
        (0, "Up, up-UP! down", "en", "a"),
        (1, "down3down", "en", "b"),
        (2, "42", "en", "c"),
    ]
    report = audit_sources(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        AuditSettings(min_documents=1, smoothing=1, scale=12),
    )
    # The scaled shares of ("up", "down") are (9, 5) in a, (4, 10) in b, and (7, 7) in c and the language overall.
    pairs = [
        ("a", "b", 10, 1),
        ("a", "c", 4, 2),
        ("b", "a", 10, 1),
        ("b", "c", 6, 2),
        ("c", "b", 6, 1),
    ]
    expected = [("pair", *pair) for pair in [*pairs, ("c", "a", 4, 2)]]
    expected += [("term", "a", "up", 2, 1), ("term", "b", "down", 3, 1)]
    assert_same_rows(report.select("part", "source", "item", "value", "rank"), expected)


def test_edge_case_rows_match_reference_sql_without_broadcast(spark):
    rng = Random(2)
    sources = ["hot"] * 6 + ["b", "é", "Z", "", None]
    rows = [
        (doc_id, prose(rng, 60, lang), lang, rng.choice(sources))
        for doc_id in range(300)
        for lang in ("en", "ru")
    ]
    rows += [
        (None, text, None, source)
        for text in EDGE_CASE_TEXTS
        for source in ("twin", "other twin", None)
    ] * 11
    rows += [
        (1, "", "en", "silent"),
        (2, "rare", "xx", "a"),
        (3, None, "xx", "b"),
        (4, "alone", "yy", "a"),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    with temporary_settings(spark, NO_BROADCAST):
        report = audit_sources(
            with_extra_columns(docs, "term", "n", "rank", "number").repartition(7)
        ).collect()
    assert_same_rows(report, run_reference_sql("source_divergence", docs))
    assert ("xx", "a", "pair", "b", 0, 1) in report and (
        "",
        "twin",
        "pair",
        "other twin",
        0,
        2,
    ) in report


def test_shares_are_exact_beyond_64_bits(spark):
    term_count = 7 * 10**12 + 1
    total_count = 9 * 10**13
    share_df = (
        spark.range(1)
        .selectExpr("1000L AS terms")
        .selectExpr(AuditSettings().share(f"{term_count}L", f"{total_count}L"))
    )
    assert share_df.first()[0] == 1 + 10**9 * (term_count + 5) // (total_count + 5000)


def test_empty_input_returns_empty_report(spark):
    assert audit_sources(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, data_dir):
    report = queries.source_divergence(spark, data_dir)
    assert report.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(
        report,
        run_reference_sql(
            "source_divergence", queries.read_table(spark, data_dir, "documents")
        ),
    )
