"""Tests for spaced-seed contamination detection against a brute-force alignment search."""

import re
from itertools import combinations, groupby
from random import Random

import pytest

from routeshift.llm import decontamination, queries
from routeshift.llm.decontamination import (
    BenchmarkIndex,
    OverlapRule,
    find_overlaps,
    flag_contamination,
)
from routeshift.session import temporary_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import NO_BROADCAST, assert_same_rows, make_df

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = (
    "Which of these seven rivers flows through more capital cities than any other?"
)


def words_in(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_overlaps(
    texts: list[str], items: list[str], rule: OverlapRule
) -> list[tuple]:
    overlaps = []
    for item_id, item in enumerate(map(words_in, items)):
        length = min(len(item), rule.window)
        tolerance = rule.tolerance(length)
        for doc_id, words in enumerate(map(words_in, texts) if length else ()):
            starts = [
                start
                for start in range(len(words) - length + 1)
                for offset in range(len(item) - length + 1)
                if sum(map(str.__ne__, words[start : start + length], item[offset:]))
                <= tolerance
            ]
            is_conclusive = length >= rule.conclusive_words or 2 * length >= len(words)
            overlaps += (
                [(doc_id, item_id, starts[0], starts[-1] + length - 1, is_conclusive)]
                if starts
                else []
            )
    return overlaps


def test_matches_with_any_three_substitutions_but_not_four(spark):
    def substitute_words(positions: tuple[int, ...]) -> str:
        return " ".join(
            "swapped" if i in positions else word.upper()
            for i, word in enumerate(words_in(QUESTION))
        )

    matches, non_matches = (
        [substitute_words(positions) for positions in combinations(range(13), count)]
        for count in (3, 4)
    )
    flags = collect_sorted_by_id(
        flag_contamination(
            documents(spark, matches + non_matches),
            make_df(spark, ITEMS_SCHEMA, [(7, QUESTION)]),
        )
    )
    contaminated = (True, 1, 7, 0, 12, 0)
    clean = (False, 0, None, None, None, 0)
    assert [row[1:] for row in flags] == [contaminated] * len(matches) + [clean] * len(
        non_matches
    )


@pytest.mark.parametrize(
    ("rule", "filter_blocks"),
    [(OverlapRule(), 2**22), (OverlapRule(8, 1, 4, ("1111", "11011")), 1)],
)
def test_overlaps_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, rule, filter_blocks
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BLOCKS", filter_blocks)
    rng = Random(1)
    texts = [
        " ".join(rng.choices(["a", "B,", "é."], [6, 3, 1], k=rng.randrange(45)))
        for _ in range(120)
    ]
    items = [
        " ".join(rng.choices("abé", [6, 3, 1], k=length)) for length in [*range(16), 30]
    ]
    expected = brute_force_overlaps(texts, items, rule)
    assert 100 < len(expected) < 1500
    with temporary_settings(spark, NO_BROADCAST):
        assert_same_rows(
            find_overlaps(
                documents(spark, texts),
                make_df(spark, ITEMS_SCHEMA, enumerate(items)),
                rule,
            ),
            expected,
        )


def test_overlaps_match_brute_force_when_items_share_instructions(spark):
    rng = Random(3)
    instructions = [words_in(QUESTION)[:9], [f"rule{i}" for i in range(14)]]

    def sample_words(n_words: int) -> list[str]:
        return rng.choices(
            [f"w{rank}" for rank in range(60)],
            [1 / rank for rank in range(4, 64)],
            k=n_words,
        )

    def generate_text() -> str:
        words = (
            sample_words(rng.randrange(2)) + rng.choice(instructions) + sample_words(5)
        )
        if rng.random() < 0.2:
            words[rng.randrange(len(words))] = "swapped"
        return " ".join(words)

    texts = [generate_text() for _ in range(40)]
    items = [generate_text() for _ in range(900)]
    expected = brute_force_overlaps(texts, items, OverlapRule())
    index = BenchmarkIndex(make_df(spark, ITEMS_SCHEMA, enumerate(items)))
    assert index._probes.filter("extensions > 1").count() > 0
    assert_same_rows(index.overlaps(documents(spark, texts)), expected)
    overlaps_by_doc = (
        list(zip(*group))
        for _, group in groupby(sorted(expected), lambda overlap: overlap[0])
    )
    assert_same_rows(
        index.flags(documents(spark, texts)).filter("contaminated"),
        [
            (doc_ids[0], True, len(doc_ids), min(item_ids), min(starts), max(ends), 0)
            for doc_ids, item_ids, starts, ends, _ in overlaps_by_doc
        ],
    )


def test_comparisons_per_document_are_bounded_with_shared_instruction(spark):
    def build_texts_df(id_col: str):
        unique_words_expr = f"array_join(transform(sequence(1, 9), at -> hex(hash('{id_col}', id, at))), ' ')"
        text_expr = (
            f"'{QUESTION} Give just one letter. ' || {unique_words_expr} AS text"
        )
        return spark.range(1000).selectExpr(f"id AS {id_col}", text_expr)

    index = BenchmarkIndex(build_texts_df("item_id"))
    assert index.hits(build_texts_df("doc_id")).count() < 60 * 1000
    assert_same_rows(
        index.flags(build_texts_df("doc_id")).drop("doc_id").distinct(),
        [(True, 1000, 0, 0, 19, 0)],
    )


def test_detects_short_items_and_unsegmented_scripts(spark):
    chinese_item = "下列哪一条河流流经的首都比其他任何河流都多"
    short_item = "Who painted the Arnolfini Portrait?"
    texts = [
        chinese_item,
        f"请问{chinese_item.replace('首都', '城市')}呢",
        short_item,
        f"I asked: {short_item} Nobody here knew the answer.",
    ]
    texts += [
        "Paris",
        "We spent a week in Paris.",
        "Who painted the other portrait?",
        "河流很长",
    ]
    items = make_df(spark, ITEMS_SCHEMA, enumerate([chinese_item, short_item, "Paris"]))
    flags = collect_sorted_by_id(flag_contamination(documents(spark, texts), items))
    expected = [(True, 0)] * 2 + [(True, 1)] * 3 + [(False, 1)] + [(False, 0)] * 2
    assert [(row.contaminated, row.n_short_items) for row in flags] == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("111111",))


def test_handles_edge_case_documents_and_items(spark):
    halves = QUESTION[:35], QUESTION[35:]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *halves]),
        (99, f"{prose(Random(2), 200_000)} {QUESTION}"),
        *[(None, QUESTION)] * 2,
    ]
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "item_id", "seed", "contaminated"
    )
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    flags = collect_sorted_by_id(
        flag_contamination(
            docs, with_extra_columns(make_df(spark, ITEMS_SCHEMA, items), "doc_id")
        )
    )
    assert len(flags) == len(rows)
    assert [tuple(row) for row in flags if row.contaminated] == [
        (5, True, 1, 4, 0, 1, 1),
        (99, True, 2, 1, 200_000, 200_012, 0),
        *[(None, True, 2, 1, 0, 12, 0)] * 2,
    ]


def test_handles_empty_inputs(spark):
    assert (
        not flag_contamination(
            documents(spark, [QUESTION]), make_df(spark, ITEMS_SCHEMA, [])
        )
        .first()
        .contaminated
    )
    assert (
        flag_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        ).collect()
        == []
    )


def test_flags_sample_documents_containing_a_benchmark_item(spark, data_dir):
    docs, items = (
        queries.read_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    passages = [" ".join(words_in(item.text)) for item in items]
    normalized_texts = {doc.doc_id: " ".join(words_in(doc.text)) for doc in docs}
    expected = [
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in normalized_texts.items()
    ]
    assert any(flag for _, flag in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
