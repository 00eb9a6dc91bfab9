"""Tests for naive Bayes language identification: parity with unhashed n-gram counts and held-out accuracy."""

import math
import re
import zlib
from collections import Counter
from random import Random
from statistics import mean

import pytest

from routeshift.llm import queries
from routeshift.llm.language_id import (
    NGramFeatures,
    identify_languages,
    train_language_classifier,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import final_plan, make_df


def extract_ngrams(text: str) -> list[str]:
    normalized = " " + re.sub(r"[\W\d_]", " ", text.lower()) + " "
    ngrams = (
        normalized[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(normalized) - size + 1)
    )
    return [ngram for ngram in ngrams if ngram.strip()]


def test_posteriors_match_multinomial_naive_bayes(spark):
    train_rows = [
        ("The other, thing", "en"),
        ("and then", "en"),
        ("Le thé du matin", "fr"),
        ("no label", None),
    ]
    texts = ["thé", "The", "a 1", "ma", "zz"]
    features = NGramFeatures(bits=20)
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(0, *row) for row in train_rows]
    ).repartition(3)
    rows = collect_sorted_by_id(
        identify_languages(
            documents(spark, texts), train_language_classifier(docs, features=features)
        )
    )
    for row, text in zip(rows, texts, strict=True):
        joint_probs = {}
        for lang, prior in (("en", 2 / 3), ("fr", 1 / 3)):
            counts = Counter(
                ngram
                for sample, label in train_rows
                if label == lang
                for ngram in extract_ngrams(sample)
            )
            total = counts.total() + 0.1 * 2**features.bits
            joint_probs[lang] = prior * math.prod(
                (counts[ngram] + 0.1) / total for ngram in extract_ngrams(text)
            )
        assert row.lang_pred == max(joint_probs, key=joint_probs.get)
        assert row.score == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-4
        )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(spark):
    rng = Random(1)
    train_rows = [(0, prose(rng, 200, lang), lang) for lang in ("en", "ru")] + [
        (None, None, "en")
    ]
    classifier = train_language_classifier(
        with_extra_columns(make_df(spark, DOCUMENTS_SCHEMA, train_rows), "number")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 ́",
        prose(rng, 60_000) + prose(rng, 150_000, "ru"),
    ]
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*enumerate(texts), *[(None, "стно")] * 2]),
        "score",
    )
    predictions_df = identify_languages(docs, classifier, keep=["doc_id", "score"])
    rows = collect_sorted_by_id(predictions_df)
    for row, text in zip(rows, texts):
        assert ((row.lang_pred, row.score) == ("und", 0)) != any(
            map(str.isalpha, text or "")
        )
    assert [row.lang_pred for row in rows[-3:]] == ["ru"] * 3
    assert "Exchange" not in final_plan(predictions_df)


def test_ties_break_alphabetically_and_empty_classifier_predicts_undetermined(spark):
    tied_docs = make_df(spark, DOCUMENTS_SCHEMA, [(0, "same", "b"), (1, "same", "a")])
    assert {
        row[1:]
        for row in identify_languages(
            tied_docs, train_language_classifier(tied_docs)
        ).collect()
    } == {("a", 0.5)}
    empty_classifier = train_language_classifier(documents(spark, []))
    assert {
        row[1:] for row in identify_languages(tied_docs, empty_classifier).collect()
    } == {("und", 0.0)}
    assert identify_languages(documents(spark, []), empty_classifier).collect() == []


def test_predictions_do_not_depend_on_language_block_size(spark):
    rng = Random(2)
    train_rows = [(0, prose(rng, 30, lang), lang) for lang in ("en", "en", "fr", "ru")]
    train_df = make_df(
        spark, DOCUMENTS_SCHEMA, [*train_rows, (0, "same", "b"), (0, "same", "a")]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        *(prose(rng, 1, lang) for lang in ("en", "fr", "ru") * 5),
    ]
    test_df = with_extra_columns(documents(spark, texts), "standings")
    single_block, multi_block = (
        collect_sorted_by_id(
            identify_languages(
                test_df,
                train_language_classifier(train_df, block_languages=size),
                keep=test_df.columns,
            )
        )
        for size in (5, 2)
    )
    assert [row[:-1] for row in multi_block] == [row[:-1] for row in single_block]
    assert [row.score for row in multi_block] == pytest.approx(
        [row.score for row in single_block], abs=1e-3
    )
    assert {row.lang_pred for row in multi_block} == {"und", "en", "fr", "ru", "a"}


def test_learns_hundreds_of_rare_labels_and_enforces_max_languages(spark):
    rng = Random(3)
    rows = [(doc_id, prose(rng, 40), f"made-up {doc_id}") for doc_id in range(300)]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    predictions_df = identify_languages(
        docs, train_language_classifier(docs, features=NGramFeatures(bits=12))
    )
    assert [row.lang_pred for row in collect_sorted_by_id(predictions_df)] == [
        label for *_, label in rows
    ]
    with pytest.raises(ValueError, match="over 299 labels"):
        train_language_classifier(docs, max_languages=299)


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    docs = queries.read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = queries.language_predictions(spark, data_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert mean(row.lang_pred == row.lang for row in rows if row.held_out) >= 0.98
