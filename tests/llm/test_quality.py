"""Test word statistics against SQL, Kneser-Ney against the textbook recursion, and thresholds on synthetic noise."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from routeshift.llm import queries
from routeshift.llm.kneser_ney import NUM_SYMBOLS
from routeshift.llm.prose_model import (
    ProseModel,
    compute_word_shapes,
    assign_word_folds,
)
from routeshift.llm.quality import QualityRules, assess_quality
from routeshift.llm.words import tokenize_whitespace, to_code_points, hash_strings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_gibberish,
    prose,
    run_reference_sql,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df


def extract_ngrams(symbols: Sequence, order: int) -> list[tuple]:
    padded = [None] * (order - 1) + list(symbols) + [None]
    return [tuple(padded[start : start + order]) for start in range(len(symbols) + 1)]


def train_reference_model(
    training_ngrams: list[tuple], order: int
) -> Callable[[tuple], float]:
    counts = {order: Counter(training_ngrams)}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    counts_by_context = defaultdict(list)
    discounts = {}
    for length, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        discounts[length] = [0.0]
        for k in (1, 2, 3):
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] and n[1]
                else 0
            )
            discounts[length].append(estimate if 0 < estimate < k else k / 2)
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    @cache
    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / NUM_SYMBOLS
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(
            discount[min(ngram_count, 3)] for ngram_count in context_counts
        )
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def held_out_perplexities(
    ngrams_by_text: list[list[tuple]], training_mask: list[bool], order: int
) -> np.ndarray:
    """Compute each text's perplexity from its (n-gram, fold) pairs, scoring each with the other fold's model."""
    training_pairs = [
        pair
        for pairs, is_training in zip(ngrams_by_text, training_mask)
        if is_training
        for pair in pairs
    ]
    models = [
        train_reference_model(
            [ngram for ngram, ngram_fold in training_pairs if ngram_fold == fold], order
        )
        for fold in (0, 1)
    ]
    seen_symbols = {ngram[-1] for ngram, _ in training_pairs}
    for context in (ngram[:-1] for ngram, _ in training_pairs[:9]):
        unseen_mass = (NUM_SYMBOLS - len(seen_symbols)) * models[0](
            (*context, "never seen")
        )
        assert sum(
            models[0]((*context, symbol)) for symbol in seen_symbols
        ) + unseen_mass == pytest.approx(1)
    return np.exp(
        [
            mean([-math.log(models[1 - fold](ngram)) for ngram, fold in pairs] or [0])
            for pairs in ngrams_by_text
        ]
    )


@pytest.mark.parametrize(
    ("order", "word_order", "broadcast_entries"), [(2, 3, 2**20), (4, 2, 300)]
)
def test_perplexities_match_two_fold_modified_kneser_ney(
    spark, order, word_order, broadcast_entries
):
    rng = Random(1)
    corpus = {
        "en": [prose(rng, 60) for _ in range(9)]
        + ["", "Aa", "Unseen 42 #! 語\0", prose(rng, 9, "ru")],
        "ru": [prose(rng, 50, "ru")],
        "xx": ["too short to learn from"],
    }
    rows = [
        (text, lang, language_id)
        for language_id, lang in enumerate(corpus, 1)
        for text in corpus[lang]
    ]
    docs = make_df(spark, "text string, lang string, language int", rows).repartition(3)
    prose_model = ProseModel.of(docs, 3, 20, order, word_order)
    expected = {}
    for language_id, texts in enumerate(corpus.values(), 1):
        ngrams_by_model = defaultdict(list)
        for text in texts:
            words = tokenize_whitespace(pa.array([text]))
            hashes, vocabulary = (
                hash_strings(words.vocabulary),
                words.vocabulary.to_pylist(),
            )
            is_oov = np.isnan(prose_model.ranks(hashes, np.array([language_id])))
            word_shapes = compute_word_shapes(to_code_points(words.vocabulary))
            symbols = [
                word_shapes[word_id] if is_oov[word_id] else vocabulary[word_id]
                for word_id in words.ids.values
            ]
            folds = assign_word_folds(words.ids.translate(hashes)).tolist()
            ngrams_by_model["spelling", order].append(
                [
                    (ngram, fold)
                    for word, fold in zip(words_of(text), folds)
                    for ngram in extract_ngrams(word, order)
                ]
            )
            for n in (word_order, 1):
                ngrams_by_model["words", n].append(
                    list(zip(extract_ngrams(symbols, n), folds + (folds[-1:] or [0])))
                )
        training_mask = [len(words_of(text)) >= 50 for text in texts]
        char_ppl, word_ppl, unigram_ppl = (
            held_out_perplexities(ngrams, training_mask, n)
            for (_, n), ngrams in ngrams_by_model.items()
        )
        expected |= dict(zip(texts, zip(char_ppl, word_ppl, word_ppl / unigram_ppl)))
    rules = QualityRules(order=order, word_order=word_order, vocabulary=20)
    for row in assess_quality(
        docs, rules, keep=["text"], broadcast_entries=broadcast_entries
    ).collect():
        assert (row.perplexity, row.word_perplexity, row.disorder) == pytest.approx(
            expected.pop(row.text), rel=1e-5
        )
    assert not expected


@pytest.fixture(scope="module")
def mixed(spark):
    """Return prose (in two languages and with a null label), synthetic noise and edge cases, tagged by ``source``."""
    rng = Random(2)
    rows = [
        (prose(rng, 80, lang or "ru"), lang, "prose")
        for lang in ("en", "fr", None, None)
        for _ in range(30)
    ]
    unique_words = [f"w{i}" for i in range(60)]
    rows += [
        (prose(rng, 150_000), "en", "prose"),
        (prose(rng, 80).replace(" ", " | "), "en", "noise"),
        (
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz<>    ", k=700)),
            "en",
            "noise",
        ),
        (" ".join("z" * length for length in range(200, 252)), "en", "monotony"),
        *[(prose(rng, 80).replace(" ", "## "), "xx", "no model")] * 10,
        *[(" ".join(unique_words[:45] + unique_words[:15]), "zz", "half repeated")]
        * 10,
        (prose(rng, 80, "fr"), "rare", "prose"),
        (generate_gibberish(rng, 80), "rare", "noise"),
        (" ".join(unique_words[:44] + unique_words[:16]), "zz", "odd"),
        *((text, "en", "odd") for text in EDGE_CASE_TEXTS),
    ]
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def verdicts(mixed):
    return collect_sorted_by_id(assess_quality(mixed, keep=["doc_id", "source"]))


def test_word_statistics_match_reference_sql(mixed, verdicts):
    assert_same_rows(
        [(row.doc_id, *row[2:8]) for row in verdicts],
        run_reference_sql("word_statistics", mixed),
    )
    assert {row.source for row in verdicts if row.base_failed} == {"odd"}


def test_enforces_min_and_max_perplexity_per_language(verdicts):
    rows_by_source = defaultdict(list)
    for row in verdicts:
        rows_by_source[row.source].append(row)
    assert [
        row
        for row in verdicts
        if row.kept != (row.source in ("prose", "half repeated"))
    ] == []
    assert all(row.perplexity > row.max_perplexity for row in rows_by_source["noise"])
    assert all(
        row.perplexity < row.min_perplexity for row in rows_by_source["monotony"]
    )
    assert [row.max_perplexity for row in rows_by_source["no model"]] == [None] * 10
    assert len({row.max_perplexity for row in rows_by_source["prose"]}) == 3


@pytest.mark.parametrize(
    ("n_texts", "endings"),
    [
        (1, [""]),
        (100, [""]),
        (1, [""] * 500),
        (1, [" " + "e" * length for length in range(100)]),
    ],
    ids=["one row", "a third", "mostly copies", "near copies"],
)
def test_rejects_alphabetic_noise_regardless_of_frequency(spark, n_texts, endings):
    rng = Random(4)
    clean_texts = [prose(rng, 150) for _ in range(200)] + [prose(rng, 60)] * 10
    noise_texts = [
        text + ending
        for text in [generate_gibberish(rng, 150) for _ in range(n_texts)]
        for ending in endings
    ]
    rows = collect_sorted_by_id(
        assess_quality(documents(spark, clean_texts + noise_texts))
    )
    assert [row.kept for row in rows] == [True] * len(clean_texts) + [False] * len(
        noise_texts
    )
    assert all(row.perplexity > row.max_perplexity for row in rows[len(clean_texts) :])


def test_results_are_independent_of_broadcast_limit_and_extra_columns(mixed, verdicts):
    docs = with_extra_columns(
        mixed.repartition(3), "kept", "perplexity", "plain", "score"
    )
    assert_same_rows(
        assess_quality(docs, keep=["doc_id", "source", "kept"], broadcast_entries=1),
        verdicts,
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, prose(Random(3), 60), "en")] * 2 + [(None, None)],
    )
    assert_same_rows(
        assess_quality(docs).select("doc_id", "kept"),
        [(None, True)] * 2 + [(None, False)],
    )
    with pytest.raises(ValueError, match="more than 0"):
        assess_quality(docs, max_languages=0)
    assert assess_quality(documents(spark, [])).count() == 0


def test_filter_matches_quality_labels_and_rejects_corrupted_texts(
    spark, data_dir, tmp_path
):
    docs = queries.read_table(spark, data_dir, "documents")
    rng = Random(5)
    english_samples = [
        row.text.split()
        for row in docs.filter("lang = 'en' AND n_chars > 600").collect()[:40]
    ]
    # Generate corrupted texts to inject into the corpus.
    synthetic_rows = [
        (" ".join(rng.sample(words, len(words))), "en", "shuffled")
        for words in english_samples[:20]
    ]
    ascii_to_cjk = {
        code_point: 0x4E00 + code_point for code_point in range(ord("a"), ord("z") + 1)
    }
    synthetic_rows += [
        (" ".join(words).translate(ascii_to_cjk), "en", "other script")
        for words in english_samples[20:]
    ]
    synthetic_rows += [
        (generate_gibberish(rng, 150), label, f"noise as {label}")
        for label in (None, "own")
        for _ in range(20)
    ]
    synthetic_rows += [
        (" ".join(words), None, "merely unlabelled")
        for words in english_samples
        if "#" not in "".join(words)
    ]
    synthetic_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(-i, *row) for i, row in enumerate(synthetic_rows, 1)]
    )
    docs.union(synthetic_df).write.parquet(f"{tmp_path}/documents.parquet")
    scored_df = queries.perplexity_quality(spark, str(tmp_path)).filter(
        "NOT base_failed"
    )
    kept_by_id = {row.doc_id: row.kept for row in scored_df.collect()}
    label_by_id = {
        row.doc_id: row.quality
        for row in queries.read_table(spark, data_dir, "labels").collect()
    }
    label_by_id |= dict(synthetic_df.select("doc_id", "source").collect())
    pass_rates = {
        label: mean(
            kept_by_id[doc_id]
            for doc_id in kept_by_id
            if label_by_id.get(doc_id) == label
        )
        for label in set(label_by_id.values())
    }
    assert pass_rates.pop(1) >= 0.99 and pass_rates.pop("merely unlabelled") >= 0.9
    assert max(pass_rates.values()) <= 0.1, pass_rates
