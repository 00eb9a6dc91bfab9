"""Tests for the helpers shared by all corpus operators."""

import platform
import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from routeshift.llm import batches
from routeshift.llm.batches import (
    batch_column,
    sanitize_text_column,
    select_with_results,
)
from routeshift.llm.word_cache import WordCache
from routeshift.llm.words import (
    Words,
    tokenize_alphanumeric,
    tokenize_whitespace,
    to_code_points,
    hash_strings,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_texts,
    with_extra_columns,
    words_of,
)
from tests.support import final_plan


def decode_words(words: Words) -> list[list[str]]:
    return [
        words.vocabulary.take(row.values).to_pylist() for row in words.ids.to_lists()
    ]


def test_whitespace_tokenizer_respects_document_boundaries():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert decode_words(tokenize_whitespace(pa.array(["skipped", *texts])[1:])) == list(
        map(words_of, texts)
    )
    assert decode_words(tokenize_whitespace(pa.array([], pa.string()))) == []


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    texts = random_texts(Random(1), "aBÉж9日 ,—\n", 200)
    assert decode_words(tokenize_alphanumeric(to_code_points(pa.array(texts)))) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]


def test_hashes_do_not_collide_on_anagrams_or_padding():
    strings = list(set(random_texts(Random(2), "ab\0", 5000, longest=12)))
    assert len(set(hash_strings(pa.array(strings)))) == len(strings)


def test_cache_computes_each_word_once_and_stays_correct_on_overflow():
    computed_words = []

    def upper_spy(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return pc.utf8_upper(words)

    large_cache = WordCache()
    small_cache = WordCache(max_bytes=200)
    rng = Random(3)
    for _ in range(20):
        words = pa.array(
            [f"w{word_id}" for word_id in rng.sample(range(60), rng.randrange(30))],
            pa.string(),
        )
        assert (
            large_cache.get(words, upper_spy)
            == small_cache.get(words, pc.utf8_upper)
            == pc.utf8_upper(words)
        )
    assert len(computed_words) == len(set(computed_words))


def describe(texts: pa.Array) -> dict:
    return {"text": texts, "slice_rows": [len(texts)] * len(texts)}


def test_slice_size_is_bounded_and_filter_does_not_reevaluate_udf(spark):
    docs = documents(spark, ["x" * 1000] * 50 + ["y" * 20_000]).coalesce(1)
    result_col = batch_column(
        spark,
        describe,
        "text string, slice_rows long",
        sanitize_text_column("text"),
        slice_bytes=5000,
    )
    filtered_df = select_with_results(docs, ["doc_id"], result_col).filter(
        "slice_rows < 5"
    )
    assert [len(row.text) for row in collect_sorted_by_id(filtered_df)] == [
        1000
    ] * 50 + [20_000]
    assert final_plan(filtered_df).count("ArrowEvalPython") == 1


def test_results_overwrite_conflicting_columns_and_invalid_utf8_is_replaced(spark):
    # The text is deliberately invalid UTF-8.
    docs = with_extra_columns(spark.sql("SELECT string(x'61FF') AS text"), "SLICE_ROWS")
    result_col = batch_column(
        spark, describe, "text string, slice_rows long", sanitize_text_column("text")
    )
    row = select_with_results(
        docs, ["a.b", "results", "SLICE_ROWS"], result_col
    ).first()
    assert row.asDict() == {
        "a.b": "extra",
        "results": "extra",
        "text": "a�",
        "slice_rows": 1,
    }


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only the GNU C library can trim its heap"
)
def test_release_memory_trims_fragmented_heap():
    def get_rss_mb() -> int:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            // 1024
        )

    batches._release_memory()
    buffers = [b"x" * 50_000 for _ in range(2_000)]
    buffers = buffers[49::50]
    rss_before = get_rss_mb()
    batches._release_memory()
    assert rss_before - get_rss_mb() > 50 and len(buffers) == 40
