"""Test each pipeline stage on synthetic documents and edge cases, and the pipeline end to end."""

import re
from dataclasses import replace
from random import Random

import pytest

import corpus_pipeline
from routeshift.llm import queries
from routeshift.llm.piece_codec import decode_pieces
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_gibberish,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df

_RANDOM = Random(1)
PASSAGE = prose(_RANDOM, 30)
ORIGINAL = prose(_RANDOM, 3000)
# The ``source`` column labels the test case that each synthetic document covers.
ROWS = [
    *(
        (doc_id, prose(_RANDOM, 90, lang), lang, "clean")
        for doc_id, lang in enumerate(["en", "fr"] * 20)
    ),
    (100, ORIGINAL, "en", "clean"),
    (100, ORIGINAL, "en", "clean"),
    (101, ORIGINAL + " and", "en", "copy"),
    (None, ORIGINAL, "en", "copy"),
    (None, prose(_RANDOM, 90), None, None),
    (102, prose(_RANDOM, 100_000), "en", "clean"),
    (0, f"{prose(_RANDOM, 50)} {PASSAGE} {prose(_RANDOM, 50)}", "en", "leak"),
    (103, prose(_RANDOM, 90).replace(" ", "### "), "en", "junk"),
    (104, " ".join(map(str, range(1000, 1090))), "xx", "digits"),
    (105, None, "en", "blank"),
    (106, "", "en", "blank copy"),
]
DROPPED_BY_STAGE = {
    "quality_rules": {"junk", "digits", "blank", "blank copy"},
    "language_id": {"digits", "blank", "blank copy"},
    "simhash_near_dedup": {"copy", "blank copy"},
    "benchmark_decontamination": {"leak"},
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    make_df(spark, DOCUMENTS_SCHEMA, ROWS).write.parquet(
        f"{directory}/documents.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, PASSAGE)]).write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


@pytest.mark.parametrize("name", DROPPED_BY_STAGE)
def test_stage_drops_expected_rows_and_preserves_columns(spark, corpus_dir, name):
    conflicting_columns = (
        "kept",
        "score",
        "lang_pred",
        "fingerprint",
        "component_id",
        "item_id",
    )
    docs = with_extra_columns(
        queries.read_table(spark, corpus_dir, "documents"), *conflicting_columns
    )
    expected = [
        row for row in docs.collect() if row.source not in DROPPED_BY_STAGE[name]
    ]
    result_df = STAGES[name](spark, docs, corpus_dir)
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df, set(expected) if name == "simhash_near_dedup" else expected
    )


@pytest.mark.parametrize("label", [None, "en"])
def test_drops_long_texts_in_unknown_languages(spark, corpus_dir, label):
    rng = Random(2)
    clean_rows = [(prose(rng, 90, lang), lang) for lang in ["en", "fr"] * 100] + [
        (prose(rng, 90), None)
    ]
    unknown_rows = [
        (text, label)
        for _ in range(5)
        for text in (generate_gibberish(rng, 90), prose(rng, 90, "ru"))
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(clean_rows + unknown_rows)],
    )
    filtered_df = corpus_pipeline.filter_language(spark, docs, corpus_dir)
    assert_same_rows(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id in range(len(clean_rows))]
    )


def test_encode_stage_encodes_every_row(spark, corpus_dir):
    docs = with_extra_columns(
        queries.read_table(spark, corpus_dir, "documents"), "ids", "n_tokens"
    )
    encoded_df = corpus_pipeline.encode(spark, docs, corpus_dir).selectExpr(
        "doc_id", "n_tokens > 0", "parity AND round_trip"
    )
    assert_same_rows(
        encoded_df, [(doc_id, bool(text), True) for doc_id, text, *_ in ROWS]
    )


def test_encode_stage_allows_missing_source_and_fails_on_normalizer_mismatch(
    spark, corpus_dir, monkeypatch
):
    docs = documents(spark, ["Hello world"]).drop("source")
    assert corpus_pipeline.encode(spark, docs, corpus_dir).first().parity
    broken_model = replace(queries.load_piece_model(), add_dummy_prefix=False)
    monkeypatch.setattr(corpus_pipeline, "load_piece_model", lambda: broken_model)
    with pytest.raises(Exception, match="No parity"):
        corpus_pipeline.encode(spark, docs, corpus_dir).collect()


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name):
    assert STAGES[name](spark, documents(spark, []), corpus_dir).collect() == []


def test_pipeline_outputs_only_clean_deduplicated_documents(spark, corpus_dir):
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, corpus_dir), queries.load_piece_model()
    )
    assert_same_rows(
        decoded_df,
        {
            (doc_id, text)
            for doc_id, text, _, source in ROWS
            if source in ("clean", None)
        },
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, corpus_dir, tmp_path, monkeypatch, capsys
):
    def make_filter_stage(condition: str):
        return lambda spark, docs, data_dir: docs.filter(condition)

    failing_stage = make_filter_stage("raise_error('interrupted') IS NULL")
    args = [corpus_dir, f"{tmp_path}/out"]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("lang = 'fr'")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.main(args)
    assert [path.name for path in tmp_path.glob("out/*.parquet")] == ["first.parquet"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id < 10"))],
    )
    corpus_pipeline.main(args)
    assert re.findall(r"(\d+) documents", capsys.readouterr().out) == ["20", "5"]
