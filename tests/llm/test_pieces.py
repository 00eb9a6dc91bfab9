"""Test encoding, decoding and token counting against the sentencepiece library on full texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from routeshift.llm import queries
from routeshift.llm.piece_codec import (
    PieceCodec,
    build_tokenizer,
    decode_pieces,
    encode_pieces,
)
from routeshift.llm.piece_model import Algorithm, PieceModel
from routeshift.llm.ragged import Ragged
from routeshift.llm.token_counts import UnigramCounter, count_tokens, unigram_scores
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    random_scores,
    random_texts,
    build_unigram_model,
    with_extra_columns,
)
from tests.support import make_df

TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    *random_texts(Random(1), "aabbé  ", 300),
    *random_texts(Random(1), "aabbéé7日ᚠ", 30, longest=600),
    *random_texts(
        Random(2),
        [
            "a",
            "b",
            "é",
            " ",
            "    ",
            "\n",
            "\r",
            ".",
            ",",
            "=",
            "-",
            "ﬁ",
            "①",
            "日",
            "ᚠ",
            "\xa0",
        ],
        600,
    ),
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return queries.load_piece_model()


def load_reference_processor(model: PieceModel) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(
    params=[
        {"byte_fallback": True, "tidy_spaces": False},
        {"byte_fallback": False, "tidy_spaces": True},
        {"byte_fallback": True, "tidy_spaces": False, "prefix": False},
        {"byte_fallback": True, "tidy_spaces": True, "extra": ["a▁b", "b▁"]},
        {"byte_fallback": True, "tidy_spaces": True, "rule": "nmt_nfkc"},
    ],
    ids=str,
)
def unigram(request) -> PieceModel:
    options = dict(request.param)
    if rule := options.pop("rule", None):
        options["normalizer"] = SentencePieceNormalizer(
            rule_name=rule
        ).serialized_normalizer_spec()
    return build_unigram_model(
        random_scores(Random(3), options.pop("extra", ())), **options
    )


def assert_parity(model: PieceModel, texts: list[str]) -> None:
    expected = load_reference_processor(model).encode(texts)
    codec = PieceCodec(model)
    tokenizer = build_tokenizer(model)
    ids, parity = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == expected
    assert parity.all()
    assert [encoding.ids for encoding in tokenizer.encode_batch(texts)] == expected
    assert (
        codec.decode(ids).to_pylist()
        == tokenizer.decode_batch(expected)
        == list(map(load_reference_processor(model).decode, expected))
    )


def test_model_parsing_matches_sentencepiece(model):
    processor = load_reference_processor(model)
    assert [piece[:2] for piece in model.pieces] == [
        (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(processor.vocab_size())
    ]
    assert (model.algorithm, model.byte_fallback, model.remove_extra_whitespaces) == (
        Algorithm.BPE,
        True,
        False,
    )
    for invalid_proto in (b"", b"\xff", model.serialized[:1000], b"plain text"):
        with pytest.raises(ValueError):
            PieceModel.parse(invalid_proto)


def test_bpe_encoding_and_decoding_match_sentencepiece(model):
    assert_parity(
        model,
        [*TEXTS, "▁", "a▁ b ▁▁ ", *(f"a{' ' * length}the" for length in range(70))],
    )


def test_unigram_encoding_and_decoding_match_sentencepiece(unigram):
    assert_parity(unigram, TEXTS)


def test_reports_mismatch_with_sentencepiece():
    """Consecutive unknown characters encode as one piece, unless they match a control piece and must be split."""
    codec = PieceCodec(
        build_unigram_model(
            {"▁": -1.0, "a": -1.0}, byte_fallback=False, tidy_spaces=False
        )
    )
    texts = pa.array(["a a", "a <s>"])
    ids, parity = codec.encode(texts)
    assert (
        parity.tolist() == codec.agrees_on_whole(texts, ids).tolist() == [True, False]
    )


def test_decoding_control_unknown_and_byte_pieces_matches_sentencepiece(model):
    sequences = [
        [],
        [1, 261, 2],
        [0, 261],
        [35, 261],
        [259, 261],
        [261, 3 + 0xC3, 3 + 0xA9],
        [3 + 0xFF],
    ]
    assert PieceCodec(model).decode(
        Ragged.of_lists(sequences, np.int32)
    ).to_pylist() == list(map(load_reference_processor(model).decode, sequences))


def test_edge_case_rows_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(Random(4), 700_000)]
    rows = [*enumerate(texts), (None, "a▁b"), (None, "a▁b")]
    docs = with_extra_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "ids", "parity")
    encoded_df = encode_pieces(
        docs, model, keep=["doc_id", "ids"], round_trip=True, strict_parity=True
    )
    decoded_rows = collect_sorted_by_id(
        decode_pieces(
            encoded_df, model, keep=["doc_id", "n_tokens", "parity", "round_trip"]
        )
    )
    assert [row.text for row in decoded_rows] == [
        *(text or "" for text in texts),
        "a b",
        "a b",
    ]
    assert [row.n_tokens for row in decoded_rows[:2]] == [0, 0]
    assert all(
        row.parity and row.round_trip == (row.doc_id is not None)
        for row in decoded_rows
    )


def test_handles_null_ids_out_of_range_ids_and_empty_input(spark, model):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (0, NULL), (1, array(NULL, -1, 4294967557)) AS rows(doc_id, ids)"
    )
    assert [row.text for row in collect_sorted_by_id(decode_pieces(ids_df, model))] == [
        "",
        model.unknown_surface * 3,
    ]
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )
    assert count_tokens(documents(spark, []), model).collect() == []


def test_unigram_token_counts_match_sentencepiece(unigram):
    counter = UnigramCounter(unigram)
    for texts in (TEXTS, TEXTS[::2]):
        assert counter.count(pa.array(texts))["n_tokens"].tolist() == list(
            map(len, load_reference_processor(unigram).encode(texts))
        )


def test_token_counts_with_rank_scores_match_reference_viterbi(spark, model):
    scores = unigram_scores(model)
    reference_tokenizer = Tokenizer(
        models.Unigram(
            [(piece.text, scores.get(piece.text, -99.0)) for piece in model.pieces],
            0,
            True,
        )
    )
    reference_tokenizer.normalizer = normalizers.Prepend("▁")
    reference_tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        prepend_scheme="never", split=False
    )
    texts = [*EDGE_CASE_TEXTS, "a▁b a b", prose(Random(5), 50_000, "fr")]
    docs = with_extra_columns(
        make_df(
            spark, DOCUMENTS_SCHEMA, [*enumerate(texts), (None, "one"), (None, "one")]
        ),
        "n_tokens",
    )
    expected = [
        len(reference_tokenizer.encode(text or "")) for text in [*texts, "one", "one"]
    ]
    assert [
        row.n_tokens for row in collect_sorted_by_id(count_tokens(docs, model))
    ] == expected


def test_sample_corpus_has_exact_ids_and_approximate_token_counts(
    spark, data_dir, model
):
    expected = load_reference_processor(model).encode(
        [
            row.text
            for row in collect_sorted_by_id(
                queries.read_table(spark, data_dir, "documents")
            )
        ]
    )
    encoded_rows = collect_sorted_by_id(queries.sentencepiece_ids(spark, data_dir))
    assert [row.ids for row in encoded_rows] == expected
    assert all(row.parity and row.round_trip for row in encoded_rows)
    total_tokens = sum(
        row.n_tokens for row in queries.unigram_token_counts(spark, data_dir).collect()
    )
    assert total_tokens == pytest.approx(sum(map(len, expected)), rel=0.02)
