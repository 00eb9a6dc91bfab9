"""Test the parity check's reference token IDs against sentencepiece called once per full text."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer

from routeshift.llm.piece_model import PieceModel
from routeshift.llm.piece_parity import ReferenceEncoder
from routeshift.llm.queries import load_piece_model
from routeshift.llm.ragged import Ragged
from tests.llm.support import (
    _encode_protobuf_field,
    random_scores,
    random_texts,
    build_unigram_model,
)
from tests.llm.test_pieces import TEXTS, load_reference_processor

SPECIAL_SYMBOL_TEXTS = [
    *TEXTS,
    *random_texts(Random(7), ["a", "b", " ", "▁", "▂", "<s>", "\0"], 300),
]


def build_bpe_model(scores: dict[str, float], **options) -> PieceModel:
    """Build a synthetic BPE model by appending a model type override; protobuf keeps a field's last value."""
    return PieceModel.parse(
        build_unigram_model(scores, **options).serialized
        + _encode_protobuf_field(2, _encode_protobuf_field(3, 2))
    )


def assert_same_ids(model: PieceModel, texts: list[str], *, by_words: bool) -> None:
    encoder = ReferenceEncoder(model)
    assert encoder.words_are_independent == by_words
    for batch in (texts[::2], texts, [""], []):
        actual = encoder.encode(pa.array(batch, pa.string())).to_lists().to_pylist()
        assert actual == list(map(load_reference_processor(model).encode, batch))


def test_sample_and_edge_case_texts_match_full_text_encoding(small_dir):
    sample_texts = (
        pq.read_table(f"{small_dir}/documents.parquet")["text"].drop_null().to_pylist()
    )
    whitespace_texts = [f"a{' ' * length}the" for length in range(70)]
    assert_same_ids(
        load_piece_model(),
        [*SPECIAL_SYMBOL_TEXTS, *whitespace_texts, *sample_texts],
        by_words=True,
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("tidy", [True, False])
@pytest.mark.parametrize("prefix", [True, False])
def test_ids_match_with_normalization_and_unknown_characters(
    byte_fallback, tidy, prefix
):
    normalizer_spec = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        if tidy
        else b""
    )
    options = {
        "byte_fallback": byte_fallback,
        "tidy_spaces": tidy,
        "prefix": prefix,
        "normalizer": normalizer_spec,
    }
    assert_same_ids(
        build_bpe_model(random_scores(Random(3)), **options),
        SPECIAL_SYMBOL_TEXTS,
        by_words=True,
    )


def test_models_with_cross_word_dependencies_use_full_text_encoding():
    options = {"byte_fallback": False, "tidy_spaces": False}
    cross_word_model = build_bpe_model(
        random_scores(Random(3), ["a▁", "a▁b"]), **options
    )
    no_marker_model = build_bpe_model({"a": -1.0, "b": -2.0, "ab": -3.0}, **options)
    for model in (
        cross_word_model,
        no_marker_model,
        build_unigram_model(random_scores(Random(3)), **options),
    ):
        assert_same_ids(model, SPECIAL_SYMBOL_TEXTS, by_words=False)


def test_single_wrong_missing_or_extra_id_fails_parity():
    model = load_piece_model()
    text = "the same words " * 2000
    ids = load_reference_processor(model).encode(text)
    candidates = Ragged.of_lists(
        [ids, [*ids[:-1], ids[-1] + 1], ids[:-1], [*ids, ids[0]], []], np.int32
    )
    assert ReferenceEncoder(model).agrees(
        pa.array([text] * 5), candidates
    ).tolist() == [True, False, False, False, False]
