"""Tests for chunked byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
from functools import cache
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from routeshift.llm import queries
from routeshift.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, PatternSplitter
from routeshift.llm.chunked_bpe import Chunking, decode_ids, encode_texts
from routeshift.session import temporary_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    random_texts,
    tokenizer_file,
    with_extra_columns,
)
from tests.support import NO_BROADCAST, assert_same_rows, make_df

RANKS_FILE = "byte_bpe_50k.tiktoken"
EDGE_CASE_SYMBOLS = [
    "'",
    "'re",
    "'l",
    "l",
    "s",
    "e",
    "the",
    " ",
    "  ",
    "\n",
    "\xa0",
    "7",
    "20",
    "é",
    "語",
    "🚌",
    "!",
    "--",
]


@cache
def both_codecs(
    name: str, pattern: str = SPLIT_PATTERN
) -> tuple[BytePairCodec, tiktoken.Encoding]:
    entries = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec.load(tokenizer_file(name), pattern), reference


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_merges_match_tiktoken_for_short_and_long_pieces(name):
    (codec, reference), rng = both_codecs(name), Random(1)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *random_texts(rng, EDGE_CASE_SYMBOLS, 2000),
        *random_texts(rng, "abén語", 200, 400),
    ]
    texts += [character * length for character in "a-=0\n" for length in range(130)]
    assert codec.encode(
        codec.splitter.split(pa.array(texts))
    ).to_lists().to_pylist() == [reference.encode_ordinary(text) for text in texts]


def test_character_classes_match_tiktoken():
    codec, reference = both_codecs(RANKS_FILE)
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0, 0x40000, 3)
        if not 0xD800 <= code_point < 0xE000
    )
    assert codec.encode(
        codec.splitter.split(pa.array([text]))
    ).values.tolist() == reference.encode_ordinary(text)


@pytest.mark.parametrize(
    ("chunking", "pattern"),
    [
        (Chunking(7, 5), SPLIT_PATTERN),
        (Chunking(24, 24), SPLIT_PATTERN.replace(r" ?\p{N}+", r"\p{N}{1,3}")),
    ],
)
def test_chunk_boundaries_do_not_affect_token_ids(spark, chunking, pattern):
    codec, reference = both_codecs(RANKS_FILE, pattern)
    texts = [
        *random_texts(Random(2), EDGE_CASE_SYMBOLS, 1500, 60),
        "1234567890" * 30,
        " " * 200 + "x",
        "'re" * 99,
    ]
    with temporary_settings(spark, NO_BROADCAST):
        encoded = collect_sorted_by_id(
            encode_texts(documents(spark, texts), codec, chunking)
        )
    assert [row.ids for row in encoded] == [
        reference.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, packed):
    codec, reference = both_codecs(RANKS_FILE)
    long_text = prose(Random(3), 30_000, "fr")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (None, long_text),
        (0, "y" * 34_000),
    ]
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "ids", "start", "encoded"
    )
    encoded = encode_texts(docs, codec, keep=["doc_id", "ids", "row"], packed=packed)
    decoded = decode_ids(encoded, codec, keep=["doc_id", "row", "n_tokens"])
    assert_same_rows(
        decoded,
        [
            (
                doc_id,
                "extra",
                len(reference.encode_ordinary(text or "")),
                (text or "").encode(),
            )
            for doc_id, text in rows
        ],
    )


def test_decoding_concatenates_raw_bytes_and_returns_null_for_invalid_ids(spark):
    codec, reference = both_codecs(RANKS_FILE)
    partial_char_ids = reference.encode_ordinary("🚌")[:1]
    id_lists = [partial_char_ids, [], None, [None], [-1], [50_256], [2**40]]
    decoded = collect_sorted_by_id(
        decode_ids(
            spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<long>"),
            codec,
        )
    )
    assert [row.decoded for row in decoded] == [
        reference.decode_bytes(partial_char_ids),
        b"",
        b"",
        *[None] * 4,
    ]
    packed_df = spark.createDataFrame(
        enumerate([b"\0\0\0", None, b"\0\0\0\0"]), "doc_id long, ids binary"
    )
    assert [
        row.decoded for row in collect_sorted_by_id(decode_ids(packed_df, codec))
    ] == [None, b"", b"!"]


def test_handles_empty_input_and_rejects_unsupported_patterns(spark):
    assert (
        encode_texts(documents(spark, []), both_codecs(RANKS_FILE)[0]).collect() == []
    )
    with pytest.raises(ValueError, match="look-behind"):
        PatternSplitter(r"(?<= )\w+|.")
    with pytest.raises(ValueError, match="skips"):
        PatternSplitter(r"\w+").split(pa.array(["two words"]))


def test_sample_documents_match_tiktoken(spark, data_dir):
    expected = []
    for doc in queries.read_table(spark, data_dir, "documents").collect():
        ids = np.array(both_codecs(RANKS_FILE)[1].encode_ordinary(doc.text), "<u4")
        expected.append(
            (
                doc.doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(doc.text.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.byte_pair_round_trip(spark, data_dir), expected)
