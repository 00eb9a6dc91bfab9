"""Small synthetic corpora and helpers for testing the corpus operators."""

import os
import re
import struct
from collections.abc import Iterable, Mapping, Sequence
from importlib.resources import files
from random import Random
from string import ascii_lowercase

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from routeshift.llm.piece_model import PieceKind, PieceModel
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "  padded   with  spaces  ",
    "a" + " " * 47 + "b" + " " * 15,
    "line\nline\n\n \n \nline\r\nline",
    "no\xa0break em   space\x85 \x1c　  end  ",
    "ÉCOLE İstanbul Straße ǅ é",
    "日本語の文章 🚌🚌 ᚠ \U0010ffff",
    "nul\0inside ﻿�",
    "12 345.6 !!! ### <s> </s> <unk> <0x41> <|endoftext|> it's 'tis",
    "go go go go go go",
    "x" * 30_000,
)

_SYLLABLES = {
    "en": ("th", "er", "ing", "on", "wh", "ea", "st", "ly", "and", "ed"),
    "fr": ("eau", "é", "ou", "que", "ment", "è", "oi", "ç", "le", "aux"),
    "ru": ("ст", "но", "то", "на", "ен", "ов", "ни", "ра", "во", "ко"),
}


def prose(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words from the language's syllables."""
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [20, 1, 2])[0] for word in words)


def generate_gibberish(rng: Random, n_words: int) -> str:
    """Generate words of random lowercase letters, with no symbols."""
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, lang) for doc_id, text in enumerate(texts)],
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus names that collide with the operators' internal columns."""
    internal_names = (
        "carried0",
        "results",
        "language",
        "key",
        "row",
        "document",
        "found",
        "a.b",
        "two words",
    )
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in dict.fromkeys([*names, *internal_names])),
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect all rows sorted by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def run_reference_sql(name: str, docs: DataFrame) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.execute(
            files("routeshift.llm").joinpath(f"{name}.sql").read_text("utf-8")
        ).fetchall()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_protobuf_field(field_number: int, value: bytes | int) -> bytes:
    """Encode a varint or length-delimited protobuf field."""
    if isinstance(value, int):
        return _encode_varint(field_number * 8) + _encode_varint(value)
    return _encode_varint(field_number * 8 + 2) + _encode_varint(len(value)) + value


def build_unigram_model(
    scores: Mapping[str, float],
    *,
    byte_fallback: bool,
    tidy_spaces: bool,
    prefix: bool = True,
    normalizer: bytes = b"",
) -> PieceModel:
    """Build a SentencePiece unigram model from the given piece scores."""
    pieces = [
        ("<unk>", 0, PieceKind.UNKNOWN),
        ("<s>", 0, PieceKind.CONTROL),
        ("</s>", 0, PieceKind.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceKind.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, score, PieceKind.NORMAL) for text, score in scores.items()]
    vocabulary = b"".join(
        _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + _encode_protobuf_field(3, kind),
        )
        for text, score, kind in pieces
    )
    trainer_spec = _encode_protobuf_field(3, 1) + _encode_protobuf_field(
        35, byte_fallback
    )
    normalizer += _encode_protobuf_field(3, prefix) + _encode_protobuf_field(
        4, tidy_spaces
    )
    return PieceModel.parse(
        vocabulary
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normalizer)
    )


def random_scores(rng: Random, extra_pieces: Sequence[str] = ()) -> dict[str, float]:
    """Generate scores for the printable ASCII characters and random strings of ``a``, ``b`` and ``é``.

    Scores are multiples of 1/256, so their floating-point sums are exact.
    """
    subwords = (
        "▁" * rng.randrange(2) + "".join(rng.choices("abé", k=rng.randint(2, 5)))
        for _ in range(80)
    )
    return {
        piece: -rng.randint(512, 3072) / 256
        for piece in ["▁", "▁▁", *map(chr, range(33, 127)), *subwords, *extra_pieces]
    }


def random_texts(
    rng: Random, symbols: Sequence[str], count: int, longest: int = 40
) -> list[str]:
    return [
        "".join(rng.choices(symbols, k=rng.randrange(longest))) for _ in range(count)
    ]
