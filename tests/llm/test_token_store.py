"""Test token store round trips against the reference tokenizer and a standard zstd decompressor."""

import io
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from routeshift.llm import queries
from routeshift.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from routeshift.llm.task_files import create_file
from routeshift.llm.text_encoder import TextEncoder
from routeshift.llm.token_store import (
    StoreLayout,
    read_shard,
    read_token_store,
    write_token_store,
)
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
from tests.support import make_df

BYTE_BPE_FILE = "byte_bpe_50k.json"
END = 2


def reference_token_ids(
    texts: list[str | None], filename: str = BYTE_BPE_FILE
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_file(filename)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(tokenizer_file(BYTE_BPE_FILE))


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_encoder_matches_full_text_encoding(name):
    symbols = [
        "a",
        "the",
        "é",
        "1",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "'s",
        "'",
        ".",
        "\xa0",
        "\x85",
        " ",
        "　",
        "日",
        "<|endoftext|>",
    ]
    encoder = TextEncoder(tokenizer_file(name))
    for texts in (
        [text or "" for text in EDGE_CASE_TEXTS],
        random_texts(Random(1), symbols, 3000),
        [""],
        ["the the"],
    ):
        assert encoder.encode(
            pa.array(texts)
        ).to_lists().to_pylist() == reference_token_ids(texts, name)


def build_seekable_file(content: bytes) -> bytes:
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=100, level=3)
    writer.write(content[:37])
    writer.write(content[37:])
    writer.finish(b"note")
    return sink.getvalue()


def test_seekable_file_supports_range_reads_and_standard_zstd_decompression():
    content = Random(2).randbytes(1050)
    reader = SeekableReader(io.BytesIO(build_seekable_file(content)))
    for start, end in [
        (0, 1050),
        (0, 0),
        (99, 101),
        (100, 200),
        (1049, 1050),
        (333, 334),
        (1050, 1050),
    ]:
        assert reader.read(start, end) == content[start:end]
    assert reader.note() == b"note"
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(build_seekable_file(content), read_across_frames=True)
        .read()
        == content
    )


def test_corruption_is_detected_and_isolated_to_affected_frame():
    content = Random(3).randbytes(1050)
    corrupted = bytearray(build_seekable_file(content))
    corrupted[corrupted.index(content[250:260])] ^= 1
    reader = SeekableReader(io.BytesIO(corrupted))
    assert reader.read(0, 200) + reader.read(300, 1050) == content[:200] + content[300:]
    with pytest.raises(CorruptFileError, match="Frame 2 does not match"):
        reader.read(200, 201)
    for truncated in (corrupted[:-1], b""):
        with pytest.raises(CorruptFileError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


@pytest.fixture(scope="module")
def store(spark, encoder, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write a multi-shard token store and return its path and the expected rows in order."""
    rng = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(90)) for _ in range(60)),
        prose(rng, 100_000),
    ]
    rows = [(-(2**63), "first"), *((7 * i, text) for i, text in enumerate(texts))]
    rows += [(2**62, "twice"), (2**62, "twice"), (None, "no id")]
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rng.sample(rows, len(rows))),
        "ids",
        "start",
        "file",
    )
    store_dir = str(tmp_path_factory.mktemp("token store"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            docs, store_dir, encoder, END, layout=StoreLayout(frame_tokens=64)
        )
    sequences = [[*ids, END] for ids in reference_token_ids([text for _, text in rows])]
    offsets = accumulate(map(len, sequences), initial=0)
    return store_dir, [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, sequences)
    ]


def test_all_rows_round_trip_in_doc_id_order(spark, store):
    store_dir, expected = store
    assert [
        tuple(row)
        for row in read_token_store(spark, store_dir).orderBy("start").collect()
    ] == expected
    shards = sorted(Path(store_dir).glob("*.zst"))
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(map(Path.read_bytes, shards)), read_across_frames=True
    )
    assert len(shards) > 4
    assert np.frombuffer(stream.read(), "<u2").tolist() == [
        token_id for *_, ids in expected for token_id in ids
    ]


def test_only_requested_documents_are_read(spark, store, monkeypatch):
    store_dir, expected = store
    requested_ids = [0, 140, 147, 147, 350, 2**62, 5, None]
    result_df = read_token_store(
        spark,
        store_dir,
        make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in requested_ids]),
    )
    assert [tuple(row) for row in result_df.orderBy("start").collect()] == [
        row for row in expected if row[0] in requested_ids[:-1]
    ]

    frames_read = []
    read_frame = SeekableReader._frame
    monkeypatch.setattr(
        SeekableReader,
        "_frame",
        lambda self, index: frames_read.append(index) or read_frame(self, index),
    )
    batches = [
        batch
        for shard in Path(store_dir).glob("*.zst")
        for batch in read_shard(shard.as_uri(), pa.array([0]))
    ]
    assert [ids.values.tolist() for _, _, ids in batches if len(ids)] == [[END]]
    assert len(frames_read) == 1


def test_supports_shard_rollover_and_token_ids_above_uint16(spark, encoder, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        write_token_store(
            documents(spark, "abcde"),
            str(tmp_path),
            encoder,
            70_000,
            layout=StoreLayout(shard_tokens=1),
        )
    assert len(list(tmp_path.glob("*.zst"))) >= 3
    assert [
        (row.start, row.ids)
        for row in collect_sorted_by_id(read_token_store(spark, str(tmp_path)))
    ] == [
        (2 * i, [*ids, 70_000])
        for i, ids in enumerate(reference_token_ids(list("abcde")))
    ]


def test_writes_empty_store_and_refuses_to_overwrite(spark, encoder, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), encoder, END)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["a"]), str(tmp_path), encoder, END)


def test_create_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(KeyError), create_file(f"{tmp_path.as_uri()}/shard") as sink:
        sink.write(b"half")
        raise KeyError
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with create_file(f"{tmp_path.as_uri()}/shard") as sink:
            sink.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_sample_corpus_checksums_match_reference_token_ids(spark, small_dir):
    docs = collect_sorted_by_id(queries.read_table(spark, small_dir, "documents"))
    sequences = [
        np.array([*ids, END], "<u4")
        for ids in reference_token_ids([doc.text for doc in docs])
    ]
    expected = zip(
        (doc.doc_id for doc in docs),
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        map(zlib.crc32, sequences),
    )
    assert list(
        map(tuple, collect_sorted_by_id(queries.stored_tokens(spark, small_dir)))
    ) == list(expected)
