"""Storage for a tokenized corpus in seekable Zstandard shards, with efficient random access to single documents.

Decompressing the shards and concatenating them in file name order yields the little-endian token ids of all documents,
sorted by ``doc_id``. Each shard ends with a document index and a seek table, so it can be read independently. The
Parquet table ``_manifest``, written last, has one row per shard and marks the store as complete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from routeshift.llm.batches import (
    LARGE_SLICE_BYTES,
    Columns,
    column,
    map_slices,
    sanitize_text_column,
)
from routeshift.llm.ragged import Ragged, find_run_starts
from routeshift.llm.seekable import SeekableReader, SeekableWriter
from routeshift.llm.task_files import (
    create_file,
    prepare_output_folder,
    open_file,
    part_name,
)
from routeshift.llm.text_encoder import TextEncoder
from routeshift.primitives.groups import PRECEDING_ROWS_FRAME, over, summarize
from routeshift.primitives.joins import lookup_join
from routeshift.workspace import qualified_uri

_MANIFEST_SCHEMA = "file string, n_tokens long, doc_ids array<long>"
# Shard metadata is one byte holding the token id width, followed by one of these records per document.
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MAX_SHARD_DOCUMENTS = 2**20
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class StoreLayout:
    """Frame size, shard size and compression settings for a token store.

    Attributes:
        frame_tokens: Number of tokens per frame. Reading a document has an overhead of about one frame.
        shard_tokens: A task starts a new shard once it has written this many tokens or about a million documents.
        level: The Zstandard compression level.
    """

    frame_tokens: int = 2**15
    shard_tokens: int = 2**27
    level: int = 3


def _write_shards(
    encoder: TextEncoder,
    end_id: int,
    folder: str,
    layout: StoreLayout,
    slices: Iterator[Sequence[pa.Array]],
) -> Iterator[Columns]:
    token_dtype = np.dtype("<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4")
    for shard_index, first_slice in enumerate(slices):
        file_name = part_name(shard_index, ".zst")
        index_chunks = []
        n_tokens = 0
        with create_file(f"{folder}/{file_name}") as sink:
            writer = SeekableWriter(
                sink, layout.frame_tokens * token_dtype.itemsize, layout.level
            )
            for doc_ids, texts in chain([first_slice], slices):
                token_ids = encoder.encode(texts)
                writer.write(
                    np.insert(
                        token_ids.values.astype(token_dtype),
                        token_ids.bounds[1:],
                        end_id,
                    ).tobytes()
                )
                index_chunks.append(
                    np.rec.fromarrays(
                        [
                            doc_ids.fill_null(0),
                            doc_ids.is_valid(),
                            token_ids.lengths + 1,
                        ],
                        _DOCUMENT_DTYPE,
                    )
                )
                n_tokens += len(token_ids.values) + len(token_ids)
                if (
                    n_tokens >= layout.shard_tokens
                    or sum(map(len, index_chunks)) >= _MAX_SHARD_DOCUMENTS
                ):
                    break
            doc_index = np.concatenate(index_chunks)
            writer.finish(bytes([token_dtype.itemsize]) + doc_index.tobytes())
        yield {
            "file": [file_name],
            "n_tokens": [n_tokens],
            "doc_ids": [np.unique(doc_index["doc_id"][doc_index["has_id"]])],
        }


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Encode every text, append ``end_id``, and write the token ids to a new or empty folder shared by all executors.

    The texts are shuffled once, range-partitioned by their integer ``doc_id``. Every row is stored: a null or empty
    text becomes just ``end_id``, rows with a duplicate id are ordered by text hash, and rows with a null id come last.
    """
    if min(layout.frame_tokens, layout.shard_tokens) < 1:
        raise ValueError("Frames and shards must hold at least one id")
    uri = prepare_output_folder(docs.sparkSession, folder)
    texts_df = docs.select(
        column(doc_id).cast("long").alias("doc_id"),
        sanitize_text_column(text).alias("text"),
    )
    sorted_df = texts_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    manifest_df = map_slices(
        sorted_df,
        partial(_write_shards, encoder, end_id, uri, layout),
        _MANIFEST_SCHEMA,
        slice_bytes=LARGE_SLICE_BYTES,
    )
    manifest_df.write.parquet(f"{folder}/_manifest")


def read_shard(
    uri: str, requested_ids: pa.Array | None = None
) -> Iterator[tuple[pa.Array, np.ndarray, Ragged]]:
    """Yield a shard's documents in batches of document ids, token offsets within the shard, and token ids.

    If ``requested_ids`` is given, only the frames containing those documents are read. Each frame is validated, and a
    corrupt one raises ``CorruptFileError``. Spark is not required, so a training job's data loader can call this.
    """
    with open_file(uri) as source:
        reader = SeekableReader(source)
        metadata = reader.note()
        token_width = metadata[0]
        doc_index = np.frombuffer(metadata, _DOCUMENT_DTYPE, offset=1)
        doc_ids = pa.array(doc_index["doc_id"].copy(), mask=~doc_index["has_id"])
        lengths = doc_index["n_tokens"].astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        selected_rows = (
            np.arange(len(doc_index))
            if requested_ids is None
            else np.flatnonzero(pc.is_in(doc_ids, requested_ids))
        )
        for rows in np.split(
            selected_rows,
            find_run_starts(np.cumsum(lengths[selected_rows]) // _TOKENS_PER_BATCH)[1:],
        ):
            # Coalesce adjacent documents into a single range read.
            runs = [
                run
                for run in np.split(rows, find_run_starts(rows - np.arange(len(rows))))
                if len(run)
            ]
            ranges = (
                (starts[run[0]], starts[run[-1]] + lengths[run[-1]]) for run in runs
            )
            content = b"".join(
                reader.read(start * token_width, end * token_width)
                for start, end in ranges
            )
            token_ids = Ragged.of_lengths(
                np.frombuffer(content, f"<u{token_width}"), lengths[rows]
            )
            yield doc_ids.take(rows), starts[rows], token_ids


def _read_shards(
    folder: str, packed: bool, slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Columns]:
    for file_name, shard_start, requested_ids in (
        shard for columns in slices for shard in zip(*columns)
    ):
        for doc_ids, starts, token_ids in read_shard(
            f"{folder}/{file_name.as_py()}", requested_ids.values
        ):
            int32_ids = Ragged(token_ids.values.astype("<i4"), token_ids.bounds)
            yield {
                "doc_id": doc_ids,
                "start": starts + shard_start.as_py(),
                "n_tokens": token_ids.lengths,
                "ids": int32_ids.to_binary() if packed else int32_ids.to_lists(),
            }


def read_token_store(
    spark: SparkSession,
    folder: str,
    requested: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Return each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Args:
        requested: A DataFrame of any size with a ``doc_id`` column. Only the shards and frames containing those
            documents are read. Duplicate, null and unknown ids have no effect.
        packed: Return the token ids as binary (little-endian 32-bit integers) instead of an array.
    """
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/_manifest")
    # An unpartitioned window is safe here: it holds only one small row per shard.
    start_expr = f"coalesce(sum(n_tokens) {over([], ['file'], PRECEDING_ROWS_FRAME)}, 0) AS start"
    shards_df = manifest_df.selectExpr(
        "file", start_expr, "CAST(NULL AS array<long>) AS wanted"
    )
    if requested is not None:
        doc_files_df = manifest_df.selectExpr("file", "explode(doc_ids) AS doc_id")
        matched_df = lookup_join(
            doc_files_df,
            requested.selectExpr("bigint(doc_id) AS doc_id").distinct(),
            ["doc_id"],
            "semi",
        )
        ids_by_file_df = summarize(matched_df, ["file"], wanted="collect_list(doc_id)")
        shards_df = ids_by_file_df.join(shards_df.drop("wanted"), "file").select(
            *shards_df.columns
        )
    repartitioned_df = shards_df.repartition(max(manifest_df.count(), 1))
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_slices(
        repartitioned_df,
        partial(_read_shards, qualified_uri(spark, folder), packed),
        schema,
    )
