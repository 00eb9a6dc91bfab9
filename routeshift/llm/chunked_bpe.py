"""Byte-level BPE for texts of any length, using overlapping chunks processed in parallel.

A chunk may start in the middle of a pre-token, so its first boundaries are unreliable. The split pattern has no
look-behind, so a chunk is correct from the first boundary it shares with the previous chunk. Chunks are joined at
that shared boundary, which reproduces the pre-tokens of the full text exactly, and only then are the pieces encoded.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)
from pyspark.sql.types import BinaryType

from routeshift.llm.batches import (
    LARGE_SLICE_BYTES,
    Columns,
    batch_column,
    carried,
    column,
    map_slices,
    sanitize_text_column,
    select_with_passthrough,
    select_with_results,
)
from routeshift.llm.byte_pairs import BytePairCodec, PatternSplitter
from routeshift.llm.ragged import Ragged
from routeshift.primitives.graphs import stage_and_check_any
from routeshift.primitives.groups import over, summarize
from routeshift.primitives.joins import lookup_join, repartition_across_cores, union_all
from routeshift.workspace import stage

# Number of trailing pre-tokens in a chunk that may change depending on the text that follows.
_UNSTABLE_EDGE_PIECES = 2
_CHUNK_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class Chunking:
    """Chunks start every ``step`` characters and overlap by ``overlap`` characters. Neither affects the token ids."""

    step: int = 2**15
    overlap: int = 2**8

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.step:
            raise ValueError("The overlap must be between 1 and the step")

    @property
    def width(self) -> int:
        return self.step + self.overlap

    def widened(self) -> "Chunking":
        overlap = self.overlap * _CHUNK_GROWTH_FACTOR
        return Chunking(max(self.step, 2 * overlap), overlap)


def _split_into_chunks(
    chunking: Chunking, slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Columns]:
    for row_id, text in (
        document
        for columns in slices
        for document in zip(*(array.to_pylist() for array in columns))
    ):
        starts = np.arange(0, max(len(text) - chunking.overlap, 1), chunking.step)
        chunks = [text[start : start + chunking.width] for start in starts]
        yield {
            "row": np.full(len(starts), row_id),
            "start": starts,
            "last": starts == starts[-1],
            "text": chunks,
        }


def _pre_tokenize(
    splitter: PatternSplitter, chunking: Chunking, chunks: pa.Array
) -> Columns:
    """Return each chunk's ``pieces`` and the stable boundary offsets in its ``head`` and ``tail`` overlaps."""
    pieces = splitter.split(chunks)
    heads = []
    tails = []
    before_tail = []
    for chunk_pieces in pieces:
        boundaries = np.cumsum(
            np.append(
                0,
                pc.utf8_length(chunk_pieces.values).to_numpy()[:-_UNSTABLE_EDGE_PIECES],
            )
        )
        heads.append(boundaries[boundaries < chunking.overlap])
        tails.append(boundaries[boundaries >= chunking.step] - chunking.step)
        before_tail.append(len(boundaries) - len(tails[-1]))
    return {"pieces": pieces, "head": heads, "tail": tails, "before_tail": before_tail}


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Return the range ``[first, beyond)`` of pieces to keep per chunk. ``whole`` flags texts whose chunks all align.

    Each window partition holds only a few numbers per chunk of one text.
    """
    window = over(["row"], ["start"])
    head_boundary = f"array_min(array_intersect(head, lag(tail) {window}))"
    tail_boundary = f"array_min(array_intersect(tail, lead(head) {window}))"
    return chunks.selectExpr(
        "row",
        "start",
        f"if(start = 0, 0, array_position(head, {head_boundary}) - 1) AS first",
        f"if(last, n_pieces, before_tail + array_position(tail, {tail_boundary}) - 1) AS beyond",
    ).selectExpr("*", "bool_and(first IS NOT NULL) OVER (PARTITION BY row) AS whole")


def _pre_tokenize_in_chunks(
    texts: DataFrame, splitter: PatternSplitter, chunking: Chunking
) -> Iterator[DataFrame]:
    """Yield DataFrames that together contain the exact ``pieces`` of every ``row``, one record per chunk.

    A pre-token that spans an entire overlap leaves no shared boundary. Such texts are retried with wider overlaps.
    """
    schema = (
        "pieces array<string>, head array<long>, tail array<long>, before_tail long"
    )
    while True:
        raw_chunks = map_slices(
            texts,
            partial(_split_into_chunks, chunking),
            "row long, start long, last boolean, text string",
        )
        split_column = batch_column(
            texts.sparkSession,
            partial(_pre_tokenize, splitter, chunking),
            schema,
            "text",
        )
        pre_tokenized = repartition_across_cores(raw_chunks, "row", "start").withColumn(
            "text", split_column
        )
        chunks = stage(
            pre_tokenized.selectExpr(
                "* EXCEPT (text)", "text.*", "size(text.pieces) AS n_pieces"
            ),
            "chunks",
        )
        boundaries, any_unaligned = stage_and_check_any(
            _resolve_chunk_boundaries(chunks), "seams", "NOT whole"
        )
        aligned = lookup_join(
            chunks, boundaries.rows.filter("whole"), ["row", "start"], hot_keys=False
        )
        yield aligned.selectExpr(
            "row", "start", "slice(pieces, first + 1, beyond - first) AS pieces"
        )
        if not any_unaligned:
            return
        texts = lookup_join(
            texts,
            boundaries.rows.filter("NOT whole AND start = 0"),
            ["row"],
            "semi",
            hot_keys=False,
        )
        chunking = chunking.widened()


def _encode(codec: BytePairCodec, packed: bool, content: pa.Array) -> Columns:
    ids = codec.encode(
        content if isinstance(content, pa.ListArray) else codec.splitter.split(content)
    )
    return {
        "ids": ids.to_binary() if packed else ids.to_lists(),
        "n_tokens": ids.lengths,
    }


def _encoded(
    spark: SparkSession, codec: BytePairCodec, packed: bool, content: str
) -> Column:
    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    encoded = batch_column(
        spark,
        partial(_encode, codec, packed),
        schema,
        content,
        slice_bytes=LARGE_SLICE_BYTES,
    )
    return encoded.alias("encoded")


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    chunking: Chunking = Chunking(),
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Return each row's token ``ids`` and their count ``n_tokens``, matching ``tiktoken``'s ``encode_ordinary``.

    Special tokens are neither added nor recognised, and null or empty texts produce no ids. Texts that fit in one
    chunk are encoded without a shuffle. Chunks of longer texts are repartitioned across the cluster, so that one long
    document does not cause a straggler task, and only their ids are reassembled.

    Args:
        packed: Return the ids as binary little-endian 32-bit integers instead of an array.
    """
    spark = docs.sparkSession
    corpus = docs.select(*carried(keep), sanitize_text_column(text).alias("text"))
    # Check the byte length first: it is cheap and avoids counting characters for most texts.
    is_long = (
        f"(octet_length(text) > {chunking.width} AND length(text) > {chunking.width})"
    )
    short_encoded = corpus.filter(f"NOT {is_long}").select(
        "*", _encoded(spark, codec, packed, "text")
    )

    long_texts = stage(
        corpus.filter(is_long).withColumn("row", monotonically_increasing_id()),
        "long-texts",
    )
    pieces = union_all(
        _pre_tokenize_in_chunks(
            long_texts.select("row", "text"), codec.splitter, chunking
        )
    )
    ordered_ids = "sort_array(collect_list(struct(start, encoded.ids))).ids"
    concat_expr = (
        f"binary(array_join(CAST({ordered_ids} AS array<string>), ''))"
        if packed
        else f"flatten({ordered_ids})"
    )
    assembled = summarize(
        pieces.select("row", "start", _encoded(spark, codec, packed, "pieces")),
        ["row"],
        encoded=f"struct({concat_expr} AS ids, sum(encoded.n_tokens) AS n_tokens)",
    )
    long_encoded = lookup_join(
        assembled, long_texts.drop("text"), ["row"], growth=None, hot_keys=False
    )
    return select_with_passthrough(
        short_encoded.drop("text").unionByName(long_encoded.drop("row")),
        keep,
        "encoded.*",
    )


def _decode(codec: BytePairCodec, ids: pa.Array) -> Columns:
    if isinstance(ids, pa.ListArray):
        ragged_ids = Ragged.of_lengths(
            ids.flatten().fill_null(-1).to_numpy(), ids.value_lengths().to_numpy()
        )
    else:
        ragged_ids = Ragged.of_bytes(ids, "<i4")
    return {"decoded": codec.decode(ragged_ids)}


def decode_ids(
    df: DataFrame,
    codec: BytePairCodec,
    *,
    ids: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids, given as an array or packed binary, into ``decoded`` bytes without a shuffle.

    Token bytes are concatenated as is, since a token may end mid-character. A null ``ids`` value is treated as empty.
    The result is null if any id is null or out of vocabulary, or if packed input ends with a truncated id.
    """
    ids_column = column(ids)
    if df.select(ids_column).schema[0].dataType == BinaryType():
        unknown_id = lit(b"\xff" * 4)
        ids_column = when(octet_length(ids_column) % 4 != 0, unknown_id).otherwise(
            coalesce(ids_column, lit(b""))
        )
    else:
        ids_column = coalesce(ids_column.cast("array<long>"), F.array())
    decoded = batch_column(
        df.sparkSession,
        partial(_decode, codec),
        "decoded binary",
        ids_column,
        slice_bytes=LARGE_SLICE_BYTES,
    )
    return select_with_results(df, keep, decoded)
