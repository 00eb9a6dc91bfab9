"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from xxhash import xxh64_intdigest

from routeshift.llm.batches import Columns, batch_column, column, sanitize_text_column
from routeshift.llm.vantage_points import find_spanning_edges
from routeshift.primitives.graphs import connected_components
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.workspace import stage

_SEED = 42
# The largest batch of shingles whose per-bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def _fingerprint_text(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> Columns:
    packed = b"".join(
        _fingerprint_text(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return {"fingerprint": np.frombuffer(packed, "<i8")}


def simhash(spark: SparkSession, text: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text, as a signed integer.

    Text is lowercased (A to Z only) and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words,
    or all words of a shorter text, joined by spaces. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes, including duplicates. Null texts and texts without words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return batch_column(
        spark,
        partial(_fingerprint_batch, shingle_words),
        "fingerprint long",
        sanitize_text_column(text),
    )["fingerprint"]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of ``max_distance``; the search is
    exact. Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact duplicates add no
    search cost; all texts without words share one fingerprint. Ids may be of any orderable type and need not be
    unique. Rows with a null id are grouped as usual, but ``component_id`` is null only if all ids in the group are.

    Args:
        shard_size: Maximum number of fingerprints searched per task. Affects performance only, never the result.
            By default it is derived from the number of fingerprints.
    """
    fingerprint = simhash(docs.sparkSession, text, shingle_words).alias("fingerprint")
    fingerprints_df = stage(
        docs.select(column(doc_id).alias("doc_id"), fingerprint), "fingerprints"
    )
    distinct_df = stage(
        summarize(
            fingerprints_df, ["fingerprint"], least="min(doc_id)", copies="count(*)"
        ),
        "distinct",
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance, shard_size)
    )
    labelled_df = lookup_join(
        distinct_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    # Most documents have no duplicates, so filter out singletons before the joins below.
    duplicates_df = labelled_df.filter("copies > 1 OR component IS NOT NULL")
    members_df = stage(
        duplicates_df.selectExpr(
            "fingerprint", "least", "nvl(component, fingerprint) AS component"
        ),
        "members",
    )
    component_ids_df = summarize(members_df, ["component"], component_id="min(least)")
    component_lookup_df = lookup_join(
        members_df, component_ids_df, ["component"]
    ).select("fingerprint", "component_id")
    return lookup_join(
        fingerprints_df, component_lookup_df, ["fingerprint"], "left"
    ).selectExpr("doc_id", "fingerprint", "nvl(component_id, doc_id) AS component_id")
