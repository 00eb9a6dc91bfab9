"""Merkle manifests: a root hash covering every row of a dataset, and a short inclusion proof for each row.

Each group of rows, such as a source, has its own tree whose root is the group's *subroot*. The subroots are the leaves
of a top-level tree. Trees are stored in *tiers* of *blocks*: aligned subtrees of bounded height, laid out as in
:mod:`routeshift.llm.merkle_blocks`. The block roots of one tier are the leaves of the next, so a task holds only a few
blocks regardless of group size, and a tree with a trillion rows needs four tiers.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
)

from routeshift.llm.batches import Columns, batch_column, column, map_slices
from routeshift.llm.merkle_blocks import DIGEST_DTYPE, BlockLayout
from routeshift.llm.ragged import Ragged, split_into_lists
from routeshift.primitives.groups import number_rows, summarize
from routeshift.primitives.joins import lookup_join, repartition_across_cores
from routeshift.sources.parquet_files import write_parquet
from routeshift.workspace import (
    list_names,
    read_text,
    stage,
    temporary_staging,
    write_text,
)

_MANIFEST_FILENAME = "manifest.json"
_LEAVES_SCHEMA = "tree binary, place long, leaf string"
_BLOCKS_SCHEMA = "tree binary, block long, leaves long, nodes binary"
_PROOF_SCHEMA = "array<struct<before string, after string>>"
# Each proof is several kilobytes, so a task builds roughly this many at a time.
_PROOF_BATCH_SIZE = 512


@dataclass(frozen=True)
class ManifestSpec:
    """The columns a manifest covers and the shape of its trees.

    Attributes:
        fields: Columns hashed into a leaf, in order. Each is serialized as ``-`` if null, and otherwise as its UTF-8
            byte length, a colon and its text, so different rows never produce the same hash input.
        key: Integer column that orders the leaves of a group, ascending with nulls last. Ties are broken by leaf hash.
        group: String column to group by, with one tree per value. Groups are in ascending byte order, null first.
        fan_out: Number of children per node. The last node of a level takes the remainder, even a single child.
        block_height: Number of hash levels per stored block. Only affects storage, not the hashes.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "source"
    fan_out: int = 16
    block_height: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or not self.fan_out <= self.block_leaves <= 2**20:
            raise ValueError(
                "A node needs at least two children, and a block between one level and 2**20 leaves"
            )

    @property
    def block_leaves(self) -> int:
        return self.fan_out**self.block_height

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return the ``key``, ``tree`` and ``leaf`` hash of each row."""
        string_cols = (column(name).cast("string") for name in self.fields)
        length_prefixed = (
            coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
            for col in string_cols
        )
        return df.select(
            column(self.key).cast("long").alias("key"),
            column(self.group).cast("string").cast("binary").alias("tree"),
            sha2(concat(*length_prefixed), 256).alias("leaf"),
        )

    def layout(self, block_index: int, n_leaves: int) -> BlockLayout:
        """Return a block's layout. A partial first block is the entire tree, so it uses the minimum height."""
        min_height = next(
            height for height in count() if self.fan_out**height >= n_leaves
        )
        return BlockLayout(
            self.fan_out, self.block_height if block_index else min_height, n_leaves
        )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Its ``root`` is ``None`` if it covers no rows."""

    spark: SparkSession
    folder: str
    spec: ManifestSpec
    root: str | None
    tiers: dict[str, int]

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        metadata = json.loads(read_text(spark, f"{folder}/{_MANIFEST_FILENAME}"))
        return cls(
            spark,
            folder,
            ManifestSpec(**metadata["spec"]),
            metadata["root"],
            metadata["tiers"],
        )

    def table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def subroots(self) -> DataFrame:
        """Return each ``group`` with its ``subroot``. Compare these between manifests to find changed groups."""
        return self.table("subroots", _LEAVES_SCHEMA).selectExpr(
            "string(tree) AS group", "leaf AS subroot"
        )


def write_manifest(
    docs: DataFrame, folder: str, spec: ManifestSpec = ManifestSpec()
) -> Manifest:
    """Hash every row and store the trees in a new or empty folder. ``manifest.json`` is written last.

    Texts are read once and never shuffled. Every row becomes a leaf, including duplicates and rows with nulls, and
    null and empty values hash differently. The root does not depend on row order or partitioning.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")

    def write_with_positions(
        df: DataFrame, partition_by: list[str], order_by: list[str], name: str
    ) -> DataFrame:
        numbered_df = number_rows(
            df, partition_by, order_by, "place", "bigint"
        ).withColumn("place", F.col("place") - 1)
        return write_parquet(numbered_df, f"{folder}/{name}", "snappy")

    with temporary_staging():
        index_df = write_with_positions(
            stage(spec.leaves(docs), "leaves"), ["tree"], ["key", "leaf"], "index"
        )
        subroots_df, row_tiers = _write_tiers(index_df, f"{folder}/rows", spec)
        groups_df = write_with_positions(
            subroots_df, [], ["isnotnull(tree)", "tree"], "subroots"
        )
        root_df, group_tiers = _write_tiers(
            groups_df.withColumn("tree", expr("binary(NULL)")), f"{folder}/groups", spec
        )
    root = next((row.leaf for row in root_df.collect()), None)
    metadata = {
        "root": root,
        "spec": asdict(spec),
        "tiers": {"rows": row_tiers, "groups": group_tiers},
    }
    write_text(spark, f"{folder}/{_MANIFEST_FILENAME}", json.dumps(metadata, indent=2))
    return Manifest.read(spark, folder)


def _build_blocks(spec: ManifestSpec, numbers: pa.Array, contents: pa.Array) -> Columns:
    leaf_arrays = (
        np.frombuffer(content, DIGEST_DTYPE) for content in contents.to_pylist()
    )
    blocks = (
        spec.layout(index, len(leaves)).build(leaves)
        for index, leaves in zip(numbers.to_pylist(), leaf_arrays)
    )
    return {"nodes": pa.array([nodes.tobytes() for nodes in blocks], pa.binary())}


def _write_tiers(
    leaves_df: DataFrame, folder: str, spec: ManifestSpec
) -> tuple[DataFrame, int]:
    """Write the blocks of each ``tree``, tier by tier. Return the tree roots (as ``leaf``) and the tier count."""
    for tier in count():
        grouped_df = summarize(
            leaves_df.selectExpr("*", f"place DIV {spec.block_leaves} AS block"),
            ["tree", "block"],
            leaves="count(*)",
            content="unhex(array_join(sort_array(collect_list(struct(place, leaf))).leaf, ''))",
        )
        block_col = batch_column(
            leaves_df.sparkSession,
            partial(_build_blocks, spec),
            "nodes binary",
            "block",
            "content",
        )
        blocks_df = grouped_df.select(
            "tree", "block", "leaves", block_col["nodes"].alias("nodes")
        )
        leaves_df = write_parquet(
            blocks_df, f"{folder}/tier-{tier}", "none"
        ).selectExpr(
            "tree",
            "block AS place",
            f"lower(hex(substring(nodes, 1, {DIGEST_DTYPE.itemsize}))) AS leaf",
        )
        if leaves_df.filter("place > 0").isEmpty():
            return leaves_df.drop("place"), tier + 1


def _digests_to_hex(digests: Ragged) -> pa.Array:
    hex_digits = np.frombuffer(digests.values.tobytes().hex().encode(), np.uint8)
    return (
        Ragged(hex_digits, digests.bounds * 2 * DIGEST_DTYPE.itemsize)
        .to_binary()
        .view(pa.string())
    )


def _build_proofs(
    spec: ManifestSpec, slices: Iterator[Sequence[pa.Array]]
) -> Iterator[Columns]:
    """Build the proof for each requested leaf: its sibling path within the block, followed by the block's proof."""
    for block_index, n_leaves, content, block_proof, context, requests in (
        row for columns in slices for row in zip(*columns)
    ):
        layout, nodes = spec.layout(
            block_index.as_py(), n_leaves.as_py()
        ), np.frombuffer(content.as_buffer(), DIGEST_DTYPE)
        positions = requests.values.field("place").to_numpy() % spec.block_leaves
        steps = [
            pa.StructArray.from_arrays(
                map(_digests_to_hex, layout.siblings(nodes, level, positions)),
                ["before", "after"],
            )
            for level in range(layout.height)
        ]
        local_indices = np.arange(len(positions))[:, None] + len(positions) * np.arange(
            layout.height
        )
        shared_indices = np.tile(
            local_indices.size + np.arange(len(block_proof)), (len(positions), 1)
        )
        proofs = pa.concat_arrays([*steps, block_proof.values]).take(
            np.hstack([local_indices, shared_indices]).ravel()
        )
        yield {
            "context": pa.repeat(context, len(positions)),
            "asked": requests.values,
            "leaf": _digests_to_hex(
                Ragged(
                    nodes[layout.address(0, positions)], np.arange(len(positions) + 1)
                )
            ),
            "proof": split_into_lists(
                proofs,
                np.arange(len(positions) + 1) * (layout.height + len(block_proof)),
            ),
        }


def _resolve_proof_requests(blocks_df: DataFrame, spec: ManifestSpec) -> DataFrame:
    """Return one row per request in a block's ``asked`` array: its fields, plus the ``leaf`` and ``proof`` at its ``place``."""
    request_type = blocks_df.schema["asked"].dataType.elementType.simpleString()
    input_df = blocks_df.selectExpr(
        "block", "leaves", "nodes", "proof", "struct(tree, subroot)", "asked"
    )
    schema = f"context struct<tree binary, subroot string>, asked {request_type}, leaf string, proof {_PROOF_SCHEMA}"
    return map_slices(input_df, partial(_build_proofs, spec), schema).select(
        "context.*", "asked.*", "leaf", "proof"
    )


def _read_blocks_with_proofs(manifest: Manifest) -> DataFrame:
    """Read the blocks containing the row leaves, each with its ``subroot`` and the ``proof`` for the block's root."""
    spec = manifest.spec
    positions_expr = f"sequence(block * {spec.block_leaves}, block * {spec.block_leaves} + leaves - 1)"

    def read_top_tier(name: str) -> DataFrame:
        return manifest.table(f"{name}/tier-{manifest.tiers[name] - 1}", _BLOCKS_SCHEMA)

    def build_leaf_proofs(blocks_df: DataFrame) -> DataFrame:
        requests_df = blocks_df.selectExpr(
            "*", f"transform({positions_expr}, at -> struct(at AS place)) AS asked"
        )
        # Force a sort-merge join: Spark would decide whether to broadcast from the blocks' size, but proofs are far larger.
        return _resolve_proof_requests(requests_df, spec).hint("merge")

    def propagate_proofs(name: str, blocks_df: DataFrame) -> DataFrame:
        for tier in reversed(range(manifest.tiers[name] - 1)):
            proofs_df = build_leaf_proofs(blocks_df).selectExpr(
                "tree", "subroot", "proof", "place AS block"
            )
            lower_tier_df = manifest.table(f"{name}/tier-{tier}", _BLOCKS_SCHEMA)
            blocks_df = lookup_join(
                lower_tier_df,
                proofs_df,
                ["block", "tree"],
                match_nulls=["tree"],
                growth=None,
            )
        return blocks_df

    root_df = read_top_tier("groups").selectExpr(
        "*", "string(NULL) AS subroot", f"CAST(array() AS {_PROOF_SCHEMA}) AS proof"
    )
    groups_df = build_leaf_proofs(propagate_proofs("groups", root_df)).selectExpr(
        "place", "leaf AS subroot", "proof"
    )
    trees_df = lookup_join(
        groups_df,
        manifest.table("subroots", _LEAVES_SCHEMA).select("place", "tree"),
        ["place"],
    ).hint("merge")
    return propagate_proofs(
        "rows",
        lookup_join(
            read_top_tier("rows"),
            trees_df.drop("place"),
            ["tree"],
            match_nulls=["tree"],
            growth=None,
        ),
    )


def _locate(claims_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Add the ``tree`` and ``place`` of the first stored row matching on key and leaf, falling back to key alone."""
    by_leaf_df = summarize(
        index_df.withColumnRenamed("leaf", "claimed"),
        ["key", "claimed"],
        same="min(struct(tree, place))",
    )
    by_key_df = summarize(index_df, ["key"], namesake="min(struct(tree, place))")
    for lookup_df, join_keys in (
        (by_leaf_df, ["claimed", "key"]),
        (by_key_df, ["key"]),
    ):
        claims_df = lookup_join(
            claims_df, lookup_df, join_keys, "left", match_nulls=["key"]
        )
    return claims_df.selectExpr("key", "claimed", "nvl(same, namesake) AS at").select(
        "key", "claimed", "at.*"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its proof, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify arbitrary rows against a manifest, returning one row per input row with the manifest's key column name.

    ``leaf``, ``subroot`` and ``root`` are the stored hashes for the row's key. ``proof`` lists, from leaf to root, the
    siblings ``before`` and ``after`` the path as concatenated hex digests. ``folded_root`` is the root recomputed from
    the row's current contents and that proof, and the row is ``verified`` if it equals ``root``.

    Key matching is null-safe. If stored rows share a key, a row is checked against the first exact match, falling back
    to the first row with that key. A row with an unknown key is not verified, and ``root`` is its only non-null hash.
    Texts are read once, and neither texts nor proofs are shuffled.
    """
    spec, join_keys = manifest.spec, ["block", "tree"]
    index_df = manifest.table("index", f"key long, {_LEAVES_SCHEMA}")
    located_df = _locate(
        spec.leaves(docs).selectExpr("key", "leaf AS claimed"), index_df
    )
    numbered_df = located_df.withColumn("row", monotonically_increasing_id())
    claims_df = stage(
        numbered_df.selectExpr("*", f"place DIV {spec.block_leaves} AS block"), "claims"
    )
    matched_df = claims_df.filter("place IS NOT NULL")
    batch_counts_df = summarize(
        matched_df, join_keys, portions=f"ceil(count(*) / {_PROOF_BATCH_SIZE})"
    )
    with_batch_counts_df = lookup_join(
        matched_df, stage(batch_counts_df, "demand"), join_keys, match_nulls=["tree"]
    )
    requests_df = summarize(
        with_batch_counts_df.selectExpr(
            "*", "pmod(xxhash64(row), portions) AS portion"
        ),
        [*join_keys, "portion"],
        asked="collect_list(struct(place, key, claimed))",
    )
    blocks_df = lookup_join(
        requests_df,
        _read_blocks_with_proofs(manifest),
        join_keys,
        match_nulls=["tree"],
        growth=None,
    )
    proofs_df = _resolve_proof_requests(
        repartition_across_cores(blocks_df, *join_keys, "portion"), spec
    )
    unmatched_df = claims_df.filter("place IS NULL").select("key", "claimed")
    return (
        proofs_df.unionByName(unmatched_df, allowMissingColumns=True)
        .select(
            F.col("key").alias(spec.key),
            "leaf",
            "subroot",
            lit(manifest.root).cast("string").alias("root"),
            "proof",
            compute_root_from_proof(F.col("claimed"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        .selectExpr("*", "(folded_root = root) IS TRUE AS verified")
    )
