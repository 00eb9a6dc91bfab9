"""Test stored Merkle trees against a pure-Python reference that hashes level by level."""

from collections.abc import Sequence
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from routeshift.llm import queries
from routeshift.llm.merkle import (
    Manifest,
    ManifestSpec,
    verify_documents,
    write_manifest,
)
from routeshift.llm.merkle_blocks import BlockLayout
from routeshift.session import temporary_settings
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, with_extra_columns
from tests.support import NO_BROADCAST, assert_same_rows, final_plan, make_df

FIELDS = ManifestSpec().fields
SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"

Proof = list[tuple[str, str]]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: Sequence) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def fold(node: str, proof: Proof) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def build_reference_tree(nodes: list[str], fan_out: int) -> tuple[str, list[Proof]]:
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // span, fan_out)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * fan_out
    return nodes[0], proofs


def build_reference_manifest(
    rows: Sequence[Sequence], fan_out: int
) -> tuple[str, dict[str, tuple[str, Proof]]]:
    """Return the root hash and a mapping from each leaf hash to its subroot and first inclusion proof."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], compute_leaf_hash(row))
    )
    leaves_by_source = [
        [compute_leaf_hash(row) for row in sorted_rows if row[1] == source]
        for source in sources
    ]
    subtrees = [build_reference_tree(leaves, fan_out) for leaves in leaves_by_source]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    proofs_by_leaf = {}
    for leaves, (subroot, proofs), subroot_proof in zip(
        leaves_by_source, subtrees, subroot_proofs
    ):
        for leaf, proof in zip(leaves, proofs):
            proofs_by_leaf.setdefault(leaf, (subroot, proof + subroot_proof))
    return root, proofs_by_leaf


def recursive_order(
    layout: BlockLayout, top: int, bottom: int, index: int
) -> list[tuple[int, int]]:
    """Return a subtree's nodes from level ``top`` down to ``bottom``, ordered by the layout's recursive definition."""
    if top == bottom:
        return [(top, index)] if index < layout.width(top) else []
    split_level = top - (top - bottom + 1) // 2
    span = layout.fan_out ** (top - split_level)
    subtrees = (
        recursive_order(layout, split_level, bottom, child)
        for child in range(index * span, (index + 1) * span)
    )
    return sum(subtrees, recursive_order(layout, top, split_level + 1, index))


@pytest.mark.parametrize(
    ("fan_out", "height"), [(2, 0), (2, 1), (2, 4), (2, 7), (3, 3), (16, 2)]
)
def test_addresses_are_contiguous_in_recursive_order(fan_out, height):
    for num_leaves in {
        1,
        *Random(1).choices(range(1, fan_out**height + 1), k=12),
        fan_out**height,
    }:
        layout = BlockLayout(fan_out, height, num_leaves)
        order = recursive_order(layout, height, 0, 0)
        assert [
            layout.address(level, np.array([index]))[0] for level, index in order
        ] == list(range(len(order)))


@pytest.mark.parametrize(
    "spec", [ManifestSpec(), ManifestSpec(fan_out=2, block_height=3)]
)
def test_proofs_match_reference_tree_on_edge_cases(spark, tmp_path, spec):
    source_sizes = {
        None: 17,
        "": 1,
        "Z": 16,
        "a": 257,
        "é": 2,
        "ｚ": 64,
        "😀": 65,
        **{f"s{n}": 1 for n in range(12)},
    }
    rng = Random(2)
    rows = [
        (rng.randrange(-99, 999), source, "en", 1, "x")
        for source, n in source_sizes.items()
        for _ in range(n)
    ]
    rows += [
        (None if i % 2 else 5, "odd", None, None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs = with_extra_columns(
        make_df(spark, SCHEMA, rows), "leaf", "tree", "place", "root"
    ).repartition(5)
    root, proofs = build_reference_manifest(rows, spec.fan_out)
    with temporary_settings(spark, NO_BROADCAST if spec.fan_out == 2 else {}):
        write_manifest(docs, str(tmp_path), spec)
        result_df = verify_documents(docs, Manifest.read(spark, str(tmp_path)))
        plan = final_plan(result_df)
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert_same_rows(
        [
            (*row[:3], list(map(tuple, row.proof)), row.root, *row[-2:])
            for row in result_df.collect()
        ],
        [
            (
                row[0],
                compute_leaf_hash(row),
                *proofs[compute_leaf_hash(row)],
                root,
                root,
                True,
            )
            for row in rows
        ],
    )


def test_modified_and_unknown_rows_fail_verification(spark, tmp_path):
    manifest = write_manifest(
        make_df(spark, SCHEMA, [(doc_id, "web", "en", 2, "") for doc_id in range(6)]),
        str(tmp_path),
    )
    # Simulate corruption, one field per row.
    modified_rows = [
        (0, "web", "en", 2, ""),
        (1, "book", "en", 2, ""),
        (2, "web", "fr", 2, ""),
        (3, "web", "en", 3, ""),
    ]
    modified_rows += [
        (4, "web", "en", 2, None),
        (5, "we", "ben", 2, ""),
        (6, "web", "en", 2, ""),
    ]
    results = collect_sorted_by_id(
        verify_documents(
            make_df(spark, SCHEMA, modified_rows + modified_rows[1:2] * 1200), manifest
        ).drop("proof")
    )
    assert [row.verified for row in results] == [True] + [False] * 1206
    assert tuple(results[-1]) == (6, None, None, manifest.root, None, False)
    with pytest.raises(FileExistsError):
        write_manifest(make_df(spark, SCHEMA, modified_rows), str(tmp_path))


@pytest.mark.parametrize("rows", [[], [(1, "web", "en", 3, "one")]])
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(
    spark, tmp_path, rows
):
    manifest = write_manifest(make_df(spark, SCHEMA, rows), str(tmp_path))
    assert manifest.root == (compute_leaf_hash(rows[0]) if rows else None)
    result = verify_documents(
        make_df(spark, SCHEMA, [(1, "web", "en", 3, "one")]), manifest
    ).first()
    assert (result.proof, result.verified) == (([], True) if rows else (None, False))


def test_sample_documents_verify_against_their_manifest(spark, small_dir, tmp_path):
    rows = queries.read_table(spark, small_dir, "documents").select(*FIELDS).collect()
    root, proofs = build_reference_manifest(rows, 16)
    expected = {(row.source, proofs[compute_leaf_hash(row)][0], root) for row in rows}
    assert_same_rows(
        queries.dataset_manifest(spark, small_dir, str(tmp_path)), expected
    )
    result_df = queries.manifest_check(spark, small_dir, str(tmp_path))
    assert_same_rows(
        result_df, [(row.doc_id, compute_leaf_hash(row), True) for row in rows]
    )
