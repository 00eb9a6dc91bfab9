"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from routeshift.llm import queries
from routeshift.llm.simhash import find_near_duplicate_groups
from routeshift.llm.vantage_points import (
    find_hamming_pairs,
    search_vp_tree,
    shard_fingerprints,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df


def reference_fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(rows: list[tuple], radius: int) -> list[tuple]:
    simhashes = [reference_fingerprint(text) for _, text in rows]
    components = {simhash: {simhash} for simhash in simhashes}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= radius:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    docs_with_ids = [
        (doc_id, simhash)
        for (doc_id, _), simhash in zip(rows, simhashes)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            simhash,
            min(
                (
                    other_id
                    for other_id, other_hash in docs_with_ids
                    if other_hash in components[simhash]
                ),
                default=None,
            ),
        )
        for (doc_id, _), simhash in zip(rows, simhashes)
    ]


def collect_unsigned_fingerprints(df) -> list[tuple]:
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in df.collect()
    ]


@pytest.fixture(scope="module")
def fingerprints() -> np.ndarray:
    """Generate fingerprints that include random values, chains of bit flips and one dense cluster."""
    rng = Random(1)
    values = [0, 2**64 - 1, *range(128), *(rng.getrandbits(64) for _ in range(500))]
    for _ in range(700):
        values.append(
            rng.choice(values[-300:])
            ^ 1 << rng.randrange(64)
            ^ rng.randrange(2) << rng.randrange(64)
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


def brute_force_pairs(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    bits = fingerprints.view(np.uint64)
    return list(
        zip(*np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= radius, 1)))
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_vp_tree_finds_each_pair_within_radius_once(fingerprints, radius):
    actual = [
        pair
        for left, right in search_vp_tree(fingerprints.view(np.uint64), radius)
        for pair in zip(left, right)
    ]
    assert sorted(actual) == brute_force_pairs(fingerprints, radius)


def test_overlapping_shards_respect_size_limit_and_yield_each_pair_once(
    spark, fingerprints
):
    df = make_df(spark, "fingerprint bigint", zip(fingerprints.tolist()))
    shard_sizes = [
        row["count"]
        for row in shard_fingerprints(df, 2, 400).groupBy("node").count().collect()
    ]
    assert (
        len(shard_sizes) > 4
        and max(shard_sizes) <= 400
        and sum(shard_sizes) < 2 * len(fingerprints)
    )
    assert_same_rows(
        find_hamming_pairs(df, 2, 400),
        fingerprints[np.array(brute_force_pairs(fingerprints, 2))].tolist(),
    )


def test_groups_near_duplicates_transitively_across_shards(spark):
    rng, texts = Random(2), []
    for _ in range(12):
        words = prose(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = reference_components(rows, 3)
    simhash_by_id = {doc_id: simhash for doc_id, simhash, _ in expected}
    assert any(
        (simhash ^ simhash_by_id[component_id]).bit_count() > 3
        for _, simhash, component_id in expected
    )
    assert_same_rows(
        collect_unsigned_fingerprints(
            find_near_duplicate_groups(
                make_df(spark, DOCUMENTS_SCHEMA, rows), max_distance=3, shard_size=70
            )
        ),
        expected,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "a b c " * 30_000 + prose(Random(3), 9000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "two\twords"),
        (50, "two\twords"),
        (None, "ONE"),
        (None, "nameless"),
        (51, long_text),
    ]
    docs = with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "fingerprint", "component_id", "node"
    )
    assert_same_rows(
        collect_unsigned_fingerprints(find_near_duplicate_groups(docs)),
        reference_components(rows, 2),
    )
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_handles_skew_from_large_duplicate_group(spark):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'the same text', string(id)) AS text"
    )
    component_sizes_df = (
        find_near_duplicate_groups(docs).groupBy("component_id").count()
    )
    assert_same_rows(component_sizes_df.filter("count > 1"), [(1, 30_000)])


def test_sample_corpus_groups_match_brute_force(spark, small_dir):
    rows = [
        row[:2] for row in queries.read_table(spark, small_dir, "documents").collect()
    ]
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in reference_components(rows, 2)
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected)
