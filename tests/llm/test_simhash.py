"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starloom.llm.queries import simhash_groups
from starloom.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from starloom.sources.literals import create_arrow_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, load_sample_texts


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "distance, segments, block_rows",
    [(4, 2, 16_384), (4, 2, 40), (7, 3, 100), (1, 4, 100)],
)
def test_index_matches_brute_force_even_with_split_buckets(
    spark, distance, segments, block_rows
):
    rng = random.Random(block_rows)

    def flip_random_bits(centre: int, n_bits: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(200)]
    values = {
        *centres,
        *(flip_random_bits(centre, distance + rng.randint(0, 1)) for centre in centres),
    }
    fingerprints = dict(
        enumerate(
            values
            | {flip_random_bits(2**64 - 1, rng.randint(1, 6)) for _ in range(200)}
        )
    )
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    fingerprints_df = create_arrow_dataframe(
        spark, signed_rows, "node long, fingerprint long"
    )
    edges_df = build_hamming_edges(
        fingerprints_df, distance, segments, block_rows, wave_rows=block_rows
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == brute_force_clusters(fingerprints, distance)


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    near_duplicates = [(1 << a | 1 << b,) * 2 for a, b in combinations(range(60), 2)]
    assert build_hamming_edges(
        create_arrow_dataframe(spark, near_duplicates, "node long, fingerprint long"), 4
    ).count() < 2 * len(near_duplicates)


def test_handles_edge_case_rows(odd_docs):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    rows = collect_by_doc_id(find_near_duplicate_groups(odd_docs))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == brute_force_clusters(fingerprints)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert (
        set(collect_by_doc_id(deduplicated_df)) == set(EDGE_CASE_TEXTS) - {1, 2, 4}
        and deduplicated_df.columns == odd_docs.columns
    )


def test_handles_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_query_matches_brute_force(spark, data_dirs):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in load_sample_texts(spark, data_dirs["small"]).items()
    }
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_clusters(fingerprints).items()
    }
    assert collect_by_doc_id(simhash_groups(spark, data_dirs["small"])) == expected
