"""Test SimHash fingerprints, similarity edges and near-duplicate groups against brute-force references."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gridloom.errors import InputError
from gridloom.llm import simhash
from gridloom.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    executed_plans,
    make_df,
    collect_tuples,
    settings,
    without_broadcasts,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(LOWER))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_edges(fingerprints: list[int], max_distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def reference_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_fingerprints_df(spark, fingerprints: list[int]):
    rows = [
        {"node": node, "fingerprint": bits - (bits >> 63 << 64)}
        for node, bits in enumerate(fingerprints)
    ]
    return make_df(spark, "node long, fingerprint long", rows)


def test_groups_match_brute_force(spark):
    variants = [
        f"{prose(seed, 400)} {prose(100 + suffix_length, suffix_length)}"
        for seed in range(5)
        for suffix_length in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(9, 9000),
        prose(0, 400).upper(),
        *variants,
        *map(prose, range(20, 50)),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    expected = reference_components(len(texts), reference_edges(fingerprints, 3))
    assert len(set(expected)) < len(set(fingerprints)) < len(texts)
    groups = collect_sorted(simhash.find_near_duplicate_groups(documents(spark, texts)))
    assert [(row.fingerprint % 2**64, row.component_id) for row in groups] == list(
        zip(fingerprints, expected)
    )


@pytest.mark.parametrize(
    ("distance", "grids"), [(3, 2), (3, 1), (3, 4), (5, 2), (1, 1)]
)
def test_range_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, grids
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]
    variants = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), flips % (distance + 2)))
        for centre in centres
        for flips in range(25)
    }
    fingerprints = sorted(variants)
    actual = simhash.find_similar_fingerprints(
        make_fingerprints_df(spark, fingerprints), distance, grids
    ).collect()
    assert {
        tuple(sorted((node, neighbour)))
        for node, neighbours in actual
        for neighbour in neighbours
    } == reference_edges(fingerprints, distance)


def test_oversized_cell_is_split_without_losing_edges(spark, monkeypatch):
    # Every segment has one bit set, so all of these fingerprints map to the same point.
    fingerprints = [
        0x5555_5555_5555_5555 ^ int(f"{swap_mask:b}".replace("1", "3"), 4)
        for swap_mask in range(1024)
    ]
    monkeypatch.setattr(simhash, "_BLOCK_POINTS", 256)
    with without_broadcasts(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        actual = simhash.find_similar_fingerprints(
            make_fingerprints_df(spark, fingerprints)
        ).collect()
    assert {
        tuple(sorted((node, neighbour)))
        for node, neighbours in actual
        for neighbour in neighbours
    } == reference_edges(fingerprints, 3)


def test_fine_cells_prune_most_candidate_pairs_in_dense_coarse_cell():
    half_fingerprints = np.tile(
        np.random.default_rng(0).integers(0, 1 << 32, 5000, np.uint64), 2
    )
    pairs = simhash._iter_candidate_pairs(
        half_fingerprints, np.zeros(10_000, int), np.arange(10_000) >= 5000, 3
    )
    assert sum(len(probes) for probes, _ in pairs) < 0.01 * 5000**2


def test_connected_components_of_chain_and_star_across_partitions(spark):
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((699, leaf) for leaf in range(150, 699)),
        (700, 700),
    ]
    rng.shuffle(edges)
    edges_df = make_df(
        spark,
        "node long, partners array<long>",
        [{"node": a, "partners": [b]} for a, b in edges],
    )
    with without_broadcasts(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        actual = collect_tuples(connected_components(edges_df.repartition(4)))
    assert actual == [
        (node, component_id)
        for node, component_id in enumerate(reference_components(701, edges))
        if component_id < node
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, prose(0)),
        (3, prose(0).upper()),
        (3, prose(0).upper()),
        (None, prose(1)),
        (7, None),
        (8, ""),
    ]
    # Document 10 has two versions, one of which duplicates document 9.
    rows += [(9, prose(2)), (10, prose(2)), (10, prose(3)), (11, prose(4))]
    docs = with_clashing_columns(
        documents(
            spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "fingerprint", "place") == [
        (doc_id, "mine", "mine") for doc_id in (None, 3, 7, 9, 11)
    ]


def test_unique_ids_avoid_text_shuffle_and_non_integer_ids_are_rejected(spark):
    docs = documents(spark, map(prose, [0, 1, 0]))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    with executed_plans(spark) as plans:
        assert collect_tuples(deduplicated_df, "doc_id") == [(0,), (1,)]
    assert plans and "Exchange hashpartitioning" not in "".join(plans)
    with pytest.raises(InputError, match="integer"):
        simhash.find_near_duplicate_groups(
            docs.selectExpr("concat('doc ', doc_id) AS doc_id", "text")
        )
