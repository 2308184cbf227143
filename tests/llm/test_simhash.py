"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations
from operator import xor
from unittest.mock import patch

import numpy as np
import pytest
import xxhash

from shoptrail.llm import simhash
from shoptrail.operators import components
from shoptrail.session import preferred_config
from shoptrail.sources.literals import literal_table
from tests.llm import corpus

UINT64_MASK = (1 << 64) - 1


def fingerprint(text: str | None) -> int:
    words = corpus.split_words(text, lower=True)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts
    ]
    bit_counts = [np.sum(np.array(hashes, np.uint64) >> bit & 1) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def groups(nodes, edges) -> set[frozenset]:
    group_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if group_by_node[src] is not group_by_node[dst]:
            merged = group_by_node[src] | group_by_node[dst]
            group_by_node.update(dict.fromkeys(merged, merged))
    return set(group_by_node.values())


def group_near_duplicates(fingerprints, distance: int = 4) -> set[frozenset]:
    pairs = combinations(set(fingerprints), 2)
    edges = (
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    )
    return groups(fingerprints, edges)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    edited = [
        (n, corpus.generate_text(n % 5, 400) + f" {corpus.generate_text(n, n % 4)}")
        for n in range(10, 60)
    ]
    return (
        edited
        + [(n, corpus.generate_text(7, 50)) for n in range(100, 140)]
        + corpus.edge_case_rows()
    )


def get_min_id_by_fingerprint(rows: list[tuple]) -> dict[int, int | None]:
    """Map each fingerprint to the minimum document ID in its near-duplicate group."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    return {
        member: min(
            (n for n, fp in fingerprints if fp in group and n is not None), default=None
        )
        for group in group_near_duplicates([fp for _, fp in fingerprints])
        for member in group
    }


def test_fingerprints_and_groups_match_brute_force_reference(spark, rows):
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, rows), "fingerprint", "group"
    )
    actual = simhash.find_near_duplicate_groups(docs).collect()
    min_ids = get_min_id_by_fingerprint(rows)
    expected = [(doc_id, fp := fingerprint(text), min_ids[fp]) for doc_id, text in rows]
    assert Counter(
        (n, fp & UINT64_MASK, min_id) for n, fp, min_id in actual
    ) == Counter(expected)
    assert len(set(min_ids.values())) < len(min_ids)


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows):
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows), "fingerprint")
    deduped_df = simhash.drop_near_duplicates(docs)
    actual = deduped_df.collect()
    min_ids = get_min_id_by_fingerprint(rows)
    assert (
        len(actual)
        == len(group_near_duplicates(min_ids))
        == len({fingerprint(row.text) for row in actual})
    )
    assert all(row.doc_id == min_ids[fingerprint(row.text)] for row in actual)
    assert deduped_df.columns == docs.columns and corpus.keeps_clashing_columns(
        actual, "fingerprint"
    )


@pytest.mark.parametrize("distance, tile_size", [(4, 1_024), (4, 20), (3, 2), (0, 8)])
def test_edges_connect_all_near_duplicates_and_no_others(spark, distance, tile_size):
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    boundary_cases = [
        flip_bits(centre, distance + n % 2) for n, centre in enumerate(centres)
    ]
    cluster = [
        flip_bits(centres[0], rng.randint(1, 7), range(20, 44)) for _ in range(400)
    ]
    fingerprints = (
        np.array(centres + boundary_cases + cluster, np.uint64).view(np.int64).tolist()
    )
    df = literal_table(spark, zip(fingerprints), "fingerprint BIGINT")
    edges = simhash.find_near_duplicate_edges(df, distance, tile_size).collect()
    assert groups(fingerprints, edges) == group_near_duplicates(fingerprints, distance)


def test_dense_cluster_is_not_expanded_into_all_pairs(spark):
    cluster = [(1 << a | 1 << b,) for a, b in combinations(range(60), 2)]
    num_edges = simhash.find_near_duplicate_edges(
        literal_table(spark, cluster, "fingerprint BIGINT")
    ).count()
    assert len(cluster) - 1 <= num_edges < len(cluster) ** 2 / 50


@pytest.mark.parametrize("remaining_links, levels", [(10**6, [1]), (200, [2, 3])])
def test_near_duplicate_chains_are_contracted_only_while_above_edge_limit(
    spark, monkeypatch, remaining_links, levels
):
    rng, fingerprints = random.Random(0), set()
    for _ in range(3):
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(63), 4)) for _ in range(120)
        )
        fingerprints.update(accumulate(flip_masks, xor, initial=rng.getrandbits(63)))
    df = literal_table(spark, zip(fingerprints), "fingerprint BIGINT")
    monkeypatch.setattr(components, "MAX_REMAINING_LINKS", remaining_links)
    with (
        preferred_config(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
        patch.object(components, "_Level", wraps=components._Level) as level_spy,
    ):
        grouped = simhash._with_group(df, df, 4).collect()
    assert (
        len(grouped) == len(fingerprints) and len({row.group for row in grouped}) == 3
    )
    assert groups(fingerprints, grouped) == group_near_duplicates(fingerprints)
    assert level_spy.call_count in levels


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.documents(spark, [])
    assert simhash.find_near_duplicate_groups(empty_df).collect() == []
    assert simhash.drop_near_duplicates(empty_df).collect() == []
