"""Test graph-based approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from shoptrail.llm.neighbours import build_index, search_index
from shoptrail.llm.proximity_graph import (
    NO_NODE,
    GraphParams,
    build_graph,
    search_graph,
)
from shoptrail.sources.literals import literal_table
from shoptrail.sources.scratch import materialize
from tests.llm import corpus

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def generate_vectors(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 32))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (count, 1))
        vectors[500] *= 1e60
    if kind == "clusters":
        vectors = vectors[rng.integers(25, size=count)] + rng.normal(
            0, 0.1, vectors.shape
        )
    if kind == "a crowd of near copies":
        vectors[::3] = vectors[0] + rng.normal(0, 0.01, vectors[::3].shape)
    if kind == "a single direction":
        vectors = np.abs(vectors[:, :1]) * vectors[0]
    return vectors


@pytest.mark.parametrize(
    "kind",
    [
        "even",
        "uneven lengths",
        "clusters",
        "a crowd of near copies",
        "a single direction",
    ],
)
def test_graph_search_recall_is_at_least_90_percent(kind):
    vectors, queries = np.split(generate_vectors(kind, 2_150), [2_000])
    edges = build_graph(vectors, GraphParams())
    assert edges.shape == (2_000, 32) and (edges != np.arange(2_000)[:, None]).all()
    assert all(
        len(set(ids)) == len(ids) > 0 for ids in (row[row != NO_NODE] for row in edges)
    )
    expected = np.argsort(-queries @ vectors.T)[:, :20]
    actual = search_graph(vectors, edges, queries, beam=96)
    assert np.mean([np.isin(*pair) for pair in zip(expected, actual)]) >= 0.9


def test_recall_and_exact_scores_across_shards_and_query_blocks(spark):
    vectors = generate_vectors("even", 3_000)
    vectors[::3] = vectors[0]
    vectors_df = literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    index = materialize(build_index(vectors_df, shard_rows=1_000))
    assert sorted(n for (n,) in index.selectExpr("explode(vec_ids)").collect()) == [
        *range(3_000)
    ]

    neighbours = defaultdict(list)
    queries = vectors_df.filter("vec_id % 20 = 0")
    for row in sorted(search_index(index, queries, 20, block_rows=60).collect()):
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )

    def exact_search(query: int) -> list[int]:
        ranked_ids = np.argsort(-(vectors * vectors[query]).sum(axis=1), kind="stable")
        return ranked_ids[ranked_ids != query][:20].tolist()

    assert [len(neighbours[query]) for query in range(0, 3_000, 20)] == [20] * 150
    assert (
        np.mean(
            [np.isin(exact_search(query), ids) for query, ids in neighbours.items()]
        )
        >= 0.9
    )
    assert neighbours[0] == exact_search(0) == [*range(3, 63, 3)]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (4, [-3.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [rows[0], (None, [9.0, 9.0]), (5, [1.0] * 3), (6, [1e100] * 3)]
    rows += enumerate(invalid_vectors, 10)
    vectors_df = corpus.with_clashing_columns(
        literal_table(spark, rows, SCHEMA), "shard", "width"
    )
    queries = vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4, 6)")
    actual = search_index(materialize(build_index(vectors_df)), queries, k=20).collect()
    large_score = pytest.approx(3e100)
    assert sorted(actual) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
        (5, 1, 6, large_score),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = literal_table(spark, [], SCHEMA)
    assert (
        search_index(materialize(build_index(empty_df)), empty_df, k=3).collect() == []
    )
