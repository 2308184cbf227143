"""Tests for connected components against a pure-Python reference on varied graph topologies."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

from shoptrail.operators import components
from shoptrail.sources.literals import literal_table


def compute_spark_components(spark, edges: list[tuple]) -> set[frozenset]:
    edges_df = literal_table(spark, edges, "src BIGINT, dst BIGINT")
    rows = components.connected_components(edges_df).collect()
    nodes_by_component = defaultdict(set)
    for node, component_id in rows:
        nodes_by_component[component_id].add(node)
    assert len(rows) == len({node for node, _ in rows})
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )
    return set(map(frozenset, nodes_by_component.values()))


def compute_reference_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        if None not in edge and edge[0] != edge[1]:
            merged = frozenset(edge).union(
                *(component_by_node.get(node, ()) for node in edge)
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_components_match_reference_implementation(spark):
    randrange = random.Random(0).randrange
    edges = [
        *pairwise(range(100)),
        *combinations(range(100, 110), 2),
        *((node, randrange(200, node)) for node in range(201, 500)),
        *((randrange(500, 900), randrange(500, 900)) for _ in range(220)),
        *((99, leaf) for leaf in range(1_000, 1_600)),
        *[(-1, -2), (-2, -1), (-1, -2), (-3, -3), (-4, None), (None, None)],
    ]
    assert compute_spark_components(spark, edges) == compute_reference_components(edges)


def test_stars_and_pairs_converge_in_one_level(spark):
    edges = [(0, leaf) for leaf in range(1, 2_000)] + [(-1, -2), (-3, -4), (-4, -5)]
    with patch.object(components, "_Level", wraps=components._Level) as level_spy:
        assert compute_spark_components(spark, edges) == compute_reference_components(
            edges
        )
    assert level_spy.call_count == 1


def test_query_plans_use_no_broadcast_joins(spark, capsys):
    with patch.object(
        components, "materialize", wraps=components.materialize
    ) as materialize_spy:
        assert compute_spark_components(spark, list(pairwise(range(6)))) == {
            frozenset(range(6))
        }
    for call in materialize_spy.call_args_list:
        call.args[0].explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_empty_or_self_loop_only_graph_has_no_components(spark):
    assert (
        compute_spark_components(spark, [])
        == compute_spark_components(spark, [(1, 1)])
        == set()
    )
