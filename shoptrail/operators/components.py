"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.functions.sql import aliased_columns
from shoptrail.operators.joins import Salting
from shoptrail.sources.scratch import materialize

# A contracted graph with this many edges (counting both directions) needs tens of MB in one task.
MAX_REMAINING_LINKS = 1_000_000


def connected_components(
    edges: DataFrame, small_graph_solver: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Label each ``node`` connected to another with a ``component``, the ID of one of its members.

    ``edges`` has the columns ``src`` and ``dst``. The graph is contracted until no edges remain:
    each node merges into the node with the smallest hash among itself and its neighbours. Rehashing
    at each level shrinks even long chains by a constant factor, so the number of levels is
    logarithmic (randomised contraction, Bögeholz, Brand and Todor, 2020). A leaf node inherits its
    neighbour's component, so a star of any size takes one level.

    Each level has a fixed planning and job overhead, however few edges remain. If
    ``small_graph_solver`` is given, contraction stops once a level leaves at most
    ``MAX_REMAINING_LINKS`` edges. It receives those edges and returns each node with its component.
    """
    levels = []
    symmetric_edges = _symmetrize_edges(edges.select("src", "dst"))
    while (edge_count := symmetric_edges.count()) > (
        MAX_REMAINING_LINKS if small_graph_solver and levels else 0
    ):
        levels.append(_Level(symmetric_edges, seed=len(levels)))
        symmetric_edges = levels[-1].contracted()

    coarsest_components = (
        small_graph_solver(symmetric_edges.filter("node < near").toDF("src", "dst"))
        if edge_count
        else symmetric_edges.limit(0)
    )
    components = coarsest_components.toDF("node", "component")
    for level in reversed(levels):
        components = level.labelled(components)
    return components


class _Level:
    """One contraction step that maps each node to a ``leader`` and each leaf to ``only_neighbour``."""

    def __init__(self, edges: DataFrame, seed: int):
        ranked_endpoints = [
            f"(xxhash64({endpoint}, {seed}) AS rank, {endpoint} AS id)"
            for endpoint in edges.columns
        ]
        leader_aggs = aliased_columns(
            leader=f"min(least({', '.join(ranked_endpoints)})).id",
            only_neighbour="IF(count(*) = 1, min(near), NULL)",
        )
        self._links = edges
        self._nodes = materialize(edges.groupBy("node").agg(*leader_aggs))
        # A leader has an edge to each follower, so salting by degree covers every join in the level.
        self._salting = Salting(edges, ["node"])

    def contracted(self) -> DataFrame:
        """Return the edges between the leaders of non-leaf nodes."""
        internal_nodes = self._nodes.filter("only_neighbour IS NULL").select(
            "node", "leader"
        )
        src_mapped = self._join(self._links.filter("node < near"), internal_nodes)
        both_mapped = self._join(
            src_mapped.selectExpr("near AS node", "leader AS near"), internal_nodes
        )
        return _symmetrize_edges(both_mapped.select("near", "leader"))

    def labelled(self, contracted_components: DataFrame) -> DataFrame:
        """Propagate ``component`` labels from the contracted graph to this level's nodes."""
        followers = self._nodes.selectExpr(
            "node AS follower", "leader AS node", "only_neighbour"
        )
        node_components = self._join(followers, contracted_components, "left").select(
            *aliased_columns(component="coalesce(component, node)", node="follower"),
            "only_neighbour",
        )
        leaves = self._nodes.selectExpr("node AS leaf", "only_neighbour AS node")
        leaves = self._join(leaves, node_components).select("leaf", "component")
        internal_nodes = node_components.filter("only_neighbour IS NULL").select(
            "node", "component"
        )
        return materialize(internal_nodes.union(leaves))

    def _join(self, rows: DataFrame, nodes: DataFrame, how: str = "inner") -> DataFrame:
        # Force a sort-merge join: broadcasts are only freed on GC and would accumulate across levels.
        return self._salting.join(rows, nodes.hint("merge"), how)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    symmetric_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (node, near)")
    )
    return materialize(symmetric_edges.distinct())
