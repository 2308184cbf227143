"""Page-level graph metrics computed over the observed navigation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import aliased_columns, quote
from shoptrail.operators.graph import breadth_first_search, solve_linear
from shoptrail.operators.joins import salted_join
from shoptrail.sources.scratch import materialize

HOME_PAGE = "/"


def page_importance(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank with an L1 error of at most ``tolerance``.

    Rank from random jumps and dangling nodes is distributed uniformly across pages, so every page
    gets the same seed value and the solution is normalized to sum to one.
    """
    edges = _build_edges(transitions, weight=f"{damping}D * move_share")
    pages = _build_nodes(edges)
    error_expr = f"2 * sum(abs(rank_residual)) / (1 - {damping}D) / abs(sum(rank))"
    ranks = solve_linear(
        edges, pages.selectExpr("node", "1D AS rank"), error_expr, tolerance
    )
    total_rank = ranks.selectExpr("coalesce(sum(rank), 1)").first()[0]
    score_cols = aliased_columns(page_path="node", importance=f"rank / {total_rank}D")
    return pages.join(ranks, "node").select(*score_cols, "in_links", "out_links")


def click_depth(transitions: DataFrame) -> DataFrame:
    """Return each page's minimum observed click depth from the home page, and its parent page.

    Ties between parents are broken by choosing the lexicographically smallest path.
    """
    edges = _build_edges(transitions)
    pages = _build_nodes(edges)
    reachable_pages = breadth_first_search(
        edges, pages.filter(f"node = {quote(HOME_PAGE)}")
    )
    depth_cols = aliased_columns(
        page_path="node", click_depth="depth", parent_path="parent"
    )
    return pages.join(reachable_pages, "node", "left").select(*depth_cols)


def page_cart_probability(paths: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Estimate each page's probability of an eventual cart add, using a Markov chain of ``paths``.

    The error in a probability is bounded by the maximum residual times the expected number of
    remaining steps. The solver therefore also computes the expected steps, which guarantees that
    every probability is within ``tolerance``.
    """
    transitions = materialize(
        paths.groupBy(*aliased_columns(node="page_path"), "next_path").agg(
            *aliased_columns(
                moves="count(*)", adds="count_if(next_path IS NULL AND ends_in_cart)"
            )
        )
    )
    page_aggs = aliased_columns(
        visits="sum(moves)",
        direct_adds="sum(adds)",
        exits="sum(IF(next_path IS NULL, moves - adds, 0))",
    )
    pages = materialize(transitions.groupBy("node").agg(*page_aggs))
    outbound_transitions = salted_join(
        transitions.filter("next_path IS NOT NULL"), pages, ["node"], "inner"
    )
    # A page's value depends on its successors, so reverse the edges to propagate values backward.
    edges = materialize(
        outbound_transitions.select(
            *aliased_columns(src="next_path", dst="node", weight="moves / visits")
        )
    )
    seeds = pages.select(
        "node", *aliased_columns(carts="direct_adds / visits", steps="1D")
    )
    max_steps_expr = "max(steps) / (1 - max(abs(steps_residual)))"
    bound_expr = f"max(abs(carts_residual)) * {max_steps_expr}"
    error_expr = f"IF(max(abs(steps_residual)) < 1, {bound_expr}, double('inf'))"
    probabilities = solve_linear(edges, seeds, error_expr, tolerance)

    clamped_expr = "least(1D, greatest(0D, carts)) AS cart_probability"
    scored_pages = pages.join(probabilities.selectExpr("node", clamped_expr), "node")
    return scored_pages.withColumnRenamed("node", "page_path")


def _build_edges(transitions: DataFrame, **weight: str) -> DataFrame:
    return materialize(
        transitions.select(*aliased_columns(src="from_path", dst="to_path", **weight))
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, dst, true, src, false) AS (node, inbound)")
    degree_aggs = aliased_columns(
        in_links="count_if(inbound)", out_links="count_if(NOT inbound)"
    )
    return materialize(endpoints.groupBy("node").agg(*degree_aggs))
