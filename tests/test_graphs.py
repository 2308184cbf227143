"""Tests for iterative graph jobs against dense linear algebra and standard graph algorithms."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from shoptrail import EXAMPLE_SHOP
from shoptrail.customers.identity import stitch_identities
from shoptrail.customers.jobs import customer_funnel, markov_attribution
from shoptrail.journeys import jobs, navigation, site_graph
from shoptrail.operators import graph
from shoptrail.sources.literals import literal_table
from shoptrail.sources.shop import Shop
from tests.builders import event, make_df, write_shop
from tests.compare import run_reference_sql, to_sorted_tuples

# Synthetic sessions: each letter is a page view, "/" is the home page and "+" is an add-to-cart.
# Pages x and y are unreachable from the home page.
SESSION_PATHS = [
    "/ab+",
    "/aab",
    "/cb",
    "/c+d",
    "xy",
    "xa",
    "/de",
    "a/",
    "+",
    "z",
    "/bfg+",
]


def write_shop_from_paths(data_dir, session_paths: list[str]) -> str:
    """Write a shop dataset with one session for each entry in ``session_paths``."""
    events = [
        event(
            "add_to_cart" if page == "+" else "page_view",
            "u",
            session_id,
            offset_micros,
            path=f"/{page.strip('/')}",
        )
        for session_id, session_path in enumerate(session_paths)
        for offset_micros, page in enumerate(session_path)
    ]
    return write_shop(data_dir, events)


@pytest.fixture(params=["sample", "odd", "walks"])
def shop(request, spark, data_root, odd_shop, tmp_path) -> Shop:
    data_dirs = {
        "sample": data_root / "sf0.01",
        "odd": odd_shop,
        "walks": write_shop_from_paths(tmp_path, SESSION_PATHS),
    }
    return Shop(spark, data_dirs[request.param], EXAMPLE_SHOP)


def compute_absorption_probabilities(
    paths: list[list], goal, removed_state=None
) -> dict:
    """Return each state's probability of reaching ``goal`` in the Markov chain fit to ``paths``."""
    states = list({state for path in paths for state in path} | {goal})
    state_index = {state: i for i, state in enumerate(states)}
    transition_matrix = np.zeros((len(states), len(states)))
    for path in paths:
        for source, target in pairwise(path):
            transition_matrix[state_index[source], state_index[target]] += (
                source != removed_state
            )
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    identity = np.eye(len(states))
    return dict(
        zip(
            states,
            np.linalg.solve(identity - transition_matrix, identity[state_index[goal]]),
        )
    )


def test_page_importance_matches_exact_pagerank(shop):
    edges = to_sorted_tuples(
        run_reference_sql("page_transitions", shop.data_dir),
        "from_path",
        "to_path",
        "move_share",
    )
    pages = pd.Index(sorted({page for edge in edges for page in edge[:2]}))
    transition_matrix = np.zeros((len(pages), len(pages)))
    for source, target, probability in edges:
        transition_matrix[pages.get_loc(source), pages.get_loc(target)] = probability
    degrees = list(
        zip(
            pages,
            (transition_matrix > 0).sum(axis=0),
            (transition_matrix > 0).sum(axis=1),
        )
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1 / len(pages)
    teleport_vector = np.full(len(pages), 0.15 / len(pages))
    expected_ranks = np.linalg.solve(
        np.eye(len(pages)) - 0.85 * transition_matrix.T, teleport_vector
    )

    transitions_df = navigation.page_transitions(shop.shop_events())
    result = site_graph.page_importance(transitions_df).toArrow()
    assert to_sorted_tuples(result, "page_path", "in_links", "out_links") == degrees
    assert [row[1] for row in to_sorted_tuples(result)] == pytest.approx(
        expected_ranks, abs=1e-10
    )


def test_click_depth_matches_breadth_first_search(shop):
    edges = to_sorted_tuples(
        run_reference_sql("page_transitions", shop.data_dir), "from_path", "to_path"
    )
    depth_and_parent = {"/": (0, None)}
    frontier = {"/"}
    while frontier:
        visited = set(depth_and_parent)
        for source, target in edges:
            if source in frontier:
                depth_and_parent.setdefault(
                    target, (depth_and_parent[source][0] + 1, source)
                )
        frontier = set(depth_and_parent) - visited
    pages = sorted({page for edge in edges for page in edge})

    result_df = site_graph.click_depth(navigation.page_transitions(shop.shop_events()))
    assert to_sorted_tuples(result_df) == [
        (page, *depth_and_parent.get(page, (None, None))) for page in pages
    ]


def test_page_cart_probability_matches_absorption_probabilities(shop):
    paths = [
        [*path, added_to_cart]
        for path, added_to_cart in to_sorted_tuples(
            run_reference_sql("cart_walks", shop.data_dir)
        )
    ]
    expected_probabilities = compute_absorption_probabilities(paths, goal=True)
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    visit_counts = Counter(page for path in paths for page in path[:-1])

    steps_df = navigation.build_paths_to_cart(shop.shop_events())
    assert to_sorted_tuples(site_graph.page_cart_probability(steps_df)) == [
        (
            page,
            count,
            transition_counts[page, True],
            transition_counts[page, False],
            pytest.approx(expected_probabilities[page], abs=0.001),
        )
        for page, count in sorted(visit_counts.items())
    ]


def test_six_page_cycle_converges_within_twenty_iterations(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, graph.log.name):
        result_df = jobs.page_cart_probability(
            spark, write_shop_from_paths(tmp_path, ["abcdef" * 100 + "+"])
        )
    assert (
        to_sorted_tuples(result_df, "cart_probability")
        == [(pytest.approx(1, abs=0.001),)] * 6
    )
    iterations, error = caplog.records[-1].args
    assert iterations <= 20 and error <= 0.001


def test_solver_converges_on_cycle_with_tiny_exit_probability(spark, monkeypatch):
    monkeypatch.setattr(graph, "FIRST_CYCLE", 1)
    cycle_edges = [("b", "a", 1.0), ("c", "b", 1.0), ("a", "c", 1 - 1e-6)]
    edges_df = literal_table(
        spark, cycle_edges, "src STRING, dst STRING, weight DOUBLE"
    )
    seeds_df = literal_table(
        spark, zip("abc", [0.0, 0.0, 1e-6]), "node STRING, carts DOUBLE"
    )
    solution_df = graph.solve_linear(
        edges_df, seeds_df, "3e6 * max(abs(carts_residual))", 1e-5
    )
    assert to_sorted_tuples(solution_df, "carts") == [(pytest.approx(1, abs=1e-5),)] * 3


def test_identity_stitching_resolves_chains_and_hubs(spark):
    chain_logins = [(f"u{i}", f"link{i + step}") for i in range(60) for step in (0, 1)]
    hub_logins = [(f"v{i}", "shared") for i in range(30)]
    edge_case_logins = [
        ("alone", None),
        ("alone", ""),
        ("blank", ""),
        (None, "shared"),
        ("shared", "u1"),
        ("", "u1"),
    ]
    logins = chain_logins + hub_logins + edge_case_logins * 2
    identities = [{("user", user)} for user in {user for user, _ in logins} - {None}]
    for user, account in logins:
        if user is not None and account:
            edge = {("user", user), ("account", account)}
            merged = edge.union(*(members for members in identities if members & edge))
            identities = [members for members in identities if not members & edge] + [
                merged
            ]
    expected = []
    for members in identities:
        users = [node_id for node_type, node_id in members if node_type == "user"]
        expected += [
            (user, min(users), len(users), len(members) - len(users)) for user in users
        ]

    events_df = make_df(
        spark,
        [{"user_pseudo_id": user, "user_id": account} for user, account in logins],
    )
    assert to_sorted_tuples(stitch_identities(events_df)) == sorted(expected)


def test_customer_with_two_browsers_is_counted_once(spark, tmp_path):
    phone_event = event("add_to_cart", "phone")
    desktop_event = event("add_to_cart", "desk", order="T1")
    events = [
        phone_event | {"user_id": "k"},
        desktop_event | {"user_id": "k"},
        event(user="guest"),
        event(user=None),
    ]
    (march_row,) = to_sorted_tuples(
        customer_funnel(spark, write_shop(tmp_path, events))
    )
    assert march_row[1:] == (3, 2, 0, 1, 2, 1, 0, 1)


@pytest.mark.parametrize("sample", [True, False])
def test_markov_attribution_matches_exact_removal_effects(
    spark, data_root, odd_shop, sample
):
    data_dir = str(data_root / "sf0.01") if sample else odd_shop
    sort_columns = [
        "user_pseudo_id",
        "started_at",
        "ga_session_id",
        "channel_group",
        "converted",
    ]
    journeys, open_journeys = [], defaultdict(lambda: [0])
    for user, _, _, channel, converted in to_sorted_tuples(
        run_reference_sql("session_channels", data_dir), *sort_columns
    ):
        open_journeys[user].append(channel)
        if converted:
            journeys.append([*open_journeys.pop(user), 1])
    num_conversions = len(journeys)
    journeys += [[*journey, -1] for journey in open_journeys.values()]
    touch_counts = Counter(channel for journey in journeys for channel in journey[1:-1])
    base_probability = compute_absorption_probabilities(journeys, 1)[0]
    probability_without = {
        channel: compute_absorption_probabilities(journeys, 1, channel)[0]
        for channel in touch_counts
    }
    removal_effects = {
        channel: 1 - probability / base_probability
        for channel, probability in probability_without.items()
    }
    credit_scale = num_conversions / sum(removal_effects.values())

    assert to_sorted_tuples(markov_attribution(spark, data_dir)) == [
        pytest.approx(
            (
                channel,
                touch_counts[channel],
                base_probability,
                probability_without[channel],
                effect,
                effect * credit_scale,
            )
        )
        for channel, effect in sorted(removal_effects.items())
    ]


def test_non_converting_channel_gets_exactly_zero_credit(spark, tmp_path):
    events = [
        event("purchase", "a", traffic=("x", "email")),
        event(user="b", traffic=("x", "organic")),
    ]
    result_df = markov_attribution(spark, write_shop(tmp_path, events))
    assert to_sorted_tuples(result_df) == [
        ("Email", 1, 0.5, 0, 1, 1),
        ("Organic Search", 1, 0.5, 0.5, 0, 0),
    ]
