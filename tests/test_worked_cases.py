"""Test jobs against hand-computed expected rows, covering ties, boundary values and nulls.

All events are synthetic. ``DAY_1`` is a Monday.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product

import pytest

from shoptrail.catalog import get_all_jobs
from shoptrail.functions.dates import DAY, MINUTE, SECOND
from shoptrail.settings import ONE_DAY
from tests.builders import DAY_1, DAY_2, HOST, SITE, START, bag, event, item, write_shop
from tests.compare import to_sorted_tuples

FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)
NOT_SET = "(not set)"
EMAIL = ("x", "email")
ORGANIC = ("x", "organic")
PAID = ("finder", "cpc")

# Maps each job name to a function that returns its input events and expected output rows.
CASES = {}


def case(function):
    CASES[function.__name__] = function
    return function


def day(offset: int) -> date:
    return DAY_1 + offset * ONE_DAY


def order(transaction_id: str, user: str | None, at: int, value, **fields) -> dict:
    return event("purchase", user, at=at, order=transaction_id, value=value, **fields)


def make_registration_step_event(
    step: str, user: str | None, at: int = 0, **fields
) -> dict:
    return event("registration_step", user, at=at, registration_step=step, **fields)


@case
def ordered_funnel():
    # User "a" views and adds to cart at the same timestamp, then checks out after midnight.
    # User "b" adds to cart before viewing.
    user_a_steps = [
        ("view_item", -1),
        ("add_to_cart", -1),
        ("purchase", 0),
        ("begin_checkout", 1.5),
    ]
    events = [
        event(name, at=DAY + int(seconds * SECOND)) for name, seconds in user_a_steps
    ]
    events += [
        event("add_to_cart", "b"),
        event("view_item", "b", at=1),
        event("view_item", None),
    ]
    return events, [
        (DAY_1, 1, "view_item", 2, None, None),
        (DAY_1, 2, "add_to_cart", 1, 0.5, 0),
        (DAY_1, 3, "begin_checkout", 1, 1, 2.5),
        (DAY_1, 4, "purchase", 0, 0, None),
    ]


@case
def frequent_event_sequences():
    events = [event("view_item"), event("view_item", at=1), event("purchase", at=1)]
    events += [event("view_item", "b"), event("purchase", "b"), event("scroll", "c")]
    return events, [
        ("view_item > purchase", 2, 1, 0.5),
        ("view_item > view_item", 2, 1, 0.5),
    ]


@case
def search_term_conversion():
    searches = [
        ("a", 0, " Red \tSaw"),
        ("a", 0, "red saw"),
        ("a", 0, "é"),
        ("a", 1, " "),
    ]
    searches += [("b", 0, "red saw"), ("b", 2, "é"), ("b", 3, None)]
    events = [
        event("view_search_results", user, at=at, search_term=term)
        for user, at, term in searches
    ]
    events += [event("add_to_cart"), event("add_to_cart", "b", at=1)]
    return events, [("red saw", 2, 2, 1, 2), ("é", 2, 2, 0, 1)]


@case
def sessionize_by_gap():
    gap = 30 * MINUTE
    events = [event(at=-gap), event(session=2), event(session=2)]
    events += [event(session=None, at=gap + 1), event(user=None)]
    second_session_ts = START + gap + 1
    return events, [
        ("a", 1, START - gap, START, 3, 0, 2),
        ("a", 2, second_session_ts, second_session_ts, 1, 1, 0),
    ]


@case
def flag_robot_users():
    # The 20th distinct view is 1 microsecond inside the one-minute window for user "a",
    # and exactly on the window boundary for user "b".
    offsets = [n * SECOND for n in range(-10, 9)]
    events = [event(user=user, at=at) for user in "ab" for at in offsets * 2]
    events += [event(at=50 * SECOND - 1), event(user="b", at=50 * SECOND)]
    first_view_ts = START - 10 * SECOND
    return events, [
        ("a", 20, 2, 20, first_view_ts, True),
        ("b", 20, 2, 19, first_view_ts, False),
    ]


@case
def landing_exit_pages():
    events = [
        event(path="/a"),
        event(path="/B"),
        event("add_to_cart", at=-1),
        event(at=5),
    ]
    events += [event(user="b", path="/a", session_engaged="1"), event("purchase", "b")]
    events += [event(user="c", path="/a", session_engaged=1), event("purchase", "d")]
    return events, [("/B", 1, 0, 1, 1, 0), ("/a", 2, 3, 1, 0, 1)]


@case
def page_cart_assists():
    events = [event(path="/a", at=1), event(path="/b", at=1), event(path="/c", at=3)]
    events += [event("add_to_cart", at=at) for at in (0, 1, 1, 2)]
    return events, [("/a", 1, 1, 0), ("/b", 1, 1, 2), ("/c", 1, 0, 0)]


@case
def top_routes_to_cart():
    events = [event(path=f"/{page}", at=at) for at, page in enumerate("abccde")]
    events += [event("add_to_cart", at=4), event("add_to_cart", at=9)]
    events += [
        event(user="b", path="/Z"),
        event("add_to_cart", "b"),
        event("add_to_cart", "c"),
    ]
    return events, [(1, "/Z", 1, 0.5), (2, "/b > /c > /d", 1, 0.5)]


@case
def unique_transactions():
    events = [order("T1", user, 0, 9.0) for user in (None, "c", "b")]
    events += [order("T1", "a", 0, 2.0), order("T1", "a", 1, 50.0)]
    events += [
        order("t1", None, 0, 7),
        order("t1", None, 0, 7.0),
        order(NOT_SET, "a", 0, 1.0),
    ]
    events += [event("refund", order="t1") | {"event_timestamp": None}]
    return events, [
        ("T1", "b", START, 9, 5, True, False),
        ("t1", None, START, 7, 2, False, True),
    ]


@case
def registration_to_purchase():
    events = [
        make_registration_step_event(" Registration Complete\t", "a"),
        make_registration_step_event("registration_complete", "b"),
    ]
    events += [order(f"T{at}", "a", at, 2.0) for at in (0, 30 * DAY - 1, 30 * DAY)]
    events += [
        order("early", "b", -1, 5.0),
        make_registration_step_event("user info", "c"),
    ]
    return events, [("a", START, START, 2, 4, False), ("b", START, None, 0, 0, True)]


@case
def buyer_value_scores():
    events = [order("1", "a", DAY - 1, 0.125), order("2", "b", DAY, 0.13)]
    events += [
        order("3", "c", 0, -0.125),
        order("4", "c", DAY, 0.0),
        order("5", None, 9 * DAY, 1),
    ]
    return events, [
        ("a", 1, 1, 13, 1, 1, 2),
        ("b", 0, 1, 13, 2, 1, 2),
        ("c", 0, 2, -13, 2, 4, 1),
    ]


@case
def item_funnel():
    purchased_items = {
        "items": [
            item(7, price=2.5),
            item(7, quantity=3),
            item(None, price=1.0, quantity=2),
        ]
    }
    events = [
        event("purchase") | purchased_items,
        event("purchase", session=None) | purchased_items,
    ]
    events += [event("view_item", skus=[7, 7], at=-2 * DAY), event("add_to_cart")]
    return events, [
        (FEBRUARY, "7", 0, 1, 0, 0, 0, 0),
        (MARCH, NOT_SET, 0, 0, 0, 1, 4, 4),
        (MARCH, "7", 0, 0, 0, 1, 8, 5),
    ]


@case
def item_cart_outcomes():
    sessions = {
        "buys at once": [("add_to_cart", 0), ("purchase", 0), ("remove_from_cart", 1)],
        "removes at once": [("add_to_cart", 0), ("remove_from_cart", 0)],
        "adds again": [("add_to_cart", 0), ("remove_from_cart", 1), ("add_to_cart", 2)],
        "bought before": [("purchase", 0), ("add_to_cart", 1)],
        "never adds": [("purchase", 0)],
    }
    events = [
        event(name, user, at=at, skus=[7])
        for user, actions in sessions.items()
        for name, at in actions
    ]
    return events, [(7, 4, 1, 1, 2, 0.25)]


@case
def registration_dropoff():
    events = [
        make_registration_step_event(step, "a", traffic=EMAIL)
        for step in ("pageview", "registration complete")
    ]
    events += [
        make_registration_step_event(step, "b", traffic=EMAIL)
        for step in ("pageview", "user info")
    ]
    return [*events, make_registration_step_event("captcha", "c", traffic=ORGANIC)], [
        ("Email", 1, 2, 0, 0, 0.5),
        ("Email", 2, 1, 1, 1, 0),
        ("Email", 3, 0, 0, 1, None),
        ("Email", 4, 0, 0, 1, None),
        ("Email", 5, 1, 1, 0, 1),
    ]


@case
def multi_touch_attribution():
    events = [event(session=1, at=-30 * DAY - 1, traffic=PAID)]
    events += [
        event(session=2, at=-30 * DAY, traffic=EMAIL),
        event(session=4, traffic=ORGANIC),
    ]
    events += [
        order("T1", "a", 0, 30.0, session=3, traffic=EMAIL),
        order("T2", None, 0, 5.0),
    ]
    return events, [
        ("Email", 30, 0, 2 / 3, 20),
        ("Organic Search", 0, 30, 1 / 3, 10),
        ("Unattributed", 5, 5, 1, 5),
    ]


@case
def retention_cohorts():
    events = [
        event(at=-1),
        event(user="b", at=-7 * DAY, session=None),
        event(user=None),
    ]
    events += [order("T1", "a", 7 * DAY, 1.0), event(user="c")]
    return events, [
        (day(-7), 0, 2, 2, 0, 1),
        (day(-7), 2, 2, 1, 1, 0.5),
        (DAY_1, 0, 1, 1, 0, 1),
    ]


@case
def rolling_active_users():
    events = [
        order("T1", "a", 0, 1.0),
        event(user="b", at=28 * DAY),
        event(user=None, at=-DAY),
    ]
    return events, [
        (DAY_1, 1, 1, 1, 1, 1),
        *((day(n), 0, 1, 1, 1, 0) for n in range(1, 7)),
        *((day(n), 0, 0, 1, 1, 0) for n in range(7, 28)),
        (day(28), 1, 1, 1, 0, 1),
    ]


@case
def funnel_cube():
    events = [event("add_to_cart", market_id="de"), order("T1", "a", 0, 1.0, session=2)]
    events += [event(user="b", session=None, market_id=NOT_SET)]
    metrics_by_market = {
        "de": (1, 1, 1, 0, 0, 0),
        NOT_SET: (2, 1, 0, 0, 1, 1),
        None: (2, 2, 1, 0, 1, 1),
    }
    groups = product([MARCH, None], metrics_by_market, [NOT_SET, None], ["false", None])
    return events, [(*group, *metrics_by_market[group[1]]) for group in groups]


@case
def weekly_conversion_trend():
    events = [order("T1", "a", 0, 1.0), event(at=6 * DAY), event(user="b", at=21 * DAY)]
    events += [event("add_to_cart", "c", at=28 * DAY)]
    return events, [
        (DAY_1, NOT_SET, "overall", 2, 0, 1, 0, 0.5, None, 0.5),
        (day(21), NOT_SET, "overall", 1, 0, 0, 0, 0, None, 1 / 3),
        (day(28), NOT_SET, "overall", 1, 1, 0, 1, 0, 0, 0),
    ]


@case
def top_cart_pages():
    # Twelve pages tie on cart sessions. "/a" has more non-cart sessions, so it ranks last.
    events = [event(path=f"/{page}") for page in "abcdefghijkl"] + [
        event("add_to_cart"),
        event(),
    ]
    events += [event(user="b", path="/a"), event(user="b", path="/never")]
    return events, [
        (MARCH, "Non-Category Page", rank, f"{SITE}/{page}", 1, 1, 1 / 12)
        for rank, page in enumerate("bcdefghijk", 1)
    ]


@case
def taxonomy_rollup():
    events = [
        event(path="/categories/tools/ACME-saw"),
        event(path="/categories/tools/"),
    ]
    events += [event("add_to_cart", at=-DAY), event(session=None)]
    return events, [
        (0, None, None, None, 3, 1, 1, 1),
        (1, "Hardware", None, None, 2, 1, 1, 1),
        (2, "Hardware", "Tools", None, 2, 1, 1, 1),
        (3, "Hardware", "Tools", "Acme", 1, 1, 1, 1),
        (3, "Hardware", "Tools", NOT_SET, 1, 1, 1, 1),
        (1, "Non-Category Page", None, None, 1, 0, 0, None),
        (2, "Non-Category Page", "Other", None, 1, 0, 0, None),
        (3, "Non-Category Page", "Other", NOT_SET, 1, 0, 0, None),
    ]


@case
def audit_shard_calendar():
    shards = [
        "20260302",
        "intraday_20260302",
        "intraday_20260304",
        "20260305",
        "20260399",
    ]
    events = [event() | {"shard": shard} for shard in shards]
    return [*events, event() | {"shard": "20260305", "event_date": None}], [
        (DAY_1, "complete", 1, 1, 1, 3),
        (DAY_2, "missing", 0, 0, 0, None),
        (day(2), "provisional", 0, 1, 0, None),
        (day(3), "complete", 2, 0, 0, None),
    ]


@case
def audit_host_anomalies():
    # Boundary cases: neither exactly twice the baseline nor a difference of 19 counts as a spike.
    weekly_counts = {HOST: (10, 30, 40, 10), None: (0, 0, 19, 20)}
    events = [
        event(host=host, at=week * 7 * DAY)
        for host, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    return events, [
        *(
            (day(7 * week), host, weekly_counts[host][week], None, "none")
            for host in weekly_counts
            for week in (0, 1)
        ),
        (day(14), HOST, 40, 20, "none"),
        (day(21), HOST, 10, 30, "drop"),
        (day(14), None, 19, 0, "none"),
        (day(21), None, 20, 0, "spike"),
    ]


@case
def audit_parameters():
    multi_type_param = {"key": "k", "value": {"string_value": "", "int_value": 0}}
    events = [
        event(skus=[1])
        | {"event_params": [multi_type_param, *bag(k=0.5), None, {"key": "K"}]}
    ]
    events += [event(at=DAY) | {"event_params": bag(k=1), "items": [None]}]
    first_day, second_day = "20260302", "20260303"
    return events, [
        ("event", "k", 3, 1, 2, 1, 0, 2, 1, first_day, second_day),
        ("event", "K", 1, 0, 0, 0, 1, 1, 0, first_day, first_day),
        ("event", None, 1, 0, 0, 0, 1, 1, 0, first_day, first_day),
        ("item", "item_sku", 1, 0, 1, 0, 0, 1, 0, first_day, first_day),
    ]


@case
def audit_channel_rules():
    events = [event(traffic=("Finder", "CPC")), event(user=None, traffic=("x", "cpc"))]
    return [*events, event(traffic=(None, "email"))], [
        ("^cpc$", "finder", "Paid Search", 1, 1, 1, 1),
        ("cpc", ".*", "Paid Other", 1, 2, 1, 1),
        ("^organic$", ".*", "Organic Search", 1, 0, 0, 0),
        ("^email$", ".*", "Email", 1, 0, 0, 0),
        ("none", "direct", "Direct", 1, 0, 0, 0),
        ("^unknown$", "^unknown$", "Unassigned", 1, 0, 0, 0),
    ]


@case
def audit_facts_coverage():
    # Users "1" and "12" collide on the concatenated session ID 123.
    events = [
        event(user="1", session=23),
        event("scroll", "1", 23, DAY),
        event("scroll", "12", 3),
    ]
    return [*events, event(session=None) | {"event_date": "soon"}], [
        (DAY_1, "matched", 1, 1, 1),
        (DAY_1, "no_facts", 1, 1, 1),
        (DAY_2, "other_date", 1, 1, 1),
        (None, "no_session", 1, 0, 0),
    ]


@case
def audit_revenue_reconciliation():
    events = [order("T1", "a", 0, 10.0, traffic=PAID), order("T1", "a", 1, 1.0)]
    events += [order("", "b", 0, 100.0, session=None), order("T2", "c", 0, 1_000)]
    return events, [(DAY_1, 4, 21, 11, 100, 1_000, 10)]


@case
def audit_dimension_collapse():
    events = [
        event(market_id="de", skus=[9, 10]),
        event(market_id="de"),
        event(user="b"),
    ]
    events += [event("scroll", market_id="fr")]
    unset_dimensions = [
        "priority_region",
        "line_of_business",
        "item_catalog",
        "product_class",
        "super_class",
    ]
    return events, [
        (MARCH, "market_id", 2, 1, 0, 0),
        (MARCH, "item_sku", 2, 1, 1, 1),
        *((MARCH, dimension, 2, 2, 0, None) for dimension in unset_dimensions),
    ]


@case
def audit_taxonomy_gaps():
    events = [event(path="/categories/tools/", at=at) for at in (0, DAY)]
    events += [
        event(path="/categories/Tools/x", session=None),
        event(path="/categories/paint"),
    ]
    return events, [
        ("tools", "listed", 2, 1, DAY_1, DAY_2),
        ("Tools", "unlisted", 1, 0, DAY_1, DAY_1),
        ("paint", "unvisited", 0, 0, None, None),
    ]


@case
def audit_late_restatement():
    late_events = [event(), order("T1", "b", 0, 4.0), event(session=None, value=9.0)]
    events = [event(), *(row | {"shard": "20260305"} for row in late_events)]
    return events, [(DAY_1, 0, 1, 1, 0, 0.25), (DAY_1, 3, 4, 2, 4, 1)]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by test name.

    A single small job leaves most cores idle, so the jobs are submitted to a thread pool.
    """
    base_dir = tmp_path_factory.mktemp("worked")

    def run_job(name: str) -> list[tuple]:
        return to_sorted_tuples(
            get_all_jobs()[name](spark, write_shop(base_dir / name, CASES[name]()[0]))
        )

    selected_tests = [
        test for test in request.session.items if test.function is test_worked_case
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(run_job, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_worked_case(request, results, name):
    actual = results[request.node.name].result()
    expected = CASES[name]()[1]
    assert [row for row in expected if pytest.approx(row) not in actual] == [], actual
    assert len(actual) == len(expected)
