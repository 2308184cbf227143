"""Test the daily reports on twelve synthetic events with hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace

import pytest

from shoptrail import EXAMPLE_SHOP
from shoptrail.audits import jobs as audits
from shoptrail.functions.dates import DAY
from shoptrail.plans.jobs import refresh_reports
from shoptrail.reports import channels, facts, funnels, jobs, pages, registration
from shoptrail.sources.rules import ChannelRule, ChannelRules
from shoptrail.sources.shop import Shop
from tests.builders import (
    DAY_1,
    DAY_2,
    HOST,
    SITE,
    event,
    make_df,
    make_output_settings,
    write_shop,
)
from tests.compare import to_sorted_tuples

PAID_TRAFFIC = ("Finder", "CPC", "spring")
DRILL = "/categories/tools/acme-drill"
SAW = "/categories/tools/saw"
EVENTS = [
    event("session_start", "a", 1, traffic=PAID_TRAFFIC, session_engaged="1"),
    event(
        "page_view",
        "a",
        1,
        traffic=PAID_TRAFFIC,
        path=DRILL,
        market_id="US",
        logged_in_status="true",
    ),
    event("add_to_cart", "a", 1, traffic=PAID_TRAFFIC, path=DRILL, skus=[9, 10]),
    event(
        "purchase",
        "a",
        1,
        traffic=PAID_TRAFFIC,
        path="/checkout",
        order="T1",
        value=20.0,
    ),
    event("session_start", "a", 2, traffic=PAID_TRAFFIC),
    event(
        "registration_step",
        "a",
        2,
        traffic=PAID_TRAFFIC,
        registration_step=" Pageview ",
    ),
    event("session_start", "b", 3),
    event("page_view", "b", 3, path=SAW),
    event("add_to_cart", "b", 3, DAY, path=f"{SAW}?x=1", skus=[7]),
    event("purchase", "b", 3, DAY, path="/checkout", order="(not set)", value=5),
    event("page_view", "c", None, path="/search/"),
    event(
        "page_view",
        "d",
        4,
        traffic=PAID_TRAFFIC,
        path="/categories/tools",
        host="staging.example.com",
    ),
]
EMPTY_CHANNEL_RULES = ChannelRules(())


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Shop:
    tmp_dir = tmp_path_factory.mktemp("dozen")
    shop = Shop(spark, write_shop(tmp_dir, EVENTS), make_output_settings(tmp_dir))
    run(refresh_reports, shop)
    return shop


def run(job, shop: Shop):
    return job(shop.spark, shop.data_dir, shop.settings)


def test_session_facts_split_at_midnight_and_share_items_across_dates(shop):
    columns = ["date", "session_id", "item_sku", "is_pdp", "has_atc", "has_purchase"]
    assert to_sorted_tuples(
        shop.table("session_facts").read(), *columns, "is_logged_in_session"
    ) == [
        (DAY_1, None, None, False, False, False, None),
        (DAY_1, "a1", "9", True, True, True, True),
        (DAY_1, "b3", "7", True, False, False, None),
        (DAY_2, "b3", "7", True, True, False, None),
    ]


def test_visitor_without_session_counts_as_user_only(shop):
    wide_df = shop.table("funnel_kpis_wide").read()
    assert (len(wide_df.columns), wide_df.count()) == (64, 4)
    assert to_sorted_tuples(
        wide_df.filter("search_users = 1"), "overall_sessions", "overall_users"
    ) == [(0, 1)]


def test_tall_funnel_includes_fact_row_in_every_matching_segment(shop):
    segment_counts = shop.table("funnel_kpis_tall").read().groupBy("segment").count()
    assert to_sorted_tuples(segment_counts) == [
        ("1. Overall", 4),
        ("2. Search", 1),
        ("4. Product", 3),
    ]


def test_revenue_counts_in_every_matching_channel(shop):
    columns = ["date", "channel_group", "market_id", "purchase_users", "revenue"]
    assert to_sorted_tuples(shop.table("channel_ecommerce").read(), *columns) == [
        (DAY_1, "Other", "(not set)", 0, 0.0),
        (DAY_1, "Paid Other", "(not set)", 0, 0.0),
        (DAY_1, "Paid Other", "US", 1, 20.0),
        (DAY_1, "Paid Search", "(not set)", 0, 0.0),
        (DAY_1, "Paid Search", "US", 1, 20.0),
        (DAY_2, "Other", "(not set)", 1, 0.0),
    ]


def test_basic_channel_report_uses_all_hosts_and_event_level_market(shop):
    paid_search_df = run(jobs.channel_ecommerce_basic, shop).filter(
        "channel_group = 'Paid Search'"
    )
    assert to_sorted_tuples(paid_search_df, "market_id", "users", "revenue") == [
        (None, 2, 20.0),
        ("US", 1, 0.0),
    ]


def test_registration_funnel_fills_null_traffic_before_matching_and_repeats_session_starts(
    shop,
):
    columns = ["sessions_engaged", "session_start_events", "sessions_with_form_start"]
    assert to_sorted_tuples(
        shop.table("registration_funnel").read(), "date", "channel_group", *columns
    ) == [
        (DAY_1, "Paid Other", 0, 2, 1),
        (DAY_1, "Paid Other", 1, 2, 0),
        (DAY_1, "Paid Search", 0, 2, 1),
        (DAY_1, "Paid Search", 1, 2, 0),
        (DAY_1, "Unassigned", 0, 0, 0),
        (DAY_2, "Unassigned", 0, 0, 0),
    ]


def test_add_to_cart_on_another_day_is_attributed_to_page(shop):
    report = shop.table("page_cart_influence").read()
    assert to_sorted_tuples(
        report, "page_location", "pdp_brand", *pages.PAGE_METRICS
    ) == [
        (SITE + DRILL, "Acme", 1, 1, 1),
        (SITE + SAW, "Non-Brand", 1, 1, 1),
        (f"{SITE}/search/", None, 0, 1, 0),
    ]


def test_basic_page_report_maps_slug_without_trailing_slash_to_other_category(shop):
    report = run(jobs.page_cart_influence_basic, shop)
    assert to_sorted_tuples(
        report.filter("page_type = 'category'"), "master_category"
    ) == [("Other Category",)]


def test_audits(shop):
    assert to_sorted_tuples(run(audits.audit_source_coverage, shop)) == [
        ("20260302", "20260303", 2)
    ]
    assert to_sorted_tuples(run(audits.audit_table_coverage, shop)) == [
        (DAY_1, DAY_2, 4, 2)
    ]
    assert run(audits.audit_daily_totals, shop).collect() == [
        (DAY_1, 2, 3),
        (DAY_2, 1, 1),
    ]
    top_hosts_df = audits.audit_top_hostnames(
        shop.spark, shop.data_dir, replace(EXAMPLE_SHOP, top_hosts=2)
    )
    assert top_hosts_df.collect() == [(DAY_1, HOST, 9), (DAY_2, HOST, 2)]


def test_audit_does_not_refresh_stale_report(shop):
    next_year_settings = replace(shop.settings, run_date=DAY_1.replace(year=2027))
    audits.audit_table_coverage(shop.spark, shop.data_dir, next_year_settings)
    assert shop.table("funnel_kpis_wide").version() == 1


def test_host_and_date_range_are_configurable(shop):
    def get_user_ids(**overrides):
        facts_df = jobs.session_facts(
            shop.spark, shop.data_dir, replace(EXAMPLE_SHOP, **overrides)
        )
        return "".join(user for (user,) in to_sorted_tuples(facts_df, "user_pseudo_id"))

    assert get_user_ids(host="staging.example.com") == "d"
    assert get_user_ids(run_date=DAY_2) == "abc"
    assert get_user_ids(first_shard=DAY_2) == "b"


def test_colliding_session_ids_count_as_one_session(spark):
    events = make_df(spark, [event(user="1", session=23), event(user="12", session=3)])
    wide_df = funnels.funnel_kpis_wide(facts.session_facts(events))
    assert to_sorted_tuples(wide_df, "overall_users", "overall_sessions") == [(2, 1)]


def test_duplicate_rule_doubles_revenue_but_not_users(spark):
    duplicate_rules = ChannelRules((ChannelRule("^cpc$", "finder", "Paid Search"),) * 2)
    report = channels.channel_ecommerce_basic(
        make_df(spark, EVENTS[3:4]), duplicate_rules
    )
    assert to_sorted_tuples(report, "users", "revenue") == [(1, 40.0)]


def test_registration_counts_on_every_day_of_its_session(spark):
    completion = event(
        "registration_step", at=DAY, registration_step="Registration_Complete"
    )
    events = make_df(spark, [event(), completion])
    report = registration.registration_funnel(
        events, facts.session_facts(events), EMPTY_CHANNEL_RULES
    )
    assert to_sorted_tuples(report, "date", "sessions_with_registration_complete") == [
        (DAY_1, 1),
        (DAY_2, 1),
    ]


def test_null_page_title_is_grouped_with_placeholder(spark, shop):
    events = make_df(spark, [event(path="/"), event(path="/", page_title="(not set)")])
    report = pages.page_cart_influence(
        events, facts.session_facts(events), shop.taxonomy()
    )
    assert to_sorted_tuples(report, "page_title", *pages.PAGE_METRICS) == [
        ("(not set)", 1, 2, 0)
    ]


# Maps the part of a URL after the host to (segment, brand, category, master category, page type).
EXPECTED_PAGE_CLASSIFICATIONS = {
    "": (None, None, "Other", "Non-Category Page", "Other"),
    "/categories/tools": ("is_pcp", None, "Other", "Non-Category Page", "category"),
    "/categories/paint/": ("is_pcp", None, "Paint", "Decor", "category"),
    "/categories/tools/?p=2": ("is_pcp", "Non-Brand", "Tools", "Hardware", "?p=2"),
    "/categories/tools/ACME-drill": (
        "is_pdp",
        "Acme",
        "Tools",
        "Hardware",
        "ACME-drill",
    ),
    "/en/categories/misc/saw/": (
        "is_pdp",
        "Non-Brand",
        "Other",
        "Other Category",
        "saw",
    ),
    "/categories/paint/zen/acme": (None, "Acme", "Paint", "Decor", "acme"),
    "/categories/acme/": ("is_pcp", None, "Other", "Other Category", "category"),
    "/categories/tools//": (None, "Non-Brand", "Tools", "Hardware", None),
    "/Addons/kit": ("is_pdp", None, "Other", "Non-Category Page", "Other"),
    "/addons/kit": (None, None, "Other", "Non-Category Page", "Other"),
    "/search/?q=saw": ("is_search", None, "Other", "Non-Category Page", "Other"),
    "/search?q=saw": (None, None, "Other", "Non-Category Page", "Other"),
    "/my-account/orders#top": (
        "is_my_account",
        None,
        "Other",
        "Non-Category Page",
        "Other",
    ),
    "/solutions/home": ("is_solutions", None, "Other", "Non-Category Page", "Other"),
}


def test_segment_flags_are_derived_from_url_path(spark):
    facts_df = facts.session_facts(
        make_df(
            spark,
            [event(user=path, path=path) for path in EXPECTED_PAGE_CLASSIFICATIONS],
        )
    )
    for row in facts_df.collect():
        expected = {
            "is_overall",
            EXPECTED_PAGE_CLASSIFICATIONS[row.user_pseudo_id][0],
        } - {None}
        assert {flag for flag in facts.SEGMENTS if row[flag]} == expected


def test_page_classification_uses_full_url(spark, shop):
    urls_df = spark.createDataFrame(
        [(SITE + path,) for path in EXPECTED_PAGE_CLASSIFICATIONS],
        "page_location STRING",
    )
    classified_df = pages.classify_pages(urls_df, shop.taxonomy())
    expected = sorted(
        (SITE + path, *classes[1:])
        for path, classes in EXPECTED_PAGE_CLASSIFICATIONS.items()
    )
    assert (
        to_sorted_tuples(classified_df, "page_location", *pages.PAGE_CLASSES)
        == expected
    )
