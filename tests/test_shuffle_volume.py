"""Tests that deduplication and the daily reports avoid unnecessary shuffles."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from shoptrail import EXAMPLE_SHOP
from shoptrail.functions.dates import DAY
from shoptrail.ingest import shards
from shoptrail.operators.joins import (
    repartition_unless_skewed,
    find_hot_keys,
    profile_keys,
    salted_join,
)
from shoptrail.plans.refresh import DAILY_REFRESH, refresh
from shoptrail.reports import channels, facts, funnels, registration
from shoptrail.sources.scratch import materialize
from shoptrail.sources.shop import Shop
from tests.builders import event, make_df, write_shop
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples

UNKNOWN_TRAFFIC = ("unknown", "unknown", "unknown")
EDGE_CASE_SESSION_EVENTS = [
    event("session_start", session_engaged="1"),
    event("session_start", traffic=UNKNOWN_TRAFFIC, session_engaged="1"),
    event("registration_step", at=DAY, registration_step="Registration Complete"),
    *[event("purchase", order="T1", value=2.5, traffic=UNKNOWN_TRAFFIC)] * 2,
    *[
        event("purchase", user=None, session=session_id, value=1.0)
        for session_id in (1, 2, None)
    ],
    event("view_item", user="a", session=11),
    event("view_item", user="a1", session=1),
    event(None, user="b") | {"event_date": None},
]


def test_deduplicate_materializes_hashes_only_for_candidate_duplicates(spark):
    distinct_events = [event(at=n) for n in range(200)]
    events_df = materialize(make_df(spark, distinct_events + distinct_events[:2]))
    with patch.object(shards, "materialize", wraps=materialize) as materialize_spy:
        deduplicated_df, _ = shards.deduplicate(events_df, by_shard=True)
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [4, 2]
    assert_same_rows(deduplicated_df, make_df(spark, distinct_events))


def test_tall_report_uses_two_shuffles_from_materialized_page_days(spark, capsys):
    events_df = make_df(
        spark, [event(user=f"u{n % 7}", path=f"/{n % 5}", skus=[n]) for n in range(30)]
    )
    tall_df = funnels.tall_from_page_days(
        materialize(facts.aggregate_page_days(events_df, funnels.TALL_MEASURES))
    )
    tall_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert_same_rows(tall_df, funnels.funnel_kpis_tall(events_df))


def test_tall_report_aggregates_before_exploding_segments(spark, capsys):
    funnels.funnel_kpis_tall(make_df(spark, [event(path="/search/")])).explain(
        "formatted"
    )
    grouping_keys = re.findall(r"^Keys .*", capsys.readouterr().out, re.MULTILINE)
    assert grouping_keys and not any("segment#" in keys for keys in grouping_keys)


def test_tall_segments_handle_null_duplicate_and_colliding_ids(spark, tmp_path):
    events = [
        event(user=None, path="/solutions/"),
        event(session=None, path="/my-account/"),
        event(user="b"),
        *[event(user="a", session=11, path="/search/")] * 2,
        event(user="a1", session=1, path="/search/"),
    ]
    tall_table = funnels.funnel_kpis_tall(make_df(spark, events)).toArrow()
    assert_same_rows(
        tall_table, run_reference_sql("funnel_kpis_tall", write_shop(tmp_path, events))
    )
    expected_segments = [
        ("2. Search", 2, 1),
        ("5. My Account", 1, 0),
        ("6. Solutions", 0, 0),
    ]
    assert (
        to_sorted_tuples(tall_table, "segment", "total_users", "sessions")[4:]
        == expected_segments
    )
    assert funnels.funnel_kpis_tall(make_df(spark, [])).isEmpty()


@pytest.mark.parametrize("rows", [EDGE_CASE_SESSION_EVENTS, []], ids=["odd", "empty"])
def test_traffic_reports_match_reference_with_shared_session_totals(
    spark, tmp_path, rows
):
    shop = Shop(spark, write_shop(tmp_path, rows), EXAMPLE_SHOP)
    events_df = shop.report_events()
    rules = shop.channel_rules()
    facts_df = materialize(facts.session_facts(events_df))
    totals_df = materialize(registration.session_totals(events_df))
    for report in (channels.channel_ecommerce, registration.registration_funnel):
        assert_same_rows(
            report(events_df, facts_df, rules, totals_df),
            run_reference_sql(report.__name__, tmp_path),
        )


def test_repartition_is_skipped_for_skewed_keys(spark):
    df = materialize(
        spark.range(3_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS skewed")
    )
    assert (
        repartition_unless_skewed(df, ["skewed"]) is df
        and repartition_unless_skewed(df, ["id"]) is not df
    )


@pytest.mark.parametrize("size", [3_000, 0])
def test_key_profile_finds_hot_keys_for_each_key_set(spark, size):
    skewed_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS skewed"
    df = materialize(spark.range(size).selectExpr("id", skewed_expr))
    key_sets = [["id"], ["skewed"], ["id", "skewed"]]
    profile = profile_keys(df, *key_sets)
    hot_keys = [find_hot_keys(profile, keys) for keys in key_sets]
    assert hot_keys == [find_hot_keys(df, keys) for keys in key_sets]
    assert list(map(len, hot_keys)) == [0, 2 if size else 0, 0]

    lookup_df = spark.range(5).selectExpr("int(id) AS skewed", "true AS is_listed")
    joined_df = salted_join(df, lookup_df, ["skewed"], keys_from=profile)
    assert_same_rows(joined_df, df.join(lookup_df, "skewed", "left"))


def test_refresh_samples_keys_at_most_once_per_table(spark, odd_shop):
    shop = Shop(spark, odd_shop, EXAMPLE_SHOP)
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "sample", autospec=True, side_effect=df_class.sample
    ) as sample_spy:
        refresh(shop)
    assert sample_spy.call_count == 4
    for step in DAILY_REFRESH:
        assert_same_rows(
            shop.table(step.table).read(), run_reference_sql(step.table, odd_shop)
        )
