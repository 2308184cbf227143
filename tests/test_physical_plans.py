"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from shoptrail import EXAMPLE_SHOP, DateRange
from shoptrail.audits.export import top_hostnames
from shoptrail.ingest import jobs as ingest
from shoptrail.operators import deletion
from shoptrail.plans.jobs import market_scorecard
from shoptrail.plans.refresh import refresh
from shoptrail.reports import channels, facts, funnels, pages, registration
from shoptrail.session import preferred_config
from shoptrail.sources.scratch import materialize
from shoptrail.sources.shop import Shop
from shoptrail.sources.tables import Table
from tests.builders import (
    DAY_1,
    event,
    make_export_line,
    make_df,
    make_output_settings,
    write_shop,
)


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.fixture
def shop(spark, odd_shop):
    """Yield the edge-case shop with automatic broadcast joins disabled."""
    with preferred_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Shop(spark, odd_shop, EXAMPLE_SHOP)


def test_shards_outside_date_range_are_pruned(spark, tmp_path):
    events_dir = tmp_path / "web_events"
    make_df(spark, [event()]).write.partitionBy("shard").parquet(str(events_dir))
    for shard in ("20260303", "intraday_20260302"):
        # Deliberately corrupt files, which fail any job that opens them.
        (events_dir / f"shard={shard}").mkdir()
        (events_dir / f"shard={shard}" / "part-0.parquet").write_text("not Parquet")
    df = Shop(spark, tmp_path, EXAMPLE_SHOP).shop_events(DateRange(DAY_1, DAY_1))
    assert [row.shard for row in df.collect()] == ["20260302"]


def test_host_and_event_name_filters_are_pushed_down(shop):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        get_physical_plan(facts.session_facts(shop.report_events())),
    )
    assert "EqualTo(device.web_info.hostname,shop.example.com)" in pushed_filters
    assert (
        "In(event_name" in pushed_filters
        and "GreaterThanOrEqual(shard,20250601)" in pushed_filters
    )


def test_unused_nested_fields_are_pruned(shop):
    facts_df = materialize(facts.session_facts(shop.report_events()))
    plan = get_physical_plan(
        channels.channel_ecommerce(shop.report_events(), facts_df, shop.channel_rules())
    )
    (read_schema,) = re.findall("ReadSchema: .*event_params.*", plan)
    assert (
        "int_value" in read_schema
        and "string_value" not in read_schema
        and "items" not in read_schema
    )


def test_daily_reports_use_only_equi_joins_and_no_python_udfs(shop):
    events = shop.report_events()
    rules = shop.channel_rules()
    facts_df = materialize(facts.session_facts(events))
    reports = [
        funnels.funnel_kpis_tall(events),
        channels.channel_ecommerce(events, facts_df, rules),
        registration.registration_funnel(events, facts_df, rules),
        pages.page_cart_influence(events, facts_df, shop.taxonomy()),
    ]
    for report in reports:
        assert not re.search(
            "NestedLoop|Cartesian|Python|SinglePartition", get_physical_plan(report)
        )


def test_wide_funnel_uses_two_shuffles_and_cube_uses_three(shop):
    facts_df = materialize(facts.session_facts(shop.report_events()))
    wide_operators = get_plan_operators(funnels.funnel_kpis_wide(facts_df))
    assert wide_operators.count("Exchange") == 2 and "Expand" not in wide_operators
    assert get_plan_operators(funnels.funnel_cube(facts_df)).count("Exchange") == 3


def test_top_k_limit_is_applied_before_shuffle(shop):
    assert "TakeOrderedAndProject" in get_plan_operators(
        top_hostnames(shop.daily_events(), 20)
    )
    report = pages.page_cart_influence_basic(shop.daily_events(), shop.taxonomy())
    assert (
        get_plan_operators(pages.top_cart_pages(report)).count("WindowGroupLimit") == 2
    )


@pytest.mark.parametrize("job", [ingest.deduplicate_events, ingest.merge_late_events])
@pytest.mark.parametrize("max_broadcast_rows, shuffles", [(0, 1), (10**6, 0)])
def test_stored_nested_rows_are_shuffled_at_most_once(
    shop, tmp_path, monkeypatch, job, max_broadcast_rows, shuffles
):
    write_shop(tmp_path, export_lines=[make_export_line(1, event(value=1.0))])
    events = make_df(shop.spark, [event(), event(), event(user="b")])
    events.write.partitionBy("shard").parquet(str(tmp_path / "by_shard"))
    write_calls, original_write = [], Table._write

    def spy_write(table, rows, gather):
        write_calls.append((get_physical_plan(rows), gather))
        return original_write(table, rows, gather)

    monkeypatch.setattr(Table, "_write", spy_write)
    monkeypatch.setattr(deletion, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    job(shop.spark, tmp_path, make_output_settings(tmp_path, events_table="by_shard"))
    plan, gather = write_calls[-1]
    exchanges = re.findall(r"\) Exchange\nInput .*event_params.*stored_row", plan)
    assert (len(exchanges), gather) == (shuffles, False)
    assert len(re.findall(r"\) Exchange\n", plan)) == shuffles + (
        job is ingest.merge_late_events
    )


def test_refresh_shares_one_event_scan_between_facts_and_tall_report(shop, monkeypatch):
    plans, original_publish = {}, Shop.publish

    def spy_publish(self, name, rows, *args, **kwargs):
        plans[name] = get_physical_plan(rows)
        return original_publish(self, name, rows, *args, **kwargs)

    monkeypatch.setattr(Shop, "publish", spy_publish)
    refresh(shop)
    assert "event_params" not in plans["session_facts"] + plans["funnel_kpis_tall"]


def test_scorecard_scans_events_three_times_and_not_on_rerun(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    data_dir = write_shop(tmp_path, [event(path="/")])
    for expected_scans in (3, 0):
        plans.clear()
        market_scorecard(spark, data_dir, make_output_settings(tmp_path))
        assert (
            len(re.findall("ReadSchema: .*event_params", "".join(plans)))
            == expected_scans
        )


def test_oversized_rule_table_is_rejected_unless_limit_is_raised(spark, tmp_path):
    data_dir = write_shop(tmp_path, channel_mapping=[("a", "b", "Label")] * 5_000)
    with pytest.raises(ValueError, match="more than"):
        Shop(spark, data_dir, EXAMPLE_SHOP).channel_rules()
    high_limit_shop = Shop(
        spark, data_dir, make_output_settings(tmp_path, max_rules=5_000)
    )
    assert len(high_limit_shop.channel_rules().rules) == 5_000
