"""Streaming jobs. Each processes the available input files and returns its stored output table.

A job restarted with the same output folder resumes from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.ingest.parsing import parse_lines
from shoptrail.reports.facts import merge_contributions
from shoptrail.settings import EXAMPLE_SHOP, Settings
from shoptrail.sources import schemas
from shoptrail.sources.shop import Shop
from shoptrail.streaming import deliveries, monitors, sessions, timelines
from shoptrail.streaming.parts import PARTITION_COLUMN
from shoptrail.streaming.runner import (
    additive_sink,
    appending,
    read_stream,
    run_stream,
    stream_daily_events,
    stream_shop_events,
    totals,
    upsert_sink,
)


def stream_ingest_export(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Ingest export lines into shard partitions, dropping duplicates and quarantining bad lines."""
    shop = Shop(spark, data_dir, settings)
    events_table = shop.table("streamed_events", partition_by="shard")
    quarantine_table = shop.table("streamed_quarantine")
    sinks = [
        (events_table, deliveries.store_new_events),
        (quarantine_table, deliveries.quarantine_bad_lines),
        (shop.table("streamed_line_counts"), deliveries.count_received_lines),
    ]
    lines = read_stream(shop, "export_lines", schemas.EXPORT_LINES)
    line_counts = run_stream(shop, parse_lines(lines), sinks)
    return deliveries.delivery_summary(
        line_counts, events_table.read(), quarantine_table.read()
    )


def stream_session_facts(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Maintain the session facts incrementally, updating sessions as their events arrive."""
    shop = Shop(spark, data_dir, settings)
    stream_df = sessions.fact_contributions(
        stream_shop_events(shop, settings.report_shards)
    )
    sink = (
        shop.table("stream_session_facts", PARTITION_COLUMN),
        sessions.revise_live_facts,
    )
    return run_stream(shop, stream_df, [sink], "update", merge_contributions).drop(
        PARTITION_COLUMN
    )


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Maintain the hourly funnel per market, with exact distinct user counts at each stage."""
    shop = Shop(spark, data_dir, settings)
    stream_df = monitors.hourly_funnel(stream_shop_events(shop))
    sink = shop.table("stream_hourly_funnel", "month"), upsert_sink(
        "hour_start", "market_id"
    )
    return run_stream(shop, stream_df, [sink], "update").drop("month")


def stream_channel_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Maintain daily revenue per marketing channel from deduplicated purchases."""
    shop = Shop(spark, data_dir, settings)
    stream_df = monitors.channel_revenue(stream_shop_events(shop), shop.channel_rules())
    sink = shop.table("stream_channel_revenue", "month"), upsert_sink(
        "date", "channel_group"
    )
    return run_stream(shop, stream_df, [sink], "update").drop("month")


def stream_host_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Track event volume, missing IDs and late events per host over sliding 24-hour windows."""
    shop = Shop(spark, data_dir, settings)
    stream_df = monitors.host_monitor(stream_daily_events(shop))
    sink = shop.table("stream_host_monitor", "month"), upsert_sink(
        "window_start", "hostname"
    )
    return run_stream(shop, stream_df, [sink], "update").drop("month")


def stream_page_cart_influence(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Maintain cart influence per page. A cart add also credits pages viewed on earlier days."""
    shop = Shop(spark, data_dir, settings)
    stream_df = sessions.page_influence_increments(
        stream_shop_events(shop), settings.stream_buckets
    )
    sink = shop.table("stream_page_cart_influence", "date"), additive_sink(
        *sessions.PAGE_DAY_KEY
    )
    return run_stream(
        shop, stream_df, [sink], prepare=partial(totals, key=sessions.PAGE_DAY_KEY)
    )


def stream_view_to_cart(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Join cart adds to views of the same product in the preceding 30 minutes."""
    shop = Shop(spark, data_dir, settings)
    stream_df = sessions.view_to_cart(stream_shop_events(shop))
    return run_stream(shop, stream_df, [(shop.table("stream_view_to_cart"), appending)])


def stream_registration_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Sessionize registration steps into attempts and track the furthest step of each."""
    shop = Shop(spark, data_dir, settings)
    stream_df = timelines.single_step_attempts(stream_shop_events(shop))
    sink = (
        shop.table("stream_registration_attempts", PARTITION_COLUMN),
        timelines.merge_attempts,
    )
    return run_stream(shop, stream_df, [sink]).drop(PARTITION_COLUMN)


def stream_cart_abandonment(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Track carts left idle for an hour without a purchase, and the time of any later recovery."""
    shop = Shop(spark, data_dir, settings)
    stream_df = timelines.cart_actions(stream_shop_events(shop))
    actions_table = shop.table("streamed_cart_actions", PARTITION_COLUMN)
    abandonment_table = shop.table("stream_cart_abandonment", PARTITION_COLUMN)
    sinks = [
        (actions_table, timelines.store_actions),
        (abandonment_table, partial(timelines.revise_abandonments, actions_table)),
    ]
    return run_stream(
        shop, stream_df, sinks, prepare=lambda batch: batch.distinct()
    ).drop(PARTITION_COLUMN)
