"""Jobs for the session facts, the daily reports and their downstream summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.sql import aliased_columns
from shoptrail.operators.joins import salted_join
from shoptrail.operators.ordering import number_rows, presentation_order
from shoptrail.reports import channels, facts, funnels, pages, registration
from shoptrail.reports.upstream import (
    current_facts,
    current_page_report,
    current_wide_funnel,
    publish_report,
    get_or_publish_facts,
)
from shoptrail.settings import EXAMPLE_SHOP, Settings
from shoptrail.sources.shop import CHANNEL_TABLES, TAXONOMY_TABLES, Shop


def session_facts(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish the session fact table, partitioned by date."""
    shop = Shop(spark, data_dir, settings)
    return shop.publish(
        "session_facts", facts.session_facts(shop.report_events()), "date"
    )


def funnel_kpis_wide(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish the daily funnel with a column for each site segment and stage."""
    shop = Shop(spark, data_dir, settings)
    report = funnels.funnel_kpis_wide(get_or_publish_facts(shop))
    return publish_report(shop, "funnel_kpis_wide", report)


def funnel_kpis_tall(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish the daily funnel with a row for each site segment, login status and page."""
    shop = Shop(spark, data_dir, settings)
    events = shop.shop_events(settings.shards_from(settings.tall_first_shard))
    return shop.publish("funnel_kpis_tall", funnels.funnel_kpis_tall(events))


def channel_ecommerce_basic(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish daily users, funnel stages and revenue per market and channel, across all hosts."""
    shop = Shop(spark, data_dir, settings)
    events = shop.daily_events(settings.shards_from(settings.basic_channel_first_shard))
    report = channels.channel_ecommerce_basic(events, shop.channel_rules())
    return shop.publish("channel_ecommerce_basic", report, rules=CHANNEL_TABLES)


def channel_ecommerce(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_SHOP,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Publish daily users, funnel stages and revenue per channel and session dimensions.

    Pass materialized ``session_totals`` as ``totals`` to avoid rescanning the events.
    """
    shop = Shop(spark, data_dir, settings)
    rules = shop.channel_rules()
    report = channels.channel_ecommerce(
        shop.report_events(), get_or_publish_facts(shop), rules, totals
    )
    return publish_report(shop, "channel_ecommerce", report, CHANNEL_TABLES)


def registration_funnel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_SHOP,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Publish daily sessions, form starts and completions per channel and session dimensions.

    Pass materialized ``session_totals`` as ``totals`` to avoid rescanning the events.
    """
    shop = Shop(spark, data_dir, settings)
    rules = shop.channel_rules()
    report = registration.registration_funnel(
        shop.report_events(), get_or_publish_facts(shop), rules, totals
    )
    return publish_report(shop, "registration_funnel", report, CHANNEL_TABLES)


def page_cart_influence_basic(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish daily views, sessions and cart sessions per classified URL, across all hosts."""
    shop = Shop(spark, data_dir, settings)
    events = shop.daily_events(settings.report_shards)
    report = pages.page_cart_influence_basic(events, shop.taxonomy())
    return shop.publish("page_cart_influence_basic", report, rules=TAXONOMY_TABLES)


def page_cart_influence(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish daily views, sessions and cart sessions per classified URL and session dimensions."""
    shop = Shop(spark, data_dir, settings)
    taxonomy = shop.taxonomy()
    report = pages.page_cart_influence(
        shop.report_events(), get_or_publish_facts(shop), taxonomy
    )
    return publish_report(shop, "page_cart_influence", report, TAXONOMY_TABLES)


def export_ordered_report(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Export the basic page report in presentation order, with row numbers for pagination.

    Tied rows share an ``order_rank``. Reading the output files in filename order yields rows
    sorted by ``row_position``.
    """
    shop = Shop(spark, data_dir, settings)
    report = shop.published_or(
        "page_cart_influence_basic",
        lambda: pages.page_cart_influence_basic(
            shop.daily_events(settings.report_shards), shop.taxonomy()
        ),
    )
    metric = "sessions_that_added_to_cart"
    sort_order = [
        *presentation_order(metric),
        "page_location",
        "market_id",
        "priority_region",
    ]
    numbered = number_rows(report, sort_order)
    ranks = numbered.groupBy("date", metric).agg(
        *aliased_columns(order_rank="min(row_position)")
    )
    ranked = salted_join(
        numbered, ranks, ["date", metric], nulls_equal=True, spread_by="row_position"
    )
    export = ranked.select(*report.columns, "order_rank", "row_position").orderBy(
        "row_position"
    )
    return shop.publish("export_ordered_report", export)


def funnel_cube(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Compute exact funnel counts per dashboard filter combination, as user counts are non-additive."""
    return funnels.funnel_cube(current_facts(Shop(spark, data_dir, settings)))


def weekly_conversion_trend(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Compute weekly cart and purchase rates per market and segment, with prior-week comparisons."""
    return funnels.weekly_conversion_trend(
        current_wide_funnel(Shop(spark, data_dir, settings))
    )


def top_cart_pages(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Return the top ten pages by cart sessions for each month and master category."""
    return pages.top_cart_pages(current_page_report(Shop(spark, data_dir, settings)))


def taxonomy_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Roll up cart influence by master category, category and brand, with subtotals."""
    shop = Shop(spark, data_dir, settings)
    return pages.taxonomy_rollup(shop.shop_events(), shop.taxonomy())
