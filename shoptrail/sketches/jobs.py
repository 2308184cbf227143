"""Jobs that compute approximate metrics from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.reports.upstream import current_fact_flags
from shoptrail.settings import EXAMPLE_SHOP, Settings
from shoptrail.sketches import estimates
from shoptrail.sources.shop import Shop


def approx_funnel_users(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish daily user sketches and merge them to estimate funnel users over longer periods."""
    shop = Shop(spark, data_dir, settings)
    daily_sketches = estimates.daily_user_sketches(current_fact_flags(shop))
    return estimates.users_by_period(
        shop.publish("daily_user_sketches", daily_sketches)
    )


def approx_session_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Estimate quantiles of session duration and event count, by month and conversion status."""
    return estimates.session_quantiles(Shop(spark, data_dir, settings).shop_events())


def approx_heavy_urls(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Find the URLs that account for at least 0.5% of a month's views."""
    return estimates.heavy_urls(Shop(spark, data_dir, settings).shop_events())


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Estimate the number of users shared by each pair of product categories."""
    shop = Shop(spark, data_dir, settings)
    return estimates.audience_overlap(shop.shop_events(), shop.page_categories())
