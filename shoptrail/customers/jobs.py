"""Jobs for orders, products, attribution, retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.customers import attribution, identity, orders, products, retention
from shoptrail.reports.registration import registration_flags
from shoptrail.reports.upstream import current_fact_flags
from shoptrail.settings import EXAMPLE_SHOP, Settings
from shoptrail.sources.shop import Shop


def unique_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish deduplicated transactions and write invalid purchases to a quarantine table."""
    shop = Shop(spark, data_dir, settings)
    events = shop.shop_events()
    shop.table("unusable_purchases").replace(orders.unusable_purchases(events))
    return shop.publish("unique_transactions", orders.unique_transactions(events))


def registration_to_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Report each newly registered user's first purchase time and 30-day orders and revenue."""
    shop = Shop(spark, data_dir, settings)
    return orders.registration_to_purchase(
        shop.shop_events(), _load_unique_transactions(shop)
    )


def buyer_value_scores(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return orders.buyer_value_scores(
        _load_unique_transactions(Shop(spark, data_dir, settings))
    )


def item_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Compute the monthly funnel and sales for each product."""
    return products.item_funnel(Shop(spark, data_dir, settings).shop_events())


def item_cart_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Count how often each product added to a cart is purchased, removed or abandoned."""
    return products.item_cart_outcomes(Shop(spark, data_dir, settings).shop_events())


def frequent_item_sets(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Find product pairs and triples that are frequently bought together, with their lift."""
    return products.frequent_item_sets(Shop(spark, data_dir, settings).shop_events())


def session_channels(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Assign exactly one marketing channel per session so that channel totals are additive."""
    shop = Shop(spark, data_dir, settings)
    return attribution.session_channels(shop.shop_events(), shop.channel_rules())


def registration_dropoff(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Report drop-off and skips at each registration step, per channel."""
    step_flags = registration_flags(Shop(spark, data_dir, settings).report_events())
    return attribution.registration_dropoff(
        step_flags, session_channels(spark, data_dir, settings)
    )


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Attribute order revenue to channels using a 30-day lookback window."""
    shop = Shop(spark, data_dir, settings)
    rules = shop.channel_rules()
    sessions = attribution.session_channels(shop.shop_events(), rules)
    return attribution.multi_touch_attribution(
        _load_unique_transactions(shop), sessions, rules.channels
    )


def markov_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Attribute conversions to channels using Markov chain removal effects."""
    return attribution.markov_attribution(session_channels(spark, data_dir, settings))


def retention_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Compute retention and purchase rates by week for weekly cohorts of new users."""
    return retention.retention_cohorts(
        current_fact_flags(Shop(spark, data_dir, settings))
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Compute exact daily, 7-day and 28-day counts of active users and buyers."""
    return retention.rolling_active_users(
        current_fact_flags(Shop(spark, data_dir, settings))
    )


def stitch_identities(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Link browser IDs through shared accounts so that funnels can count customers."""
    return identity.stitch_identities(Shop(spark, data_dir, settings).all_events())


def customer_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Compute monthly funnel counts of both stitched customers and browser IDs."""
    facts = current_fact_flags(Shop(spark, data_dir, settings))
    return identity.customer_funnel(facts, stitch_identities(spark, data_dir, settings))


def _load_unique_transactions(shop: Shop) -> DataFrame:
    return shop.published_or(
        "unique_transactions", lambda: orders.unique_transactions(shop.shop_events())
    )
