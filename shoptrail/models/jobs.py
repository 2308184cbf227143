"""Jobs that train models on historical events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.dates import date_to_micros
from shoptrail.models import clusters, forecast, propensity, recommendations, uplift
from shoptrail.reports.upstream import current_fact_flags
from shoptrail.settings import EXAMPLE_SHOP, ONE_DAY, Settings
from shoptrail.sources.shop import Shop

FORECAST_DAYS = 14


def purchase_propensity(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Train and publish a purchase model on data before the focus period; score later sessions."""
    shop = Shop(spark, data_dir, settings)
    cutoff = date_to_micros(settings.focus_period.first)
    session_features = propensity.build_session_features(shop.shop_events(), cutoff)
    model = shop.publish("purchase_model", propensity.train(session_features, cutoff))
    return propensity.score(session_features, model, cutoff)


def session_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Cluster sessions into six behavioural segments to compare with the rule-based site segments."""
    return clusters.session_clusters(Shop(spark, data_dir, settings).shop_events())


def recommend_items(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Rank the top ten products that each user had not seen before the focus period."""
    events = Shop(spark, data_dir, settings).shop_events()
    return recommendations.recommend_items(
        events, date_to_micros(settings.focus_period.first)
    )


def forecast_daily_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Compare the last two weeks' sessions per market with a forecast fitted on earlier weeks."""
    horizon = settings.shards_from(settings.run_date - FORECAST_DAYS * ONE_DAY)
    facts = current_fact_flags(Shop(spark, data_dir, settings))
    return forecast.forecast_daily_sessions(facts, horizon)


def page_cart_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Estimate the uplift in add-to-cart probability from viewing each brand or category."""
    shop = Shop(spark, data_dir, settings)
    return uplift.page_cart_uplift(
        shop.shop_events(), shop.channel_rules(), shop.taxonomy()
    )
