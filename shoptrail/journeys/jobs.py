"""Clickstream jobs that analyze session and user journeys through the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.journeys import navigation, search, sequences, site_graph, visits
from shoptrail.settings import EXAMPLE_SHOP, Settings
from shoptrail.sources.shop import Shop


def ordered_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Compute the closed purchase funnel, with drop-off and time between steps."""
    return sequences.ordered_funnel(Shop(spark, data_dir, settings).shop_events())


def frequent_event_sequences(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Find sequences of shopping events that occur in many sessions."""
    return sequences.frequent_event_sequences(
        Shop(spark, data_dir, settings).shop_events()
    )


def search_term_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Count how often each term is searched, refined and followed by a cart add."""
    return search.search_term_conversion(Shop(spark, data_dir, settings).shop_events())


def sessionize_by_gap(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Sessionize events with a 30-minute inactivity timeout to validate exported session IDs."""
    return visits.sessionize_by_gap(Shop(spark, data_dir, settings).shop_events())


def flag_robot_users(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Flag likely bots based on their peak page view rate."""
    return visits.flag_robot_users(Shop(spark, data_dir, settings).shop_events())


def landing_exit_pages(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Count entrances, exits, bounces and conversions per page."""
    return navigation.landing_exit_pages(Shop(spark, data_dir, settings).shop_events())


def page_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Count how often visitors navigate from one page to another."""
    return navigation.page_transitions(Shop(spark, data_dir, settings).shop_events())


def page_cart_assists(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Attribute cart adds to the pages viewed before them."""
    return navigation.page_cart_assists(Shop(spark, data_dir, settings).shop_events())


def top_routes_to_cart(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Return the 100 most common page sequences before a session's first cart add."""
    return navigation.top_routes_to_cart(Shop(spark, data_dir, settings).shop_events())


def page_importance(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Score pages by PageRank over the observed navigation graph."""
    return site_graph.page_importance(page_transitions(spark, data_dir, settings))


def click_depth(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Compute each page's observed click depth from the home page to find hard-to-reach pages."""
    return site_graph.click_depth(page_transitions(spark, data_dir, settings))


def page_cart_probability(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Estimate the probability that a visitor on each page eventually adds to the cart."""
    paths = navigation.build_paths_to_cart(
        Shop(spark, data_dir, settings).shop_events()
    )
    return site_graph.page_cart_probability(paths)
