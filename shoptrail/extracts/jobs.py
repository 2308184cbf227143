"""Jobs that turn the nested export into flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.extracts import dictionaries
from shoptrail.functions.bags import register_sql_functions
from shoptrail.operators import events
from shoptrail.reports import facts, funnels, pages, registration
from shoptrail.reports.upstream import current_fact_flags, current_facts
from shoptrail.settings import EXAMPLE_SHOP, Settings
from shoptrail.sources.shop import Shop

_EVENT_KEY_COLUMNS = ("event_timestamp", "event_name", "user_pseudo_id", "session_id")


def extract_event_params(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Return one flat row per event, with the configured parameters promoted to typed columns.

    Also registers the bag lookups as SQL functions, for the parameters that were not promoted.
    """
    register_sql_functions(spark)
    events_df = events.with_traffic_source(
        events.with_session_key(Shop(spark, data_dir, settings).all_events())
    )
    events_df = events_df.selectExpr("*", events.FIELDS["hostname"])
    extracted = events.extract_params(
        events_df, settings.params, settings.strict_params
    )
    param_cols = [f"`{name}`" for name in extracted.columns[len(events_df.columns) :]]
    return extracted.select(
        "shard",
        "date",
        *_EVENT_KEY_COLUMNS,
        "hostname",
        *events.TRAFFIC_COLUMNS,
        *param_cols,
    )


def flatten_items(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Explode events to one row per item, keeping events that have no items."""
    events_df = Shop(spark, data_dir, settings).all_events()
    fields = ["shard", *_EVENT_KEY_COLUMNS, "transaction_id", "items"]
    return events.flatten_items(events.select_fields(events_df, *fields))


def propagate_item_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Enrich view and shopping events with item attributes from the same session and page."""
    return facts.propagate_item_attributes(
        Shop(spark, data_dir, settings).report_events()
    )


def normalize_urls(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Return each distinct URL with its join key, page path, full path and event count."""
    return dictionaries.build_url_dictionary(
        Shop(spark, data_dir, settings).all_events()
    )


def classify_pages(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Build the page dimension: brand, category, master category and page type of every URL."""
    shop = Shop(spark, data_dir, settings)
    return dictionaries.build_page_dictionary(shop.all_events(), shop.taxonomy())


def attribute_channels(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Map each distinct source/medium pair to its marketing channels."""
    shop = Shop(spark, data_dir, settings)
    return dictionaries.build_traffic_dictionary(
        shop.daily_events(), shop.channel_rules()
    )


def session_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Aggregate engagement and session starts by day, traffic source and session."""
    return registration.session_engagement(
        Shop(spark, data_dir, settings).report_events()
    )


def registration_flags(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Return each session's completed registration steps and existing-customer answer."""
    return registration.registration_flags(
        Shop(spark, data_dir, settings).report_events()
    )


def registration_steps(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Return each registration form event with its step number and normalized answer."""
    return registration.registration_steps(
        Shop(spark, data_dir, settings).report_events()
    )


def tag_segments(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Tag view and shopping events with site segments, to trace a session's segment membership."""
    return facts.tag_segments(Shop(spark, data_dir, settings).report_events())


def unpivot_segments(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Return one row per day, session and site segment, for filtering and joining."""
    memberships = funnels.unpivot_segments(
        current_fact_flags(Shop(spark, data_dir, settings))
    )
    return memberships.select(*facts.FACT_KEY, "segment", *facts.STAGES)


def attach_session_dims(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Count events by day, session and event name, and join the reports' session dimensions."""
    shop = Shop(spark, data_dir, settings)
    group_keys = [*facts.FACT_KEY, "event_name"]
    event_counts = (
        events.with_session_key(shop.report_events()).groupBy(*group_keys).count()
    )
    enriched = facts.attach_session_dims(
        event_counts, current_facts(shop), facts.DIMENSIONS
    )
    return enriched.selectExpr(
        *group_keys, *facts.DIMENSIONS, "logged_in_status", "count AS event_count"
    )


def mark_cart_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Return views by session and page, flagging sessions that have an add-to-cart event."""
    activity = pages.page_activity(
        Shop(spark, data_dir, settings).report_events(), "page_path"
    )
    return pages.mark_cart_sessions(activity)
