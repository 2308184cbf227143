"""Lookup tables of the URLs and traffic sources that occur in the events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions import urls
from shoptrail.functions.sql import columns, aliased_columns, coalesce_string, quote
from shoptrail.operators.distinct import distinct_counts
from shoptrail.operators.events import UNKNOWN, select_fields
from shoptrail.operators.joins import salted_join
from shoptrail.reports.pages import PAGE_CLASSES, classify_pages
from shoptrail.sources.rules import OTHER_CHANNEL, ChannelRules, Taxonomy
from shoptrail.sources.scratch import materialize


def build_url_dictionary(events: DataFrame) -> DataFrame:
    """Return each URL's normalized forms, event count and number of URLs with its ``join_key``."""
    normalized_cols = aliased_columns(
        join_key=urls.join_key("page_location"),
        page_path=urls.page_path("page_location"),
        full_path=urls.full_path("page_location"),
    )
    pages = materialize(
        _count_events_by_url(events).select(
            "page_location", *normalized_cols, "event_count"
        )
    )
    variant_counts = pages.groupBy("join_key").agg(
        *aliased_columns(key_variants="count(*)")
    )
    return salted_join(
        pages, variant_counts, ["join_key"], nulls_equal=True, spread_by="page_location"
    )


def build_page_dictionary(events: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return each URL's slug, brand, category, master category, page type and event count."""
    pages = classify_pages(_count_events_by_url(events), taxonomy)
    return pages.select("page_location", "slug", *PAGE_CLASSES, "event_count")


def build_traffic_dictionary(events: DataFrame, rules: ChannelRules) -> DataFrame:
    """Map each source/medium pair to its channels, both as is and with nulls filled as unknown."""
    source_medium_counts = distinct_counts(
        select_fields(events, "source", "medium", "user_pseudo_id"),
        ["source", "medium"],
        {"user_pseudo_id": {"users": "true"}},
        sums={"event_count": "1"},
    )
    label_cols = columns(
        labels=rules.matching_labels(),
        filled_labels=rules.matching_labels(
            coalesce_string("source", UNKNOWN), coalesce_string("medium", UNKNOWN)
        ),
    )

    def format_labels(labels: str) -> str:
        joined = f"array_join(sort_array({labels}), '|')"
        return f"IF(size({labels}) = 0, {quote(OTHER_CHANNEL)}, {joined})"

    channel_cols = aliased_columns(
        channel_groups=format_labels("labels"),
        matching_rules="size(labels)",
        filled_channel_groups=format_labels("filled_labels"),
    )
    return source_medium_counts.withColumns(label_cols).select(
        "source", "medium", *channel_cols, "event_count", "users"
    )


def _count_events_by_url(events: DataFrame) -> DataFrame:
    locations = select_fields(events, "page_location")
    return locations.groupBy("page_location").agg(
        *aliased_columns(event_count="count(*)")
    )
