"""Stateful streaming joins and aggregations over the events of a session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.dates import MINUTE, SECOND, time_bucket
from shoptrail.functions.sql import columns, format_per_column, aliased_columns
from shoptrail.operators.distinct import first_occurrences
from shoptrail.operators.events import (
    ITEM_ATTRIBUTES,
    SESSION_COLUMNS,
    VIEW_EVENTS,
    filter_events,
    explode_item_skus,
    select_fields,
    timed_session_events,
)
from shoptrail.plans.incremental import revise_facts
from shoptrail.reports.facts import PAGE_KEY, event_contributions
from shoptrail.sources.tables import CommitMetadata, Table
from shoptrail.streaming.parts import with_partition_column

PAGE_DAY_KEY = ("date", "page_path")


def fact_contributions(events: DataFrame) -> DataFrame:
    """Return each micro-batch's contributions to the session facts, for update mode.

    These are the per-event values plus the running maximum of each item attribute for every
    affected session page. The maximums are emitted for each day the session was on that page.
    """
    event_rows = event_contributions(events)
    page_attributes = (
        event_rows.groupBy(*PAGE_KEY)
        .agg(
            *aliased_columns(
                days="collect_set(date)",
                **format_per_column("max({})", ITEM_ATTRIBUTES),
            )
        )
        .dropna(how="all", subset=list(ITEM_ATTRIBUTES))
        .withColumns(columns(date="explode(days)"))
    )
    combined_df = event_rows.drop(*ITEM_ATTRIBUTES).unionByName(
        page_attributes, allowMissingColumns=True
    )
    return combined_df.select(*event_rows.drop("join_key").columns)


def revise_live_facts(
    table: Table, contributions: DataFrame, note: CommitMetadata
) -> None:
    revise_facts(table, with_partition_column(contributions, "date", note), note)


def page_influence_increments(events: DataFrame, num_buckets: int) -> DataFrame:
    """Return increments to the views, sessions and cart sessions per page and day, for append mode.

    A session's first view of a page on a day is joined to the session's markers: one for viewing
    and one for adding to the cart. The stream-stream join emits each match once, whichever side
    arrives last. A session's pages are salted across ``num_buckets`` state keys.
    """
    views_and_adds = filter_events(events, names=[*VIEW_EVENTS, "add_to_cart"])
    salted_events = select_fields(
        views_and_adds,
        "session_id",
        "page_path",
        date="event_day",
        is_add="event_name = 'add_to_cart'",
    ).withColumns(columns(salt=f"pmod(hash(date, page_path), {num_buckets})"))
    session_events = salted_events.filter("session_id IS NOT NULL")
    first_views = (
        session_events.filter("NOT is_add").drop("is_add").transform(first_occurrences)
    )
    salt_expr = (
        f"explode(IF(is_add, sequence(0, {num_buckets - 1}), array(salt))) AS salt"
    )
    session_markers = session_events.selectExpr(
        "session_id", "is_add", salt_expr
    ).transform(first_occurrences)

    def select_increments(
        df: DataFrame, sessions="0", views="0", carts="0"
    ) -> DataFrame:
        increment_cols = aliased_columns(
            total_sessions_on_page=sessions,
            total_page_views=views,
            sessions_that_added_to_cart=carts,
        )
        return df.select(*PAGE_DAY_KEY, *increment_cols)

    matched_views = first_views.join(session_markers, ["session_id", "salt"])
    session_increments = select_increments(
        matched_views, sessions="int(NOT is_add)", carts="int(is_add)"
    )
    return select_increments(salted_events.filter("NOT is_add"), views="1").union(
        session_increments
    )


def view_to_cart(events: DataFrame, max_delay: int = 30 * MINUTE) -> DataFrame:
    """Join product views to cart adds of that product up to ``max_delay`` later, for append mode.

    The join key includes a time bucket, so each add is compared only with the views in two buckets,
    regardless of session length.
    """

    def select_item_events(event_name: str, time_col: str) -> DataFrame:
        df = select_fields(
            timed_session_events(events, [event_name]),
            *SESSION_COLUMNS,
            "items",
            **{time_col: "event_timestamp"},
        )
        bucket_col = columns(slot=time_bucket(time_col, max_delay))
        return first_occurrences(explode_item_skus(df)).withColumns(bucket_col)

    candidate_buckets = columns(slot="explode(array(slot - 1, slot))")
    cart_adds = select_item_events("add_to_cart", "added_at").withColumns(
        candidate_buckets
    )
    return (
        select_item_events("view_item", "viewed_at")
        .join(cart_adds, [*SESSION_COLUMNS, "item_sku", "slot"])
        .filter(f"added_at - viewed_at BETWEEN 0 AND {max_delay}")
        .select(*SESSION_COLUMNS, "item_sku", "viewed_at", "added_at")
        .withColumns(columns(seconds_between=f"(added_at - viewed_at) / {SECOND}"))
    )
