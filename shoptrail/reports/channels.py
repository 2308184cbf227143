"""Funnel stages and revenue per marketing channel.

Traffic is counted once per matching rule, so channels overlap, and two matching rules with the
same label double-count revenue but not users.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.operators.distinct import distinct_counts
from shoptrail.operators.events import (
    TRAFFIC_COLUMNS,
    UNKNOWN,
    filter_events,
    select_fields,
)
from shoptrail.reports.facts import attach_session_dims
from shoptrail.sources.rules import OTHER_CHANNEL, ChannelRules

# SKU and catalog are excluded: the facts keep only one per session, which would misattribute revenue.
CHANNEL_DIMENSIONS = ("market_id", "priority_region", "line_of_business")
STAGE_EVENTS = ("view_item_list", "view_item", "add_to_cart", "purchase")
# Session ID expression for rows already grouped by user and ga_session_id.
SESSION_ID = "concat(user_pseudo_id, string(ga_session_id))"


def attribute_channels(
    df: DataFrame, rules: ChannelRules, once_per_label: bool = False
) -> DataFrame:
    """Explode each row into one per rule matching its source and medium, adding ``channel_group``.

    Unmatched rows are kept once, with the channel Other.
    """
    labels_expr = "array_distinct(labels)" if once_per_label else "labels"
    return (
        df.withColumns(columns(labels=rules.matching_labels()))
        .withColumns(columns(channel_group=f"explode_outer({labels_expr})"))
        .fillna(OTHER_CHANNEL, subset="channel_group")
        .drop("labels")
    )


def channel_ecommerce_basic(events: DataFrame, rules: ChannelRules) -> DataFrame:
    """Build the channel report by event-level market. Does not require the session facts."""
    return _channel_metrics(_user_activity(events, "market_id"), rules, ["market_id"])


def channel_ecommerce(
    events: DataFrame,
    facts: DataFrame,
    rules: ChannelRules,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the channel report by session-level market, region, line of business and login status.

    Pass a materialized ``session_activity`` result as ``totals`` to avoid scanning the events.
    """
    sessions_df = _user_activity(events, "session_id") if totals is None else totals
    activity_df = attach_session_dims(sessions_df, facts, CHANNEL_DIMENSIONS)
    return _channel_metrics(
        activity_df, rules, [*CHANNEL_DIMENSIONS, "logged_in_status"]
    )


def session_activity(
    events: DataFrame, measures: Mapping[str, str], **fields: str
) -> DataFrame:
    """Aggregate funnel stage flags and revenue per day, traffic source and session.

    ``measures`` are additional aggregates, which can reference the extra ``fields``.
    """
    sessions_df = _user_activity(events, "ga_session_id", measures, **fields)
    return sessions_df.withColumns(columns(session_id=SESSION_ID))


def _user_activity(
    events: DataFrame,
    grain_col: str,
    measures: Mapping[str, str] | None = None,
    **fields: str,
) -> DataFrame:
    """Aggregate stage flags, revenue and ``measures`` per day, traffic source, user and ``grain_col``.

    Pre-aggregating lets joins and pattern matching run on these rows instead of raw events.
    """
    group_keys = [*TRAFFIC_COLUMNS, "user_pseudo_id", grain_col]
    session_events_df = filter_events(events, having=["ga_session_id"])
    stage_flags = {
        f"has_{name}": f"bool_or(event_name = '{name}')" for name in STAGE_EVENTS
    }
    revenue = "sum(IF(event_name = 'purchase', coalesce(value, 0), 0))"
    return (
        select_fields(
            session_events_df,
            *group_keys,
            "event_name",
            "value",
            date="event_day",
            **fields,
        )
        .groupBy("date", *group_keys)
        .agg(*aliased_columns(**stage_flags, revenue=revenue, **(measures or {})))
    )


def _channel_metrics(
    activity_df: DataFrame, rules: ChannelRules, dimensions: Sequence[str]
) -> DataFrame:
    # Fill null traffic fields after matching, so they never match a rule.
    attributed_df = attribute_channels(activity_df, rules).fillna(
        UNKNOWN, subset=list(TRAFFIC_COLUMNS)
    )
    user_conditions = {"users": "true"} | {
        f"{name}_users": f"has_{name}" for name in STAGE_EVENTS
    }
    group_keys = ["date", *dimensions, *TRAFFIC_COLUMNS, "channel_group"]
    return distinct_counts(
        attributed_df,
        group_keys,
        {"user_pseudo_id": user_conditions},
        sums={"revenue": "revenue"},
    )
