"""Stateful streaming aggregations. In update mode, each micro-batch emits the rows it changed.

The results are small, so their tables are partitioned by ``month`` rather than by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.dates import HOUR, month_start, time_bucket, utc_day
from shoptrail.functions.sql import columns, aliased_columns, is_in
from shoptrail.operators.distinct import first_occurrences
from shoptrail.operators.events import NOT_SET, filter_events, select_fields
from shoptrail.reports.channels import attribute_channels
from shoptrail.sources.rules import ChannelRules

# Maps each funnel stage column to the event that qualifies a user for it.
HOURLY_STAGES = {
    "view_item_users": "view_item",
    "atc_users": "add_to_cart",
    "checkout_users": "begin_checkout",
    "purchase_users": "purchase",
}


def host_monitor(events: DataFrame) -> DataFrame:
    """Count events, missing IDs and late events per host in 24-hour windows sliding by 6 hours."""
    timestamped_events = filter_events(events, having=["event_timestamp"])
    fields = [
        "hostname",
        "user_pseudo_id",
        "ga_session_id",
        "shard_day",
        "event_timestamp",
    ]
    count_aggs = {
        "event_count": "count(*)",
        "no_user_events": "count_if(user_pseudo_id IS NULL)",
        "no_session_events": "count_if(ga_session_id IS NULL)",
        "late_events": f"count_if(shard_day > {utc_day('event_timestamp')})",
    }
    return (
        select_fields(
            timestamped_events, *fields, time="timestamp_micros(event_timestamp)"
        )
        .groupBy(
            *aliased_columns(span="window(time, '24 hours', '6 hours')"), "hostname"
        )
        .agg(*aliased_columns(**count_aggs))
        .selectExpr("span.start AS window_start", "hostname", *count_aggs)
        .withColumns(columns(month=month_start(utc_day("unix_micros(window_start)"))))
    )


def hourly_funnel(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users, overall and at each stage, per hour and market.

    Streaming does not support distinct aggregations, so marker rows are deduplicated per user and
    group and then counted.
    """
    hourly_events = select_fields(
        filter_events(events, having=["event_timestamp"]),
        "market_id",
        "user_pseudo_id",
        "event_name",
        hour=f"{time_bucket('event_timestamp', HOUR)} * {HOUR}",
    ).fillna(NOT_SET, subset="market_id")
    group_key = ["hour", "market_id"]
    is_stage = is_in("event_name", HOURLY_STAGES.values())
    markers_expr = f"IF({is_stage}, array('user', event_name), array('user'))"
    user_markers = (
        hourly_events.filter("user_pseudo_id IS NOT NULL")
        .selectExpr(*group_key, "user_pseudo_id", f"explode({markers_expr}) AS mark")
        .transform(first_occurrences)
        .drop("user_pseudo_id")
    )
    metric_markers = {"event_count": "event", "users": "user", **HOURLY_STAGES}
    return (
        hourly_events.selectExpr(*group_key, "'event' AS mark")
        .unionByName(user_markers)
        .groupBy(*group_key)
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if(mark = '{marker}')"
                    for name, marker in metric_markers.items()
                }
            )
        )
        .withColumns(
            columns(
                hour_start="timestamp_micros(hour)", month=month_start(utc_day("hour"))
            )
        )
        .select("hour_start", "market_id", *metric_markers, "month")
    )


def channel_revenue(events: DataFrame, rules: ChannelRules) -> DataFrame:
    """Aggregate distinct purchases and revenue by event day and channel, once per matching label."""
    dedup_key = [
        "user_pseudo_id",
        "event_timestamp",
        "transaction_id",
        "source",
        "medium",
        "value",
    ]
    purchases = select_fields(
        filter_events(events, names=["purchase"]), *dedup_key, date="event_day"
    )
    # Adding zero normalizes -0.0 to 0.0; the state store would treat them as different keys.
    distinct_purchases = purchases.withColumns(columns(value="value + 0D")).transform(
        first_occurrences
    )
    return (
        attribute_channels(distinct_purchases, rules, once_per_label=True)
        .groupBy("date", "channel_group")
        .agg(*aliased_columns(purchases="count(*)", revenue="sum(coalesce(value, 0))"))
        .withColumns(columns(month=month_start("date")))
    )
