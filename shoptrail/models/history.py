"""Point-in-time user history features, as of the start of each session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.operators.events import SESSION_COLUMNS
from shoptrail.operators.timeline import with_timeline_columns

HISTORY_COLUMNS = ("earlier_sessions", "earlier_carts", "earlier_purchases")


def session_milestones(events: DataFrame) -> DataFrame:
    """Aggregate flattened events to each session's start, first cart add and first purchase times."""
    return events.groupBy(*SESSION_COLUMNS).agg(
        *aliased_columns(
            started_at="min(event_timestamp)",
            added_at="min(event_timestamp) FILTER (WHERE event_name = 'add_to_cart')",
            purchased_at="min(event_timestamp) FILTER (WHERE event_name = 'purchase')",
        )
    )


def with_user_history(sessions: DataFrame) -> DataFrame:
    """Add counts of the user's prior sessions, and of those with a cart add or a purchase.

    Counts are as of the session start. Each milestone is counted from its own timestamp, so
    overlapping sessions do not leak future events.
    """
    milestones = (
        "posexplode(array(started_at, added_at, purchased_at)) AS (milestone, time)"
    )
    timeline = with_timeline_columns(
        sessions.selectExpr("*", milestones).filter("time IS NOT NULL"),
        ["user_pseudo_id"],
        ["time", "milestone", "ga_session_id"],
        totals={
            name: f"int(milestone = {i})" for i, name in enumerate(HISTORY_COLUMNS)
        },
    )
    session_starts = timeline.filter("milestone = 0").drop("milestone", "time")
    return session_starts.withColumns(columns(earlier_sessions="earlier_sessions - 1"))
