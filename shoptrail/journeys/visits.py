"""Gap-based sessionization and rate-based bot detection over user events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.dates import MINUTE, time_bucket, utc_day
from shoptrail.functions.sql import aliased_columns
from shoptrail.operators.events import VIEW_EVENTS, select_fields, timed_user_events
from shoptrail.operators.timeline import count_in_forward_window, sessionize
from shoptrail.sources.scratch import materialize

INACTIVITY_TIMEOUT = 30 * MINUTE

_USER_KEY = ["user_pseudo_id"]


def sessionize_by_gap(events: DataFrame, gap: int = INACTIVITY_TIMEOUT) -> DataFrame:
    """Group each user's events into visits and return one row per visit.

    A new visit starts after inactivity longer than ``gap``, regardless of the exported session ID.
    """
    user_events = select_fields(
        timed_user_events(events), *_USER_KEY, "ga_session_id", time="event_timestamp"
    )
    intervals = materialize(
        user_events.groupBy(
            *_USER_KEY, *aliased_columns(slot=time_bucket("time", gap)), "ga_session_id"
        ).agg(
            *aliased_columns(
                started_at="min(time)", ended_at="max(time)", events="count(*)"
            )
        )
    )
    sessionized = sessionize(intervals.drop("slot"), _USER_KEY, gap)
    visits = sessionized.selectExpr(*_USER_KEY, "slot", "run_no AS visit_no")
    return (
        intervals.join(visits, [*_USER_KEY, "slot"])
        .groupBy(*_USER_KEY, "visit_no")
        .agg(
            *aliased_columns(
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                event_count="sum(events)",
                unnumbered_events="sum(IF(ga_session_id IS NULL, events, 0))",
                session_numbers="count(DISTINCT ga_session_id)",
            )
        )
    )


def flag_robot_users(
    events: DataFrame, window_size: int = MINUTE, view_threshold: int = 20
) -> DataFrame:
    """Return each user's page views, active days and peak views in a sliding window.

    Users with at least ``view_threshold`` views within ``window_size`` are flagged as bots.
    """
    views = select_fields(
        timed_user_events(events, VIEW_EVENTS),
        *_USER_KEY,
        "page_location",
        time="event_timestamp",
    )
    view_counts = (
        views.distinct()
        .groupBy(*_USER_KEY, "time")
        .agg(*aliased_columns(views="count(*)"))
    )
    user_stats = (
        count_in_forward_window(view_counts, _USER_KEY, "time", "views", window_size)
        .groupBy(*_USER_KEY)
        .agg(
            *aliased_columns(
                page_views="sum(views)",
                active_days=f"bigint(size(collect_set({utc_day('time')})))",
                peak="min(struct(-ahead, time, ahead))",
            )
        )
    )
    peak_cols = aliased_columns(
        peak_views="peak.ahead",
        peak_started_at="peak.time",
        is_robot=f"peak.ahead >= {view_threshold}",
    )
    return user_stats.select(*_USER_KEY, "page_views", "active_days", *peak_cols)
