"""Registration form steps and the daily registration funnel per marketing channel."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, format_per_column, aliased_columns
from shoptrail.functions.text import fold
from shoptrail.operators.distinct import distinct_counts
from shoptrail.operators.events import (
    FIELDS,
    SESSION_COLUMNS,
    TRAFFIC_COLUMNS,
    UNKNOWN,
    filter_events,
    select_fields,
)
from shoptrail.operators.joins import KeySource, profile_keys, salted_join
from shoptrail.reports.channels import (
    CHANNEL_DIMENSIONS,
    SESSION_ID,
    attribute_channels,
    session_activity,
)
from shoptrail.reports.facts import attach_session_dims
from shoptrail.sources.rules import ChannelRules
from shoptrail.sources.scratch import materialize

# Maps each step name reported by the form to its step number.
STEP_NUMBERS = {
    "pageview": 1,
    "user info": 2,
    "country dropdown": 3,
    "existing customer": 4,
    "registration complete": 5,
    "registration_complete": 5,
}
LAST_STEP = max(STEP_NUMBERS.values())

# Event predicate for each form flag. The first five are the steps, in order.
STEP_FLAGS = {
    "did_pageview": "step = 1",
    "did_user_info": "step = 2",
    "did_country_dropdown": "step = 3",
    "did_existing_customer": "step = 4 AND answer IS NOT NULL",
    "did_registration_complete": "step = 5",
}
FORM_FLAGS = {
    **STEP_FLAGS,
    "is_customer_true": "step = 4 AND answer = 'customer - true'",
    "is_customer_false": "step = 4 AND answer = 'customer - false'",
}

# Maps each funnel metric to the flag it counts.
FUNNEL_METRICS = {
    "sessions_with_form_start": "did_pageview",
    "sessions_with_registration_complete": "did_registration_complete",
    "sessions_with_customer_true": "is_customer_true",
    "sessions_with_customer_false": "is_customer_false",
}

_USER_DAY_KEY = ("date", *TRAFFIC_COLUMNS, "user_pseudo_id")
# A session_start event with a null date, user or traffic field is not attributed to any session.
_IS_SESSION_START = " AND ".join(
    ["event_name = 'session_start'", *(f"{key} IS NOT NULL" for key in _USER_DAY_KEY)]
)
_STEP_MAP = ", ".join(f"'{name}', {number}" for name, number in STEP_NUMBERS.items())
_STEP_NUMBER_EXPR = f"coalesce(try_element_at(map({_STEP_MAP}), {fold(FIELDS['registration_step'])}), 0)"
_FORM_FIELDS = {
    "step": f"IF(event_name = 'registration_step', {_STEP_NUMBER_EXPR}, 0)",
    "answer": fold(FIELDS["registration_existing_cust"]),
}


def registration_steps(events: DataFrame) -> DataFrame:
    """Return form events with their ``step`` number (0 if unknown) and existing-customer ``answer``.

    Step names and answers are normalized for case and surrounding whitespace.
    """
    form_events = filter_events(events, names=["registration_step"])
    return select_fields(
        form_events, *SESSION_COLUMNS, "event_timestamp", **_FORM_FIELDS
    )


def registration_flags(events: DataFrame) -> DataFrame:
    """Aggregate the step and answer flags per user and ``ga_session_id``, across dates."""
    steps = registration_steps(events).filter("ga_session_id IS NOT NULL")
    return steps.groupBy(*SESSION_COLUMNS).agg(
        *aliased_columns(**_form_flag_aggregates(FORM_FLAGS))
    )


def session_engagement(events: DataFrame) -> DataFrame:
    """Return ``is_engaged`` and the user's session start count per day, traffic source and session."""
    sessions = attach_session_starts(_aggregate_traffic_sessions(events))
    return sessions.select(
        *_USER_DAY_KEY, "ga_session_id", "session_id", "is_engaged", "user_day_starts"
    )


def session_totals(events: DataFrame) -> DataFrame:
    """Pre-aggregate events so the registration funnel and the channel report can share one scan."""
    measures = _event_measures(FUNNEL_METRICS.values(), _IS_SESSION_START)
    return session_activity(
        events, measures, session_engaged="session_engaged", **_FORM_FIELDS
    )


def registration_funnel(
    events: DataFrame,
    facts: DataFrame,
    rules: ChannelRules,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Aggregate sessions, engagement and form progress by day, session dimensions and channel.

    Unlike in the e-commerce reports, null traffic fields are filled with ``UNKNOWN`` before rule
    matching. If materialized ``session_totals`` are passed as ``totals``, the events are not scanned.
    """
    base_sessions = _aggregate_traffic_sessions(events, FUNNEL_METRICS.values(), totals)
    key_profile = profile_keys(base_sessions, _USER_DAY_KEY, SESSION_COLUMNS)
    sessions = attach_registration(
        attach_session_starts(base_sessions, key_profile), base_sessions, key_profile
    )
    sessions = attribute_channels(
        attach_session_dims(sessions, facts, CHANNEL_DIMENSIONS), rules
    )
    sums = {
        "sessions_engaged": "int(is_engaged)",
        "session_start_events": "user_day_starts",
        **{metric: f"IF({flag}, 1, 0)" for metric, flag in FUNNEL_METRICS.items()},
    }
    group_cols = [
        "date",
        *CHANNEL_DIMENSIONS,
        "logged_in_status",
        *TRAFFIC_COLUMNS,
        "channel_group",
    ]
    return distinct_counts(
        sessions, group_cols, {"session_id": {"sessions": "true"}}, sums
    )


def attach_session_starts(
    sessions: DataFrame, keys_from: KeySource | None = None
) -> DataFrame:
    """Add ``user_day_starts``: the total session starts for the row's user, day and traffic source.

    For example, two sessions that share this key and have one start each both get 2.
    """
    with_starts = sessions.filter("starts > 0")
    start_counts = with_starts.groupBy(*_USER_DAY_KEY).agg(
        *aliased_columns(user_day_starts="sum(starts)")
    )
    joined = salted_join(sessions, start_counts, _USER_DAY_KEY, keys_from=keys_from)
    return joined.fillna(0, subset="user_day_starts")


def attach_registration(
    sessions: DataFrame, base_sessions: DataFrame, keys_from: KeySource | None = None
) -> DataFrame:
    """Replace each row's form flags with session-level flags aggregated across all dates."""
    flags = list(FUNNEL_METRICS.values())
    flagged = base_sessions.filter(" OR ".join(flags))
    session_flags = flagged.groupBy(*SESSION_COLUMNS).agg(
        *aliased_columns(**format_per_column("bool_or({})", flags))
    )
    return salted_join(
        sessions.drop(*flags),
        session_flags,
        SESSION_COLUMNS,
        keys_from=keys_from or base_sessions,
    )


def _form_flag_aggregates(flags: Iterable[str]) -> dict[str, str]:
    return {flag: f"bool_or(({FORM_FLAGS[flag]}) IS TRUE)" for flag in flags}


def _event_measures(flags: Iterable[str], start_condition: str) -> dict[str, str]:
    return {
        "is_engaged": "bool_or(session_engaged <=> '1')",
        "starts": f"count_if({start_condition})",
        **_form_flag_aggregates(flags),
    }


def _aggregate_traffic_sessions(
    events: DataFrame, flags: Iterable[str] = (), totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate the events, or ``totals`` if given, to one row per day, traffic source and session.

    ``totals`` groups null and ``UNKNOWN`` traffic fields separately, so it is re-aggregated after
    filling nulls.
    """
    if totals is None:
        session_events = filter_events(events, having=["ga_session_id"])
        fields = [*TRAFFIC_COLUMNS, *SESSION_COLUMNS, "event_name", "session_engaged"]
        flat_events = select_fields(
            session_events, *fields, date="event_day", **_FORM_FIELDS
        )
        rows = flat_events.withColumns(columns(is_start=_IS_SESSION_START))
        measures = _event_measures(flags, "is_start")
    else:
        rows = totals
        measures = {
            "starts": "sum(starts)",
            **format_per_column("bool_or({})", ["is_engaged", *flags]),
        }
    filled = rows.fillna(UNKNOWN, subset=list(TRAFFIC_COLUMNS))
    sessions = filled.groupBy(*_USER_DAY_KEY, "ga_session_id").agg(
        *aliased_columns(**measures)
    )
    return materialize(sessions).withColumns(columns(session_id=SESSION_ID))
