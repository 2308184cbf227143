"""Page navigation and path-to-cart analysis for sessions.

Pages are identified by URL path. Views with the same timestamp are ordered by path and sort before
a cart add with that timestamp. Views without a URL are ignored, and duplicate rows do not affect
the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, format_per_column, aliased_columns
from shoptrail.operators.events import (
    IS_VIEW,
    SESSION_COLUMNS,
    VIEW_EVENTS,
    select_fields,
    timed_session_events,
)
from shoptrail.operators.joins import salted_join
from shoptrail.operators.ordering import top_k
from shoptrail.operators.timeline import with_timeline_columns
from shoptrail.sources.scratch import materialize

_STEP_ORDER = ("event_timestamp", "is_add", "page_path")
_CART_ADD_MARKER = "IF(is_add, true, NULL)"


def landing_exit_pages(events: DataFrame) -> DataFrame:
    """Count entrances and exits per page, and the outcomes of sessions that land on it."""
    fields = [
        "event_timestamp",
        "event_name",
        "session_engaged",
        "page_location",
        "page_path",
    ]
    view_expr = f"IF({IS_VIEW} AND page_location IS NOT NULL, struct(event_timestamp, page_path), NULL)"
    outcomes = {
        "bounces": "NOT bool_or(session_engaged <=> '1')",
        "cart_sessions": "bool_or(event_name = 'add_to_cart')",
        "purchase_sessions": "bool_or(event_name = 'purchase')",
    }
    entry_exit_aggs = {"entrances": "count_if(lands)", "exits": "count_if(NOT lands)"}
    return (
        select_fields(timed_session_events(events), *SESSION_COLUMNS, *fields)
        .withColumns(columns(view=view_expr))
        .groupBy(*SESSION_COLUMNS)
        .agg(
            *aliased_columns(
                landing="min(view).page_path", exit="max(view).page_path", **outcomes
            )
        )
        .filter("landing IS NOT NULL")
        .selectExpr(
            "stack(2, landing, true, exit, false) AS (page_path, lands)", *outcomes
        )
        .groupBy("page_path")
        .agg(
            *aliased_columns(
                **entry_exit_aggs,
                **format_per_column("count_if(lands AND {})", outcomes),
            )
        )
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Build the navigation graph from transitions between consecutive views of different pages."""
    views = with_timeline_columns(
        _get_session_steps(events, adds=False),
        SESSION_COLUMNS,
        _STEP_ORDER,
        previous={"from_path": "page_path"},
    )
    transitions = materialize(
        views.filter("from_path != page_path")
        .groupBy("from_path", *aliased_columns(to_path="page_path"))
        .agg(
            *aliased_columns(
                moves="count(*)",
                sessions=f"count(DISTINCT {', '.join(SESSION_COLUMNS)})",
            )
        )
    )
    outbound_totals = transitions.groupBy("from_path").agg(
        *aliased_columns(leaving="sum(moves)")
    )
    share_cols = aliased_columns(move_share="moves / leaving")
    return salted_join(transitions, outbound_totals, ["from_path"]).select(
        *transitions.columns, *share_cols
    )


def page_cart_assists(events: DataFrame) -> DataFrame:
    """Count each page's viewing sessions, sessions with a later cart add, and last-touch adds."""
    steps = with_timeline_columns(
        _get_session_steps(events),
        SESSION_COLUMNS,
        _STEP_ORDER,
        previous={"last_page": "page_path"},
        following={"add_follows": _CART_ADD_MARKER},
    )
    return (
        steps.groupBy(
            *aliased_columns(page_path="IF(is_add, last_page, page_path)"),
            *SESSION_COLUMNS,
        )
        .agg(
            *aliased_columns(
                assisted="bool_or(add_follows AND NOT is_add)", adds="count_if(is_add)"
            )
        )
        .filter("page_path IS NOT NULL")
        .groupBy("page_path")
        .agg(
            *aliased_columns(
                view_sessions="count(*)",
                assisted_sessions="count_if(assisted)",
                last_touch_adds="sum(adds)",
            )
        )
    )


def build_paths_to_cart(events: DataFrame) -> DataFrame:
    """Return each session's page views up to its first cart add, with reloads collapsed.

    Each row has a ``page_path``, a ``next_path`` (null for the last page in the sequence), and an
    ``ends_in_cart`` flag indicating whether the sequence ends in a cart add.
    """
    steps = with_timeline_columns(
        _get_session_steps(events),
        SESSION_COLUMNS,
        _STEP_ORDER,
        previous={"add_precedes": _CART_ADD_MARKER},
        following={"add_follows": _CART_ADD_MARKER, "next_step": "struct(page_path)"},
    )
    pre_cart_views = steps.filter(
        "NOT is_add AND add_precedes IS NULL AND NOT page_path <=> next_step.page_path"
    )
    lookahead_cols = aliased_columns(
        next_path="next_step.page_path", ends_in_cart="add_follows IS NOT NULL"
    )
    return pre_cart_views.select(
        *SESSION_COLUMNS, "event_timestamp", "page_path", *lookahead_cols
    )


def top_routes_to_cart(
    events: DataFrame, k: int = 100, max_length: int = 3
) -> DataFrame:
    """Return the top ``k`` routes of up to ``max_length`` pages before a session's first add."""
    # Spark also applies the rank limit before the shuffle, so no single task receives a long
    # session in full.
    session_key = ", ".join(SESSION_COLUMNS)
    recency_window = (
        f"PARTITION BY {session_key} ORDER BY event_timestamp DESC, page_path DESC"
    )
    sorted_steps_expr = "sort_array(collect_list(struct(-steps_left, page_path)))"
    route_expr = f"array_join({sorted_steps_expr}.page_path, ' > ')"
    routes = materialize(
        build_paths_to_cart(events)
        .filter("ends_in_cart")
        .withColumns(columns(steps_left=f"row_number() OVER ({recency_window})"))
        .filter(f"steps_left <= {max_length}")
        .groupBy(*SESSION_COLUMNS)
        .agg(*aliased_columns(route=route_expr))
        .groupBy("route")
        .agg(*aliased_columns(sessions="count(*)"))
    )
    return (
        top_k(routes, "sessions", k, ["route"])
        .withColumn("routed", routes.selectExpr("sum(sessions)").scalar())
        .selectExpr(
            "rank AS route_rank",
            "route",
            "sessions",
            "sessions / routed AS session_share",
        )
    )


def _get_session_steps(events: DataFrame, adds: bool = True) -> DataFrame:
    """Return each session's deduplicated views and, optionally, cart adds (with a null page)."""
    event_names = [*VIEW_EVENTS, "add_to_cart"] if adds else VIEW_EVENTS
    fields = [*SESSION_COLUMNS, "event_timestamp", "page_location", "page_path"]
    is_add = "event_name = 'add_to_cart'"
    return (
        select_fields(timed_session_events(events, event_names), *fields, is_add=is_add)
        .filter("is_add OR page_location IS NOT NULL")
        .withColumns(columns(page_path="IF(is_add, NULL, page_path)"))
        .select(*SESSION_COLUMNS, *_STEP_ORDER)
        .distinct()
    )
