"""Site search metrics: search volume, query refinement and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.functions.text import fold_and_squeeze
from shoptrail.operators.events import (
    FIELDS,
    SESSION_COLUMNS,
    select_fields,
    timed_session_events,
)
from shoptrail.operators.joins import salted_join
from shoptrail.sources.scratch import materialize


def search_term_conversion(events: DataFrame) -> DataFrame:
    """Count searches, sessions, and sessions with a later refinement or cart add for each term.

    Terms are normalized for case and whitespace. Both outcomes are measured from the session's
    first search for the term.
    """
    is_add = "event_name = 'add_to_cart'"
    search_and_cart_events = select_fields(
        timed_session_events(events, ["view_search_results", "add_to_cart"]),
        *SESSION_COLUMNS,
        time="event_timestamp",
        is_add=is_add,
        search_term=f"IF({is_add}, NULL, {fold_and_squeeze(FIELDS['search_term'])})",
    )
    term_stats = materialize(
        search_and_cart_events.filter("is_add OR search_term != ''")
        .groupBy(*SESSION_COLUMNS, "is_add", "search_term")
        .agg(
            *aliased_columns(
                searches="count(DISTINCT time)", first="min(time)", last="max(time)"
            )
        )
    )
    # The latest search for any other term is always among the session's two most recent terms.
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a
    # session's terms.
    session_key = ", ".join(SESSION_COLUMNS)
    recency_expr = f"row_number() OVER (PARTITION BY {session_key}, is_add ORDER BY last DESC, search_term)"
    other_search_time = "IF(search_term = last_term, last_other_search, last_search)"
    latest_activity = (
        term_stats.withColumns(columns(recency=recency_expr))
        .filter("recency <= 2")
        .groupBy(*SESSION_COLUMNS)
        .agg(
            *aliased_columns(
                last_add="max(IF(is_add, last, NULL))",
                last_search="max(IF(is_add, NULL, last))",
                last_term="max(IF(recency = 1, search_term, NULL))",
                last_other_search="max(IF(recency = 2, last, NULL))",
            )
        )
    )
    return (
        salted_join(
            term_stats.filter("NOT is_add"), latest_activity, SESSION_COLUMNS, "inner"
        )
        .groupBy("search_term")
        .agg(
            *aliased_columns(
                searches="sum(searches)",
                sessions="count(*)",
                refined_sessions=f"count_if({other_search_time} > first)",
                cart_sessions="count_if(last_add >= first)",
            )
        )
    )
