"""Session fact table: one row per date, user and session, with dimension, segment and stage columns.

Every non-key column is the maximum over the row's events, with true greater than false and strings
compared by code point. Merging is therefore commutative, associative and idempotent, which the
incremental and streaming builds rely on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, format_per_column, aliased_columns, quote
from shoptrail.operators.events import (
    ITEM_ATTRIBUTES,
    NOT_SET,
    VIEW_EVENTS,
    filter_events,
    flatten_items,
    select_fields,
)
from shoptrail.operators.joins import (
    FILE_ROW_INDEX,
    KeySource,
    repartition_unless_skewed,
    salted_join,
)
from shoptrail.sources.scratch import materialize

SHOPPING_EVENTS = (
    "view_search_results",
    "view_item_list",
    "view_item",
    "add_to_cart",
    "view_cart",
    "begin_checkout",
    "purchase",
)
FACT_EVENTS = (*VIEW_EVENTS, *SHOPPING_EVENTS)

SESSION_KEY = ("user_pseudo_id", "session_id")
FACT_KEY = ("date", "user_pseudo_id", "session_id")
# Item attributes propagate across a session's events on the same page, regardless of date.
PAGE_KEY = ("user_pseudo_id", "session_id", "join_key")
DIMENSIONS = (
    "market_id",
    "priority_region",
    "line_of_business",
    "item_catalog",
    "product_class",
    "super_class",
    "item_sku",
)

# Maps each enriched column to the item attribute it is propagated from.
ENRICHED_ATTRIBUTES = {
    "enriched_sku": "item_sku",
    "enriched_product_class": "product_class",
    "enriched_super_class": "super_class",
    "enriched_lob": "line_of_business",
    "enriched_item_catalog": "item_catalog",
}


def _category_depth_condition(depth: int) -> str:
    """Build a SQL predicate for paths that end exactly ``depth`` segments below ``categories``.

    At depth 1 this is equivalent to ``^(.*/)?categories/[^/]+/?$``, without regex backtracking.
    """
    suffix = (
        f"substring_index(page_path, '/', -{depth + 1} - int(endswith(page_path, '/')))"
    )
    prefix = f"left(page_path, length(page_path) - length({suffix}))"
    no_prefix_newline = (
        f"NOT (contains(page_path, '\\n') AND contains({prefix}, '\\n'))"
    )
    return f"(startswith({suffix}, 'categories/') AND NOT contains({suffix}, '//') AND {no_prefix_newline})"


# Event predicate for each site segment. Segments are not mutually exclusive.
SEGMENTS = {
    "is_overall": "true",
    "is_search": "event_name = 'view_search_results' OR contains(page_path, '/search/')",
    "is_pcp": _category_depth_condition(1),
    "is_pdp": f"{_category_depth_condition(2)} OR contains(page_path, '/Addons/')",
    "is_my_account": "contains(page_path, '/my-account/')",
    "is_solutions": "contains(page_path, '/solutions/')",
}

# Event predicate for each funnel stage. The funnel is open: no stage requires an earlier one.
STAGES = {
    "has_atc": "event_name = 'add_to_cart'",
    "has_view_cart": "event_name = 'view_cart'",
    "has_checkout": "event_name = 'begin_checkout'",
    "has_purchase": f"coalesce(transaction_id != {quote(NOT_SET)}, false)",
}

# The login flag stays null for a session that never reports its status.
FLAGS = {**SEGMENTS, **STAGES, "is_logged_in_session": "logged_in_status = 'true'"}

FACT_COLUMNS = (*FACT_KEY, *DIMENSIONS, *FLAGS)


def session_facts(events: DataFrame, measures: Mapping[str, str] = FLAGS) -> DataFrame:
    """Build the facts from nested events. A session that crosses midnight has one row per day.

    ``measures`` defines the columns after the dimensions, as SQL expressions over ``_fact_fields``.
    """
    return facts_from_page_days(aggregate_page_days(events, measures))


def facts_without_items(events: DataFrame) -> DataFrame:
    """Build the facts without item attributes, in one aggregation that does not read ``items``."""
    value_cols = ["market_id", "priority_region", *aliased_columns(**FLAGS)]
    return merge_contributions(_fact_fields(events).select(*FACT_KEY, *value_cols))


def event_contributions(
    events: DataFrame, measures: Mapping[str, str] = FLAGS
) -> DataFrame:
    """Flatten view and shopping events to one row per item, with fact dimensions and measures."""
    items = flatten_items(_fact_fields(events))
    return items.select(
        *FACT_KEY, "join_key", *DIMENSIONS, *aliased_columns(**measures)
    )


def _fact_fields(events: DataFrame) -> DataFrame:
    return select_fields(
        filter_events(events, names=FACT_EVENTS),
        *PAGE_KEY,
        *("event_name", "transaction_id", "items"),
        *("market_id", "priority_region", "logged_in_status"),
        *("page_location", "page_path", "page_title"),
        date="shard_day",
    )


def merge_contributions(rows: DataFrame, key: Sequence[str] = FACT_KEY) -> DataFrame:
    """Group by ``key`` and take the maximum of every other column. Null keys group together."""
    value_cols = [name for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(
        *aliased_columns(**format_per_column("max({})", value_cols))
    )


def aggregate_page_days(
    events: DataFrame, measures: Mapping[str, str] = FLAGS
) -> DataFrame:
    """Aggregate event contributions to one row per user, session, page and date."""
    return merge_contributions(
        event_contributions(events, measures), [*PAGE_KEY, "date"]
    )


def facts_from_page_days(page_days: DataFrame) -> DataFrame:
    """Propagate item attributes across dates per session and page, then aggregate to fact rows.

    The input is pre-aggregated, so each window partition has one row per day regardless of how
    many events the session has on the page.
    """
    window_exprs = format_per_column(
        f"max({{}}) OVER (PARTITION BY {', '.join(PAGE_KEY)})", ITEM_ATTRIBUTES
    )
    return merge_contributions(
        page_days.withColumns(columns(**window_exprs)).drop("join_key")
    )


def facts_from_stored_page_days(
    page_days: DataFrame, keys_from: KeySource | None = None
) -> DataFrame:
    """Run ``facts_from_page_days`` with one shuffle instead of two, unless sessions are skewed."""
    return facts_from_page_days(
        repartition_unless_skewed(page_days, SESSION_KEY, keys_from)
    )


def tag_segments(
    events: DataFrame, segments: Mapping[str, str] = SEGMENTS
) -> DataFrame:
    """Return every view and shopping event with its page path and a flag for each site segment."""
    fact_events = filter_events(events, names=FACT_EVENTS)
    event_cols = [
        "user_pseudo_id",
        "session_id",
        "event_timestamp",
        "event_name",
        "page_path",
    ]
    return select_fields(fact_events, *event_cols, date="shard_day").select(
        "date", *event_cols, *aliased_columns(**segments)
    )


def propagate_item_attributes(events: DataFrame) -> DataFrame:
    """Enrich view and shopping events with the maximum of each item attribute per session and page."""
    max_attributes = {
        name: f"array_max(transform(items, item -> {ITEM_ATTRIBUTES[attribute]}))"
        for name, attribute in ENRICHED_ATTRIBUTES.items()
    }
    event_cols = ["event_timestamp", "event_name"]
    fact_events = filter_events(events, names=FACT_EVENTS)
    flat_events = materialize(
        select_fields(
            fact_events, *PAGE_KEY, *event_cols, date="shard_day", **max_attributes
        )
    )
    with_items = flat_events.select(*PAGE_KEY, *max_attributes).dropna(
        how="all", subset=list(max_attributes)
    )
    page_attributes = merge_contributions(with_items, PAGE_KEY)
    joined = salted_join(
        flat_events.drop(*max_attributes),
        page_attributes,
        PAGE_KEY,
        nulls_equal=True,
        spread_by=FILE_ROW_INDEX,
    )
    return joined.select(*FACT_KEY, *event_cols, "join_key", *max_attributes)


def fill_dimensions(facts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Fill null ``dimensions`` with (not set) and derive ``logged_in_status`` from the login flag."""
    login_status = columns(logged_in_status="IF(is_logged_in_session, 'true', 'false')")
    return facts.fillna(NOT_SET, subset=list(dimensions)).withColumns(login_status)


def attach_session_dims(
    rows: DataFrame,
    facts: DataFrame,
    dimensions: Sequence[str],
    keys_from: KeySource | None = None,
) -> DataFrame:
    """Left join the session dimensions and login status onto ``rows``, filling nulls with defaults.

    Aggregate ``rows`` first. If a session can still have many rows on one day, pass the
    materialized source of ``rows`` as ``keys_from`` so that skewed session keys are salted.
    """
    session_dims = facts.select(*FACT_KEY, *dimensions, "is_logged_in_session")
    if keys_from is not None:
        return fill_dimensions(
            salted_join(rows, session_dims, FACT_KEY, keys_from=keys_from), dimensions
        )
    # Rows with a null session ID never match. Salt them so a day's rows don't all land in one task.
    salted_rows = rows.withColumns(columns(_stray="IF(session_id IS NULL, hash(*), 0)"))
    session_dims = session_dims.withColumns(columns(_stray="int(session_id IS NULL)"))
    joined = salted_rows.join(session_dims, [*FACT_KEY, "_stray"], "left")
    return fill_dimensions(joined.drop("_stray"), dimensions)
