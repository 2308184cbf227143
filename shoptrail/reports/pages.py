"""Page classification and cart influence reports: the pages viewed by add-to-cart sessions.

A view counts toward cart influence if its session adds to the cart, either before or after the view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoptrail.functions.dates import month_start
from shoptrail.functions.sql import columns, aliased_columns, quote
from shoptrail.functions.text import extract, matches, regex_literal
from shoptrail.functions.urls import category_slug
from shoptrail.operators.distinct import distinct_counts
from shoptrail.operators.events import (
    IS_VIEW,
    NOT_SET,
    VIEW_EVENTS,
    filter_events,
    select_fields,
)
from shoptrail.operators.joins import (
    KeySource,
    repartition_unless_skewed,
    dimension_join,
    profile_keys,
    salted_join,
)
from shoptrail.reports.facts import DIMENSIONS, FACT_KEY, attach_session_dims
from shoptrail.sources.rules import Taxonomy
from shoptrail.sources.scratch import materialize

PAGE_CLASSES = ("pdp_brand", "category_lookup", "master_category", "page_type")
PAGE_METRICS = {
    "total_sessions_on_page": "count(session_id)",
    "total_page_views": "sum(views)",
    "sessions_that_added_to_cart": "count_if(is_cart_session)",
}


def classify_brand(pages: DataFrame, brands: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``pdp_brand``: the first brand whose token prefixes a path segment below a category.

    Matching is case-insensitive. Unmatched pages below a category are Non-Brand, and all other
    pages get null.
    """
    # Extract the subpath below the category once, so each brand only needs a substring search.
    subpath_pattern = regex_literal(r"(?i)/categories/[^/\n]*(/.*)")
    subpath = f"lower(array_join(regexp_extract_all(page_location, {subpath_pattern}, 1), '\\n'))"
    cases = [
        f"WHEN contains(tail, lower({quote('/' + token)})) THEN {quote(label)}"
        for token, label in brands
    ]
    cases.append(
        f"WHEN {matches('page_location', '(?i)/categories/.+/.')} THEN 'Non-Brand'"
    )
    brand = columns(pdp_brand=f"CASE WHEN tail = '' THEN NULL {' '.join(cases)} END")
    return pages.withColumns(columns(tail=subpath)).withColumns(brand).drop("tail")


def classify_category(
    pages: DataFrame, categories: DataFrame, open_slugs: bool = False
) -> DataFrame:
    """Add ``slug`` and look up its ``category_lookup`` and ``master_category`` in the taxonomy.

    A URL such as ``/categories/saws`` has no slug because it lacks a trailing slash. It is
    classified as Non-Category Page, or as Other Category if ``open_slugs`` is set.
    """
    in_category = (
        "contains(page_location, '/categories/')" if open_slugs else "slug IS NOT NULL"
    )
    fallback_label = f"IF({in_category}, 'Other Category', 'Non-Category Page')"
    labels = columns(
        category_lookup="coalesce(category_label, 'Other')",
        master_category=f"coalesce(master_category, {fallback_label})",
    )
    with_slug = pages.withColumns(columns(slug=category_slug("page_location")))
    joined = dimension_join(with_slug, categories, ["slug"], "left")
    return joined.withColumns(labels).drop("category_label")


def classify_page_type(pages: DataFrame) -> DataFrame:
    """Add ``page_type``: category for category pages, the last segment for subpages, else Other."""
    is_category = matches("page_location", "/categories/[^/]+/?$")
    is_subpage = matches("page_location", "/categories/.*/.*$")
    last_segment = extract("page_location", "/categories/.*/([^/]+)/?$")
    page_type = (
        f"IF({is_category}, 'category', IF({is_subpage}, {last_segment}, 'Other'))"
    )
    return pages.withColumns(columns(page_type=page_type))


def classify_pages(
    pages: DataFrame, taxonomy: Taxonomy, open_slugs: bool = False
) -> DataFrame:
    """Add all ``PAGE_CLASSES`` columns, matching on the full ``page_location`` with its query string.

    Classification depends on no other column, so reports apply it after aggregating events.
    """
    categorized = classify_category(pages, taxonomy.categories, open_slugs)
    return classify_page_type(classify_brand(categorized, taxonomy.brands))


def page_activity(events: DataFrame, *fields: str, **aliased_fields: str) -> DataFrame:
    """Materialize ``views`` and ``has_add`` by session ID and the given fields, in a single scan."""
    filtered_events = filter_events(events, names=[*VIEW_EVENTS, "add_to_cart"])
    return materialize(
        select_fields(
            filtered_events, "session_id", "event_name", *fields, **aliased_fields
        )
        .groupBy("session_id", *fields, *aliased_fields)
        .agg(
            *aliased_columns(
                views=f"count_if({IS_VIEW})",
                has_add="bool_or(event_name = 'add_to_cart')",
            )
        )
    )


def cart_sessions(activity: DataFrame) -> DataFrame:
    """Return the distinct IDs of sessions with an add-to-cart event."""
    return (
        activity.filter("has_add AND session_id IS NOT NULL")
        .select("session_id")
        .distinct()
    )


def mark_cart_sessions(
    activity: DataFrame, keys_from: KeySource | None = None
) -> DataFrame:
    """Filter ``page_activity`` output to rows with views and add the ``is_cart_session`` flag."""
    cart_flags = cart_sessions(activity).withColumns(columns(is_cart_session="true"))
    views = activity.filter("views > 0").drop("has_add")
    flagged_views = salted_join(views, cart_flags, ["session_id"], keys_from=keys_from)
    return flagged_views.fillna(False, subset="is_cart_session")


def page_metrics(views: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate session, view and cart session counts by ``group_cols``.

    ``views`` must include ``is_cart_session`` and have one row per group and session ID.
    """
    return views.groupBy(*group_cols).agg(*aliased_columns(**PAGE_METRICS))


def page_cart_influence_basic(events: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Build the page report by each view's market and region, without using the session facts."""
    geo_cols = ["market_id", "priority_region"]
    views = mark_cart_sessions(
        page_activity(events, *geo_cols, "page_location", date="event_day")
    )
    report = page_metrics(views, ["date", *geo_cols, "page_location"])
    classified = classify_pages(report, taxonomy, open_slugs=True)
    return classified.select(
        "date", *geo_cols, *PAGE_CLASSES, "page_location", *PAGE_METRICS
    )


def page_cart_influence(
    events: DataFrame, facts: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Build the page report by URL, page title and all session dimensions."""
    page_cols = ["page_location", "page_title"]
    session_cols = ["date", *DIMENSIONS, "logged_in_status"]
    activity = page_activity(events, "user_pseudo_id", *page_cols, date="event_day")
    page_day_key = ["date", "page_location"]
    key_profile = profile_keys(activity, ["session_id"], FACT_KEY, page_day_key)
    enriched_views = attach_session_dims(
        mark_cart_sessions(activity, key_profile), facts, DIMENSIONS, key_profile
    )
    views = (
        repartition_unless_skewed(enriched_views, page_day_key, keys_from=key_profile)
        .fillna(NOT_SET, subset="page_title")
        .groupBy(*session_cols, *page_cols, "session_id", "is_cart_session")
        .agg(*aliased_columns(views="sum(views)"))
    )
    classified = classify_pages(
        page_metrics(views, [*session_cols, *page_cols]), taxonomy
    )
    return classified.select(*session_cols, *PAGE_CLASSES, *page_cols, *PAGE_METRICS)


def top_cart_pages(page_report: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pages by cart sessions for each month and master category."""
    group_cols = ["report_month", "master_category"]
    monthly_pages = materialize(
        page_report.dropna(subset=["date", "page_location"])
        .groupBy(
            *aliased_columns(report_month=month_start("date")),
            "master_category",
            "page_location",
        )
        .agg(
            *aliased_columns(
                cart_sessions="sum(sessions_that_added_to_cart)",
                page_sessions="sum(total_sessions_on_page)",
            )
        )
        .filter("cart_sessions > 0")
    )
    group_totals = monthly_pages.groupBy(*group_cols).agg(
        *aliased_columns(group_carts="sum(cart_sessions)")
    )
    # Spark also applies the rank limit before the shuffle, so each task emits at most k rows per group.
    sort_order = "cart_sessions DESC, page_sessions, page_location"
    rank = columns(
        page_rank=f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {sort_order})"
    )
    top_pages = (
        monthly_pages.withColumns(rank)
        .filter(f"page_rank <= {k}")
        .join(group_totals, group_cols)
    )
    share = aliased_columns(cart_share="cart_sessions / group_carts")
    return top_pages.select(
        *group_cols,
        "page_rank",
        "page_location",
        "cart_sessions",
        "page_sessions",
        *share,
    )


def taxonomy_rollup(events: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Roll up cart influence by master category, category and brand, with exact counts per level."""
    levels = ["master_category", "category_lookup", "pdp_brand"]
    views = classify_pages(
        mark_cart_sessions(page_activity(events, "page_location")), taxonomy
    )
    rollup = distinct_counts(
        views.fillna(NOT_SET, subset="pdp_brand"),
        levels,
        {"session_id": {"sessions": "true", "cart_sessions": "is_cart_session"}},
        sums={"page_views": "views"},
        subtotals=[levels[:depth] for depth in range(len(levels) + 1)],
    )
    metrics = ["page_views", "sessions", "cart_sessions"]
    cart_rate = "try_divide(cart_sessions, sessions) AS cart_rate"
    return rollup.selectExpr("subtotal AS depth", *levels, *metrics, cart_rate)
