"""Funnel reports over the session facts. All counts are exact distinct counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame

from shoptrail.functions.dates import month_start, week_start
from shoptrail.functions.sql import columns, format_per_column, aliased_columns, quote
from shoptrail.operators.distinct import distinct_counts
from shoptrail.operators.joins import repartition_unless_skewed, profile_keys
from shoptrail.reports.facts import (
    DIMENSIONS,
    FLAGS,
    SESSION_KEY,
    facts_from_page_days,
    facts_from_stored_page_days,
    fill_dimensions,
    aggregate_page_days,
)

# Maps each column prefix in the wide report to its fact flag.
WIDE_SEGMENTS = {
    "overall": "is_overall",
    "pdp": "is_pdp",
    "search": "is_search",
    "pcp": "is_pcp",
    "accounts": "is_my_account",
    "solutions": "is_solutions",
    "logged_in": "is_logged_in_session",
}

# Maps each segment label in the tall report to its fact flag.
TALL_SEGMENTS = {
    "1. Overall": "is_overall",
    "2. Search": "is_search",
    "3. PCP": "is_pcp",
    "4. Product": "is_pdp",
    "5. My Account": "is_my_account",
    "6. Solutions": "is_solutions",
}

# The tall report needs four columns that are not in the fact table.
TALL_MEASURES = {
    **FLAGS,
    "has_view_item": "event_name = 'view_item'",
    "has_view_item_list": "event_name = 'view_item_list'",
    "page_title": "page_title",
    "page_location": "page_location",
}

_TALL_PAGE_COLUMNS = ("page_title", "page_location")

CUBE_DIMENSIONS = ("report_month", "market_id", "line_of_business", "logged_in_status")


def segment_stage_conditions(unit: str, stages: Iterable[str]) -> dict[str, str]:
    """Build count predicates per segment and stage, plus a total for each segment.

    The segment and stage flags must both be true on the same fact row.
    """
    conditions = {}
    for segment, flag in WIDE_SEGMENTS.items():
        conditions[f"{segment}_{unit}"] = flag
        conditions |= {
            f"{segment}_{stage}_{unit}": f"{flag} AND has_{stage}" for stage in stages
        }
    return conditions


def _stage_user_conditions(*stages: str) -> dict[str, str]:
    return {f"{stage}_users": f"has_{stage}" for stage in stages}


def funnel_kpis_wide(facts: DataFrame) -> DataFrame:
    """Compute 35 session and 21 user counts by date and dimensions, one per segment and stage."""
    counts = {
        "session_id": segment_stage_conditions(
            "sessions", ["atc", "view_cart", "checkout", "purchase"]
        ),
        "user_pseudo_id": segment_stage_conditions("users", ["atc", "purchase"]),
    }
    return distinct_counts(
        fill_dimensions(facts, DIMENSIONS), ["date", *DIMENSIONS], counts
    )


def unpivot_segments(
    facts: DataFrame, labels: Mapping[str, str] = TALL_SEGMENTS
) -> DataFrame:
    """Explode each fact row into one row per true segment flag, labelled in ``segment``."""
    label_exprs = ", ".join(
        f"IF({flag}, {quote(label)}, NULL)" for label, flag in labels.items()
    )
    exploded = facts.withColumns(columns(segment=f"explode(array({label_exprs}))"))
    return exploded.filter("segment IS NOT NULL")


def funnel_kpis_tall(events: DataFrame) -> DataFrame:
    """Count users, sessions and users per stage, with one row per segment for dashboard filters."""
    facts = facts_from_page_days(aggregate_page_days(events, TALL_MEASURES))
    return _count_by_segment(fill_dimensions(facts, [*DIMENSIONS, *_TALL_PAGE_COLUMNS]))


def tall_from_page_days(page_days: DataFrame) -> DataFrame:
    """Build the tall report from materialized ``aggregate_page_days`` output.

    The input must cover the report's shards and be aggregated with ``TALL_MEASURES``.
    """
    page_day_key = ["date", "page_location"]
    key_profile = profile_keys(page_days, SESSION_KEY, page_day_key)
    facts = fill_dimensions(
        facts_from_stored_page_days(page_days, key_profile),
        [*DIMENSIONS, *_TALL_PAGE_COLUMNS],
    )
    return _count_by_segment(
        repartition_unless_skewed(facts, page_day_key, keys_from=key_profile)
    )


def _count_by_segment(facts: DataFrame) -> DataFrame:
    """Aggregate all segments in wide format, then unpivot to one row per segment.

    Unpivoting first would make a task hold every user and session once per segment.
    """
    flags = TALL_SEGMENTS.values()

    def build_segment_conditions(**conditions: str) -> dict[str, str]:
        return {
            f"{flag}_{name}": f"{flag} AND {conditions[name]}"
            for flag in flags
            for name in conditions
        }

    def select_segment_metric(name: str) -> str:
        cases = [
            f"WHEN {quote(label)} THEN {flag}_{name}"
            for label, flag in TALL_SEGMENTS.items()
        ]
        return f"CASE segment {' '.join(cases)} END AS {name}"

    detail_cols = ["logged_in_status", *_TALL_PAGE_COLUMNS]
    stages = _stage_user_conditions(
        "view_item", "view_item_list", "atc", "checkout", "purchase"
    )
    counts = {
        "user_pseudo_id": build_segment_conditions(total_users="true", **stages),
        "session_id": build_segment_conditions(sessions="true"),
    }
    # Also sum the flags, so a segment keeps its row even if all of its user and session IDs are null.
    wide = distinct_counts(
        facts,
        ["date", *DIMENSIONS, *detail_cols],
        counts,
        format_per_column("int({})", flags),
    )
    tall = unpivot_segments(
        wide.withColumns(columns(**format_per_column("{} > 0", flags)))
    )
    metrics = map(select_segment_metric, ["total_users", "sessions", *stages])
    return tall.selectExpr("date", *DIMENSIONS, "segment", *detail_cols, *metrics)


def funnel_cube(facts: DataFrame) -> DataFrame:
    """Compute funnel counts for all 16 grouping sets of ``CUBE_DIMENSIONS``.

    A null dimension means all values.
    """
    filled = fill_dimensions(facts, ["market_id", "line_of_business"])
    counts = {
        "user_pseudo_id": {
            "users": "true",
            **_stage_user_conditions("atc", "checkout", "purchase"),
        },
        "session_id": {"sessions": "true", "purchase_sessions": "has_purchase"},
    }
    subset_sizes = range(len(CUBE_DIMENSIONS) + 1)
    cube = distinct_counts(
        filled.withColumns(columns(report_month=month_start("date"))),
        CUBE_DIMENSIONS,
        counts,
        subtotals=[
            subset
            for size in subset_sizes
            for subset in combinations(CUBE_DIMENSIONS, size)
        ],
    )
    metrics = ["users", "sessions", "atc_users", "checkout_users", "purchase_users"]
    return cube.select(*CUBE_DIMENSIONS, *metrics, "purchase_sessions")


def weekly_conversion_trend(wide_funnel: DataFrame) -> DataFrame:
    """Compute weekly add-to-cart and purchase rates per market and segment from the wide report."""
    metrics = ("sessions", "atc_sessions", "purchase_sessions")
    stack_args = ", ".join(
        ", ".join([quote(segment), *(f"{segment}_{metric}" for metric in metrics)])
        for segment in WIDE_SEGMENTS
    )
    weekly_totals = (
        wide_funnel.selectExpr(
            f"{week_start('date')} AS week_start",
            "market_id",
            f"stack({len(WIDE_SEGMENTS)}, {stack_args}) AS (segment, {', '.join(metrics)})",
        )
        .groupBy("week_start", "market_id", "segment")
        .agg(*aliased_columns(**format_per_column("sum({})", metrics)))
        .filter("sessions > 0")
    )

    def purchase_rate_expr(from_days_ago: int, to_days_ago: int) -> str:
        window_spec = (
            "PARTITION BY market_id, segment ORDER BY unix_date(week_start) "
            f"RANGE BETWEEN {from_days_ago} PRECEDING AND {to_days_ago} PRECEDING"
        )
        return f"sum(purchase_sessions) OVER ({window_spec}) / sum(sessions) OVER ({window_spec})"

    return weekly_totals.withColumns(
        columns(
            atc_rate="atc_sessions / sessions",
            purchase_rate="purchase_sessions / sessions",
            previous_purchase_rate=purchase_rate_expr(7, 7),
            four_week_purchase_rate=purchase_rate_expr(21, 0),
        )
    )
