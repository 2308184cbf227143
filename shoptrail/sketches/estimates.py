"""Distinct counts, quantiles, heavy hitters and overlaps from Spark's built-in sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from shoptrail.functions.dates import SECOND, month_start, utc_day, week_start
from shoptrail.functions.sql import columns, format_per_column, aliased_columns
from shoptrail.functions.urls import category_slug
from shoptrail.operators.events import (
    FIELDS,
    SESSION_COLUMNS,
    VIEW_EVENTS,
    filter_events,
    select_fields,
    timed_session_events,
)
from shoptrail.operators.joins import dimension_join
from shoptrail.reports.funnels import unpivot_segments
from shoptrail.sources.scratch import materialize

# 2^14 registers or hashes per distinct-count sketch give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a URL's count is at most 0.03% of total views.
TRACKED_URLS = 10_000

# Maps each sketch column to the predicate that selects its fact rows.
USER_SKETCHES = {
    "users": "true",
    "atc_users": "has_atc",
    "purchase_users": "has_purchase",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_user_sketches(facts: DataFrame) -> DataFrame:
    """Count fact rows and build a HyperLogLog user sketch per funnel stage, by date and segment."""
    sketch_exprs = {
        name: f"hll_sketch_agg(IF({predicate}, xxhash64(user_pseudo_id), NULL), {SKETCH_BITS})"
        for name, predicate in USER_SKETCHES.items()
    }
    segment_facts = unpivot_segments(facts.filter("user_pseudo_id IS NOT NULL"))
    return segment_facts.groupBy("date", "segment").agg(
        *aliased_columns(fact_rows="count(*)", **sketch_exprs)
    )


def users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct users per day, week, month and all time."""
    period_starts = {
        "day": "date",
        "week": week_start("date"),
        "month": month_start("date"),
    }
    stack_args = ", ".join(
        f"'{name}', {start}"
        for name, start in (period_starts | {"all": "NULL"}).items()
    )
    estimate_exprs = format_per_column(
        "hll_sketch_estimate(hll_union_agg({}))", USER_SKETCHES
    )
    return (
        daily_sketches.selectExpr(
            "*", f"stack(4, {stack_args}) AS (period, period_start)"
        )
        .groupBy("period", "period_start", "segment")
        .agg(*aliased_columns(fact_rows="sum(fact_rows)", **estimate_exprs))
    )


def session_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of session duration and event count, by month and conversion status."""
    sessions = (
        select_fields(
            timed_session_events(events),
            *SESSION_COLUMNS,
            "event_name",
            time="event_timestamp",
        )
        .groupBy(*SESSION_COLUMNS)
        .agg(
            *aliased_columns(
                report_month=month_start(utc_day("min(time)")),
                converted="bool_or(event_name <=> 'purchase')",
                seconds=f"(max(time) - min(time)) / {SECOND}",
                events="double(count(*))",
            )
        )
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles_expr = (
        f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return (
        sessions.unpivot(
            ["report_month", "converted"], ["seconds", "events"], "measure", "value"
        )
        .groupBy("report_month", "converted", "measure")
        .agg(
            *aliased_columns(
                sessions="count(*)", max_value="max(value)", quantiles=quantiles_expr
            )
        )
        .withColumns(
            columns(**{name: f"quantiles[{i}]" for i, name in enumerate(QUANTILES)})
        )
        .drop("quantiles")
    )


def heavy_urls(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find URLs with at least ``min_share`` of a month's views, without shuffling the long tail.

    The threshold is 10% below ``min_share``, a margin well above the sketch's worst-case error.
    """
    threshold = 0.9 * min_share
    views = filter_events(events, names=VIEW_EVENTS, having=["page_location"])
    top_k_expr = (
        f"approx_top_k(page_location, {math.ceil(2 / threshold)}, {TRACKED_URLS})"
    )
    return (
        select_fields(
            views, "page_location", report_month=month_start(FIELDS["shard_day"])
        )
        .groupBy("report_month")
        .agg(*aliased_columns(leaders=top_k_expr, month_views="count(*)"))
        .selectExpr(
            "report_month",
            "inline(leaders) AS (page_location, estimated_views)",
            "month_views",
        )
        .filter(f"estimated_views >= {threshold}D * month_views")
    )


def audience_overlap(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Estimate the number of users shared by each pair of categories in ``categories``.

    Pairs are generated from one theta sketch per category rather than from each user's views, so
    the number of pairs depends only on the taxonomy.
    """
    views = filter_events(events, names=VIEW_EVENTS, having=["user_pseudo_id"])
    user_slugs = select_fields(
        views, "user_pseudo_id", slug=category_slug(FIELDS["page_location"])
    )
    audiences = materialize(
        dimension_join(user_slugs, categories, ["slug"], "left_semi")
        .groupBy("slug")
        .agg(
            *aliased_columns(
                sketch=f"theta_sketch_agg(xxhash64(user_pseudo_id), {SKETCH_BITS})"
            )
        )
        .withColumns(columns(users="theta_sketch_estimate(sketch)"))
    )
    window_spec = "ORDER BY slug ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    following_slugs = f"collect_list(slug) OVER ({window_spec})"
    intersection_size = "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b))"
    overlap_expr = f"least(users_a, users_b, {intersection_size})"
    return (
        audiences.selectExpr("slug AS slug_a", f"{following_slugs} AS later")
        .selectExpr("slug_a", "explode(later) AS slug_b")
        .join(audiences.toDF("slug_a", "sketch_a", "users_a"), "slug_a")
        .join(audiences.toDF("slug_b", "sketch_b", "users_b"), "slug_b")
        .select(
            "slug_a",
            "slug_b",
            "users_a",
            "users_b",
            *aliased_columns(shared_users=overlap_expr),
        )
    )
