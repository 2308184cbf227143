"""User retention metrics. Facts are first aggregated to one row per user and day or week, so each
per-user window partition is bounded by the number of days or weeks in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.dates import week_start
from shoptrail.functions.sql import columns, format_per_column, aliased_columns
from shoptrail.sources.scratch import materialize

# Maps each rolling metric to its lookback window in days and its filter on user-day rows.
ROLLING_COUNTS = {
    "users_1d": (1, "true"),
    "users_7d": (7, "true"),
    "users_28d": (28, "true"),
    "purchase_users_28d": (28, "bought"),
    "new_users": (1, "is_new"),
}


def retention_cohorts(facts: DataFrame) -> DataFrame:
    """Count active and purchasing users by cohort (week of first activity) and week offset."""
    first_week = "min(week) OVER (PARTITION BY user_pseudo_id)"
    return (
        facts.filter("user_pseudo_id IS NOT NULL")
        .groupBy("user_pseudo_id", *aliased_columns(week=week_start("date")))
        .agg(*aliased_columns(bought="bool_or(has_purchase)"))
        .withColumns(columns(cohort_week=first_week))
        .groupBy(
            "cohort_week",
            *aliased_columns(week_offset="int(datediff(week, cohort_week) div 7)"),
        )
        .agg(
            *aliased_columns(active_users="count(*)", purchase_users="count_if(bought)")
        )
        .withColumns(
            columns(cohort_users="max(active_users) OVER (PARTITION BY cohort_week)")
        )
        .select(
            "cohort_week",
            "week_offset",
            "cohort_users",
            "active_users",
            "purchase_users",
        )
        .withColumns(columns(retention="active_users / cohort_users"))
    )


def rolling_active_users(facts: DataFrame) -> DataFrame:
    """Compute exact daily counts of 1-, 7- and 28-day active users, 28-day buyers and new users.

    Each qualifying user-day opens an interval that ends when the lookback window expires or on the
    user's next qualifying day, whichever is first. Each metric is a running sum of +1/-1 deltas at
    the interval boundaries, which avoids exploding every user-day into 28 rows.
    """
    user_window = "OVER (PARTITION BY user_pseudo_id ORDER BY date)"
    exit_dates = {
        name: (
            f"IF({condition}, least(date + {lookback_days}, "
            f"lead(IF({condition}, date, NULL)) IGNORE NULLS {user_window}), NULL)"
        )
        for name, (lookback_days, condition) in ROLLING_COUNTS.items()
    }
    daily_deltas = materialize(
        facts.filter("user_pseudo_id IS NOT NULL")
        .groupBy("user_pseudo_id", "date")
        .agg(*aliased_columns(bought="bool_or(has_purchase)"))
        .withColumns(columns(is_new=f"row_number() {user_window} = 1"))
        .withColumns(columns(**exit_dates))
        .unpivot("date", list(exit_dates), "metric", "exit")
        .filter("exit IS NOT NULL")
        .selectExpr("metric", "stack(2, date, 1, exit, -1) AS (date, change)")
        .groupBy("date")
        .agg(
            *aliased_columns(
                is_active="bool_or(change > 0)",
                **format_per_column("sum(IF(metric = '{}', change, 0))", exit_dates),
            )
        )
    )
    date_spine = (
        daily_deltas.filter("is_active")
        .agg(*aliased_columns(first="min(date)", last="max(date)"))
        .selectExpr("explode(sequence(first, last)) AS date")
    )
    running_totals = aliased_columns(
        **format_per_column("sum({}) OVER (ORDER BY date)", exit_dates)
    )
    return date_spine.join(daily_deltas, "date", "left").select("date", *running_totals)
