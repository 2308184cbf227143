"""Audits of the published tables and the rules used to build them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from shoptrail.functions.dates import month_start, within
from shoptrail.functions.sql import columns, format_per_column, aliased_columns
from shoptrail.functions.urls import category_slug
from shoptrail.operators.distinct import distinct_counts
from shoptrail.operators.events import FIELDS, VIEW_EVENTS, filter_events, select_fields
from shoptrail.operators.joins import null_safe_join
from shoptrail.reports.facts import DIMENSIONS, FACT_KEY, event_contributions
from shoptrail.settings import DateRange
from shoptrail.sources import schemas
from shoptrail.sources.literals import literal_table
from shoptrail.sources.rules import ChannelRules


def get_table_coverage(report: DataFrame) -> DataFrame:
    """Return one row with the table's date range, row count and distinct date count."""
    return report.agg(
        *aliased_columns(
            earliest_date="min(date)",
            latest_date="max(date)",
            total_rows="count(*)",
            distinct_dates="count(DISTINCT date)",
        )
    )


def daily_totals(wide_report: DataFrame, date_range: DateRange) -> DataFrame:
    """Sum sessions and users by date. Users are counted once per dimension combination."""
    totals = aliased_columns(
        total_sessions="sum(overall_sessions)", total_users="sum(overall_users)"
    )
    return (
        wide_report.filter(within("date", date_range))
        .groupBy("date")
        .agg(*totals)
        .orderBy("date")
    )


def channel_rule_usage(events: DataFrame, rules: ChannelRules) -> DataFrame:
    """Count each distinct rule's copies, matched events and users, and multi-rule matches."""
    rule_counts = Counter(rules.rules)
    rules_df = literal_table(
        events.sparkSession,
        [
            (rule_no, *rule, count)
            for rule_no, (rule, count) in enumerate(rule_counts.items())
        ],
        f"rule_no INT, {schemas.CHANNEL_RULES}, copies BIGINT",
    )
    match_exprs = [
        f"IF({rule.condition()}, {rule_no}, -1)"
        for rule_no, rule in enumerate(rule_counts)
    ]
    group_keys = ["source", "medium", "user_pseudo_id"]
    matches = (
        select_fields(events, *group_keys)
        .groupBy(*group_keys)
        .agg(*aliased_columns(events="count(*)"))
        .withColumns(
            columns(
                matching=f"array_remove(array({', '.join([*match_exprs, '-1'])}), -1)"
            )
        )
        .withColumns(columns(rule_no="explode(matching)"))
    )
    usage = distinct_counts(
        matches,
        ["rule_no"],
        {"user_pseudo_id": {"matched_users": "true"}},
        sums={
            "matched_events": "events",
            "shared_events": "IF(size(matching) > 1, events, 0)",
        },
    )
    metrics = format_per_column(
        "coalesce({}, 0)", ["matched_events", "matched_users", "shared_events"]
    )
    return rules_df.join(usage, "rule_no", "left").select(
        *rules_df.columns[1:], *aliased_columns(**metrics)
    )


def facts_coverage(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Count events, sessions and session ID collisions by event date and fact join outcome.

    The outcomes are no_session, matched, other_date (the session only has facts on other dates,
    e.g. because its events were exported late) and no_facts.
    """
    event_keys = select_fields(
        events, "user_pseudo_id", "session_id", date="event_day", events="1L"
    )
    fact_keys = facts.filter("session_id IS NOT NULL").selectExpr(
        *FACT_KEY, "0L AS events"
    )
    # Null out the user ID of sessionless events so each window partition has about one row per day.
    session_days = (
        event_keys.unionByName(fact_keys)
        .withColumns(
            columns(user_pseudo_id="IF(session_id IS NULL, NULL, user_pseudo_id)")
        )
        .groupBy(*FACT_KEY)
        .agg(*aliased_columns(has_fact="bool_or(events = 0)", events="sum(events)"))
    )
    session_window = "OVER (PARTITION BY session_id)"
    event_user = "IF(events > 0, user_pseudo_id, NULL)"
    outcome = """CASE
        WHEN session_id IS NULL THEN 'no_session'
        WHEN has_fact THEN 'matched'
        WHEN bool_or(has_fact) OVER (PARTITION BY session_id, user_pseudo_id) THEN 'other_date'
        ELSE 'no_facts' END"""
    classified_df = (
        session_days.withColumns(
            columns(
                collides=f"min({event_user}) {session_window} < max({event_user}) {session_window}"
            )
        )
        .withColumns(columns(outcome=outcome))
        .filter("events > 0")
    )
    coverage = distinct_counts(
        classified_df,
        ["date", "outcome"],
        {"session_id": {"sessions": "true"}},
        sums={"event_count": "events", "colliding_events": "IF(collides, events, 0)"},
    )
    return coverage.select(
        "date", "outcome", "event_count", "sessions", "colliding_events"
    )


def revenue_reconciliation(events: DataFrame, channel_report: DataFrame) -> DataFrame:
    """Compare channel report revenue with four purchase revenue measures for each event date.

    Overlapping rules inflate reported_revenue relative to event_revenue, and duplicate purchase
    events inflate event_revenue relative to transaction_revenue. The report excludes
    sessionless_revenue and integer_revenue entirely.
    """
    fields = ["ga_session_id", "order_id", "value", "integer_value"]
    purchases = select_fields(
        filter_events(events, names=["purchase"]), *fields, date="event_day"
    )
    revenue_aggs = {
        "event_revenue": "sum(IF(ga_session_id IS NULL, NULL, value))",
        "sessionless_revenue": "sum(IF(ga_session_id IS NULL, value, NULL))",
        "integer_revenue": "sum(IF(value IS NULL, double(integer_value), NULL))",
        "transaction_revenue": "max(IF(order_id IS NULL, NULL, value))",
    }
    daily_purchases = (
        purchases.groupBy("date", "order_id")
        .agg(*aliased_columns(purchase_events="count(*)", **revenue_aggs))
        .groupBy("date")
        .agg(
            *aliased_columns(
                **format_per_column("sum({})", ["purchase_events", *revenue_aggs])
            )
        )
    )
    daily_reported = channel_report.groupBy("date").agg(
        *aliased_columns(reported_revenue="sum(revenue)")
    )
    revenue_cols = aliased_columns(
        **format_per_column("coalesce({}, 0)", ["reported_revenue", *revenue_aggs])
    )
    return null_safe_join(daily_purchases, daily_reported, ["date"]).select(
        "date", "purchase_events", *revenue_cols
    )


def dimension_collapse(events: DataFrame) -> DataFrame:
    """Count fact rows whose source events have no value or multiple values, per month and dimension.

    The fact table keeps only the maximum value, so filtering a report on a dimension that often
    has multiple values attributes whole sessions to just one of several products.
    """
    cardinality_aggs = format_per_column(
        "IF(min({}) IS NULL, 'none', IF(min({}) = max({}), 'one', 'many'))", DIMENSIONS
    )
    metrics = aliased_columns(
        fact_rows="count(*)",
        missing_rows="count_if(seen = 'none')",
        mixed_rows="count_if(seen = 'many')",
        mixed_share="avg(int(seen = 'many')) FILTER (WHERE seen != 'none')",
    )
    return (
        event_contributions(events)
        .groupBy(*FACT_KEY)
        .agg(*aliased_columns(**cardinality_aggs))
        .unpivot("date", list(DIMENSIONS), "dimension", "seen")
        .groupBy(*aliased_columns(report_month=month_start("date")), "dimension")
        .agg(*metrics)
    )


def taxonomy_gaps(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the status and traffic of each listed or viewed slug. Reports map unlisted to Other."""
    views = select_fields(
        filter_events(events, names=VIEW_EVENTS),
        "session_id",
        "shard_day",
        slug=category_slug(FIELDS["page_location"]),
    )
    traffic_aggs = {
        "page_views": "count(*)",
        "sessions": "count(DISTINCT session_id)",
        "first_seen": "min(shard_day)",
        "last_seen": "max(shard_day)",
    }
    status = "IF(category_label IS NULL, 'unlisted', IF(page_views = 0, 'unvisited', 'listed'))"
    return (
        views.filter("slug IS NOT NULL")
        .groupBy("slug")
        .agg(*aliased_columns(**traffic_aggs))
        .join(categories, "slug", "full")
        .fillna(0)
        .select("slug", *aliased_columns(status=status), *traffic_aggs)
    )


def late_restatement(events: DataFrame) -> DataFrame:
    """Return each event date's cumulative totals as of every shard that contributed to it.

    Each daily rebuild picks up late-arriving events, so previously reported figures can change.
    ``delay_days`` is the shard date minus the event date, and totals include all earlier shards.
    """
    revenue = f"IF(event_name = 'purchase', coalesce({FIELDS['value']}, 0), 0)"
    delay_days = f"datediff({FIELDS['shard_day']}, {FIELDS['event_day']})"
    dated_events = filter_events(events, having=["event_day"])
    # Count each session in its earliest shard. This runs after grouping to one row per shard.
    is_first_shard = "delay_days = min(delay_days) OVER (PARTITION BY date, session_id)"
    metric_cols = ["event_count", "sessions", "revenue"]
    return (
        select_fields(
            dated_events,
            "session_id",
            date="event_day",
            delay_days=delay_days,
            revenue=revenue,
        )
        .groupBy("date", "session_id", "delay_days")
        .agg(*aliased_columns(event_count="count(*)", revenue="sum(revenue)"))
        .withColumns(
            columns(sessions=f"int(session_id IS NOT NULL AND {is_first_shard})")
        )
        .groupBy("date", "delay_days")
        .agg(*aliased_columns(**format_per_column("sum({})", metric_cols)))
        .withColumns(
            columns(
                **format_per_column(
                    "sum({}) OVER (PARTITION BY date ORDER BY delay_days)", metric_cols
                )
            )
        )
        .withColumns(
            columns(
                completeness="event_count / max(event_count) OVER (PARTITION BY date)"
            )
        )
    )
