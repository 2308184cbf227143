"""Jobs that audit the raw export, channel rules and published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.audits import export, reports
from shoptrail.reports.upstream import (
    current_channel_report,
    current_fact_flags,
    get_or_build_wide_funnel,
)
from shoptrail.settings import EXAMPLE_SHOP, DateRange, Settings
from shoptrail.sources.shop import Shop


def audit_source_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Report the earliest and latest daily shard and the shard count, including the run date."""
    shard_range = DateRange(settings.audit_first_shard, settings.run_date)
    return export.get_source_coverage(
        Shop(spark, data_dir, settings).daily_events(shard_range)
    )


def audit_top_hostnames(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """List the (date, hostname) pairs with the most events in the audit period."""
    events = Shop(spark, data_dir, settings).daily_events(settings.focus_period)
    return export.top_hostnames(events, settings.top_hosts)


def audit_table_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Report the date coverage and row count of the stored wide funnel report."""
    return reports.get_table_coverage(
        get_or_build_wide_funnel(Shop(spark, data_dir, settings))
    )


def audit_daily_totals(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Sum sessions and users per day in the stored wide funnel report for the audit period."""
    report = get_or_build_wide_funnel(Shop(spark, data_dir, settings))
    return reports.daily_totals(report, settings.focus_period)


def audit_shard_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Report which dates are missing, provisional or have late-arriving events."""
    return export.build_shard_calendar(Shop(spark, data_dir, settings).all_events())


def audit_host_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Detect spikes and drops in each host's daily event count."""
    return export.detect_host_anomalies(Shop(spark, data_dir, settings).daily_events())


def audit_parameters(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Profile parameter keys, their value types and duplicates within a parameter array."""
    return export.profile_parameters(Shop(spark, data_dir, settings).all_events())


def audit_channel_rules(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Report which channel rules are unused, duplicated or overlapping."""
    shop = Shop(spark, data_dir, settings)
    return reports.channel_rule_usage(shop.daily_events(), shop.channel_rules())


def audit_facts_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Explain which events match no session facts and are reported as (not set)."""
    shop = Shop(spark, data_dir, settings)
    return reports.facts_coverage(shop.report_events(), current_fact_flags(shop))


def audit_revenue_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Reconcile reported channel revenue with the purchase events."""
    shop = Shop(spark, data_dir, settings)
    return reports.revenue_reconciliation(
        shop.report_events(), current_channel_report(shop)
    )


def audit_dimension_collapse(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Measure how often session facts collapse multiple values of a dimension into one."""
    return reports.dimension_collapse(Shop(spark, data_dir, settings).report_events())


def audit_taxonomy_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Report unlisted category slugs that have traffic and listed slugs that have none."""
    shop = Shop(spark, data_dir, settings)
    return reports.taxonomy_gaps(shop.shop_events(), shop.page_categories())


def audit_late_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Measure how much, and for how many days, late-arriving events change daily totals."""
    return reports.late_restatement(Shop(spark, data_dir, settings).report_events())
