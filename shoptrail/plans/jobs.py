"""Jobs that publish or update multiple tables or partitions."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.sql import columns, format_per_column, aliased_columns, quote
from shoptrail.ingest import erasure
from shoptrail.ingest.cleaning import publish_clean_events
from shoptrail.operators.events import FIELDS, filter_events
from shoptrail.plans.incremental import run_incremental_loads
from shoptrail.plans.refresh import (
    DAILY_REFRESH,
    FACTS_STEP,
    FUNNEL_BUILD,
    WIDE_FUNNEL_STEP,
    refresh,
    run_steps,
    stored_rows,
    summarize_stored_tables,
)
from shoptrail.reports import scorecard
from shoptrail.reports.channels import channel_ecommerce_basic
from shoptrail.session import preferred_config
from shoptrail.settings import EXAMPLE_SHOP, ONE_DAY, Settings
from shoptrail.sources import schemas
from shoptrail.sources.literals import literal_table
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.sources.shop import CHANNEL_TABLES, Shop
from shoptrail.sources.tables import register_views

log = logging.getLogger(__name__)

# Spark sizes tasks by compressed bytes, but events expand about tenfold in a sort or aggregation.
# Row groups are kept as small as the input splits, since a scan cannot split one across tasks.
_TASK_BYTES = str(16 * 2**20)
_SMALL_TASK_CONFIG = {
    "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
    "parquet.block.size": _TASK_BYTES,
}


def refresh_reports(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Run the daily refresh: rebuild the session facts once, then publish the five reports."""
    shop = Shop(spark, data_dir, settings)
    refresh(shop)
    return summarize_stored_tables(
        shop, {step.table: step.lead_metric for step in DAILY_REFRESH}
    )


def clean_export_to_reports(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Run end to end: clean the export, ingest late-arriving records, and refresh all reports.

    Returns the row count, primary metric total and revenue (if any) per table and date.
    """
    shop = Shop(spark, data_dir, settings)
    shop.check_report_inputs()
    with preferred_config(spark, _SMALL_TASK_CONFIG):
        clean_table = publish_clean_events(shop)
        refresh_settings = replace(
            settings,
            output_dir=shop.output_dir,
            events_table=clean_table.path,
            resume=False,
        )
        refresh(Shop(spark, data_dir, refresh_settings))

    def summarize_by_date(table_name: str, df: DataFrame, metric: str) -> DataFrame:
        revenue = "sum(revenue)" if "revenue" in df.columns else "double(NULL)"
        totals = aliased_columns(
            row_count="count(*)", metric_total=f"sum({metric})", revenue=revenue
        )
        return df.groupBy(*aliased_columns(table_name=quote(table_name)), "date").agg(
            *totals
        )

    events_df = clean_table.read().withColumns(columns(date=FIELDS["shard_day"]))
    tables = [("clean_events", events_df, "int(event_name <=> 'purchase')")]
    tables += [
        (s.table, stored_rows(shop, s.table), s.lead_metric) for s in DAILY_REFRESH
    ]
    return reduce(DataFrame.union, (summarize_by_date(*table) for table in tables))


def market_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Return daily sessions, purchases, revenue, registrations and views per market.

    Stale reports are refreshed first. The SQL query across the reports then runs in a separate
    SparkSession, so its temp views do not collide with the caller's.
    """
    shop = Shop(spark, data_dir, replace(settings, resume=True))
    refresh(shop)
    isolated_spark = spark.newSession()
    register_views(isolated_spark, shop.output_dir)
    return materialize(scorecard.market_scorecard(isolated_spark), into=spark)


def rebuild_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Rebuild the session facts and then the wide funnel report, on demand."""
    shop = Shop(spark, data_dir, settings)
    run_steps(shop, FUNNEL_BUILD, settings.resume)
    return summarize_stored_tables(
        shop, {step.table: step.lead_metric for step in FUNNEL_BUILD}
    )


def rebuild_funnel_restart(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Simulate failure recovery: stop the funnel build between its two tables, then resume it.

    A baseline run, dated at the start of the focus period, comes first. Returns a summary of both
    tables as readers see them after each stage.
    """
    settings = replace(settings, output_dir=Shop(spark, data_dir, settings).output_dir)
    session_metrics = {
        FACTS_STEP.table: "int(session_id IS NOT NULL)",
        WIDE_FUNNEL_STEP.table: "overall_sessions",
    }
    stages = [
        ("first_run", settings.focus_period.first, FUNNEL_BUILD, False),
        ("stopped", settings.run_date, [FACTS_STEP], False),
        ("restarted", settings.run_date, FUNNEL_BUILD, True),
    ]
    summaries = []
    for stage, run_date, steps, resume in stages:
        shop = Shop(spark, data_dir, replace(settings, run_date=run_date))
        run_steps(shop, steps, resume)
        summary_cols = [
            "table_name",
            "row_count",
            "latest_date",
            "metric_total AS sessions",
        ]
        summaries.append(
            summarize_stored_tables(shop, session_metrics).selectExpr(
                f"{quote(stage)} AS stage", *summary_cols
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def expire_replaced_tables(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Simulate retention: rebuild the funnel for three run dates, expiring old versions each time.

    A final stage also purges the versions retained for readers. Returns, per stage and table, the
    row count visible to readers and the row count across all remaining files.
    """
    settings = replace(settings, output_dir=Shop(spark, data_dir, settings).output_dir)
    summaries = []

    def expire_versions(stage: str, versions_to_keep: int) -> None:
        for step in FUNNEL_BUILD:
            table = Shop(spark, data_dir, settings).table(step.table)
            table.free_replaced(versions_to_keep)
            stats = table.read().selectExpr("count(*)", "max(date)").first()
            summaries.append((stage, step.table, *stats, table.rows_held()))

    for run_number, days_before in enumerate((2, 1, 0), 1):
        run_settings = replace(
            settings, run_date=settings.run_date - days_before * ONE_DAY
        )
        run_steps(Shop(spark, data_dir, run_settings), FUNNEL_BUILD)
        expire_versions(f"run_{run_number}", settings.keep_replaced)
    expire_versions("purged", 0)
    stats_schema = "row_count BIGINT, latest_date DATE, stored_rows BIGINT"
    return literal_table(
        spark, summaries, f"stage STRING, table_name STRING, {stats_schema}"
    )


def erase_accounts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_SHOP,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Erase the requested accounts from the stored events, then rebuild the facts and wide funnel.

    The events are first copied to a table partitioned by shard if it does not exist; the input is
    not modified. ``requests`` defaults to the input table named in the settings. Versions replaced
    by this run are deleted, and any left by earlier runs are logged as a warning. Returns the
    deleted and remaining row counts per shard.
    """
    shop = Shop(spark, data_dir, settings)
    if requests is None:
        requests = shop.read(settings.erasure_requests, schemas.ERASURE_REQUESTS)
    events_table = shop.table("web_events", partition_by="shard")
    rebuild_settings = replace(
        settings,
        output_dir=shop.output_dir,
        events_table=events_table.path,
        facts_table=FACTS_STEP.table,
    )
    if not events_table.exists():
        events_table.replace(shop.all_events(), gather=shop.has_scattered_shards())
    with scratch_scope(spark):
        deleted_counts = erasure.erase_accounts(events_table, requests)
    run_steps(Shop(spark, data_dir, rebuild_settings), FUNNEL_BUILD)
    facts_table, funnel_table = (shop.table(step.table) for step in FUNNEL_BUILD)
    for table in (events_table, facts_table, funnel_table):
        table.free_replaced(keep=0)
        for folder in table.unused_folders(keep=0):
            log.warning(
                "%s is left from an earlier run and may hold erased rows", folder
            )

    counts_schema = "shard STRING, account_rows BIGINT, anonymous_rows BIGINT"
    downstream_aggs = {
        "fact_rows": "count(*)",
        "overall_sessions": "sum(overall_sessions)",
    }
    summary_df = literal_table(
        spark,
        ((shard, *counts) for shard, counts in deleted_counts.items()),
        counts_schema,
    )
    remaining_df = (
        events_table.read().groupBy("shard").agg(*aliased_columns(rows_left="count(*)"))
    )
    summary_df = summary_df.join(remaining_df, "shard", "left").withColumns(
        columns(date=FIELDS["shard_day"])
    )
    for table, agg_col in zip(
        (facts_table, funnel_table), aliased_columns(**downstream_aggs)
    ):
        summary_df = summary_df.join(
            table.read().groupBy("date").agg(agg_col), "date", "left"
        )
    null_if_undated = columns(
        **format_per_column("IF(date IS NULL, NULL, {})", downstream_aggs)
    )
    return summary_df.fillna(0).withColumns(null_if_undated).drop("date")


def session_facts_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Incrementally load the session facts through yesterday, without a full rebuild.

    The table tracks its loaded shards, so a rerun loads only missing ones, including late arrivals.
    """
    shop = Shop(spark, data_dir, settings)
    facts_table = shop.table("session_facts_incremental", partition_by="date")
    run_incremental_loads(
        shop, facts_table, shop.table("session_pages"), settings.load_schedule
    )
    return facts_table.read()


def backfill_channel_report(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Backfill the focus period of the published basic channel report using the revised rules.

    All other dates are left unchanged.
    """
    shop = Shop(spark, data_dir, settings)
    revised_rules = shop.channel_rules(settings.revised_rules)
    period = settings.focus_period
    events_df = shop.daily_events(
        settings.shards_from(settings.basic_channel_first_shard)
    )
    table_name = "channel_ecommerce_basic"
    report_table = shop.table(table_name, partition_by="date")
    if not report_table.exists():
        full_report_df = channel_ecommerce_basic(events_df, shop.channel_rules())
        shop.publish(table_name, full_report_df, "date", rules=CHANNEL_TABLES)
    elif not report_table.partitions():
        report_table.replace(report_table.read(), report_table.note())

    # The period's events can be in any shard. A string range allows Parquet predicate pushdown.
    in_period = f"event_date BETWEEN '{period.first:%Y%m%d}' AND '{period.last:%Y%m%d}'"
    period_events_df = filter_events(events_df.filter(in_period), having=["event_day"])
    backfill_df = channel_ecommerce_basic(period_events_df, revised_rules)
    report_table.replace_partitions(backfill_df, period.days(), report_table.note())
    return report_table.read()
