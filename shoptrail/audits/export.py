"""Audits of the raw export: shard coverage, traffic by host and parameter usage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, format_per_column, aliased_columns
from shoptrail.operators.events import FIELDS, select_fields
from shoptrail.operators.ordering import top_k
from shoptrail.sources.scratch import materialize

BASELINE_WEEKS = 4
ANOMALY_FACTOR = 2
ANOMALY_MIN_EVENTS = 20


def get_source_coverage(events: DataFrame) -> DataFrame:
    """Return one row with the earliest shard, latest shard and count of non-empty shards."""
    agg_exprs = aliased_columns(
        earliest_shard="min(shard)", latest_shard="max(shard)", total_shards="count(*)"
    )
    return events.select("shard").distinct().agg(*agg_exprs)


def top_hostnames(events: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` (shard date, hostname) pairs by event count, in descending order."""
    return top_k(
        _daily_host_counts(events), "event_count", k, ["date", "hostname"]
    ).drop("rank")


def build_shard_calendar(events: DataFrame) -> DataFrame:
    """Return the export status and late row count for every date from the first to last shard."""
    counts = events.groupBy("shard", "event_date").agg(
        *aliased_columns(row_count="count(*)")
    )
    dated_counts = select_fields(
        counts, "row_count", "shard_day", "intraday_day", "event_day"
    )
    # Count each group under its shard date and, if it arrived late, also under its event date.
    stacked_counts = dated_counts.selectExpr("""stack(3,
            shard_day, row_count, 0L, 0L, NULL,
            intraday_day, 0L, row_count, 0L, NULL,
            IF(shard_day > event_day, event_day, NULL), 0L, 0L, row_count,
                datediff(shard_day, event_day)
        ) AS (date, daily_rows, intraday_rows, late_rows, delay)""")
    count_cols = ["daily_rows", "intraday_rows", "late_rows"]
    daily_counts = materialize(
        stacked_counts.filter("date IS NOT NULL")
        .groupBy("date")
        .agg(
            *aliased_columns(
                **format_per_column("sum({})", count_cols), max_delay_days="max(delay)"
            )
        )
    )
    calendar = (
        daily_counts.filter("daily_rows + intraday_rows > 0")
        .agg(*aliased_columns(first="min(date)", last="max(date)"))
        .selectExpr("explode(sequence(first, last)) AS date")
    )
    status = "IF(daily_rows > 0, 'complete', IF(intraday_rows > 0, 'provisional', 'missing'))"
    filled_calendar = calendar.join(daily_counts, "date", "left").fillna(
        0, subset=count_cols
    )
    return filled_calendar.select(
        "date", *aliased_columns(status=status), *count_cols, "max_delay_days"
    )


def detect_host_anomalies(events: DataFrame) -> DataFrame:
    """Flag spikes and drops in each host's daily event count against its trailing weekday median.

    A host with no events on a shard date gets a count of zero. Dates without a shard are excluded.
    """
    counts = materialize(_daily_host_counts(events))
    shard_days = counts.selectExpr("collect_set(date)").scalar()
    counts_by_host = counts.groupBy("hostname").agg(
        *aliased_columns(
            by_day="map_from_entries(collect_list(struct(date, event_count)))"
        )
    )
    daily_counts = (
        counts_by_host.withColumn("shard_days", shard_days)
        .selectExpr("explode(shard_days) AS date", "hostname", "by_day")
        .selectExpr(
            "date",
            "hostname",
            "coalesce(try_element_at(by_day, date), 0) AS event_count",
        )
    )
    baseline_window = (
        "OVER (PARTITION BY hostname, weekday(date) ORDER BY unix_date(date) "
        f"RANGE BETWEEN {7 * BASELINE_WEEKS} PRECEDING AND 7 PRECEDING)"
    )
    baseline = f"IF(count(*) {baseline_window} >= 2, percentile(event_count, 0.5) {baseline_window}, NULL)"
    anomaly = f"""CASE
        WHEN abs(event_count - baseline) < {ANOMALY_MIN_EVENTS} THEN 'none'
        WHEN event_count > baseline * {ANOMALY_FACTOR} THEN 'spike'
        WHEN event_count < baseline / {ANOMALY_FACTOR} THEN 'drop'
        ELSE 'none' END"""
    return daily_counts.withColumns(columns(baseline=baseline)).withColumns(
        columns(anomaly=anomaly)
    )


def profile_parameters(events: DataFrame) -> DataFrame:
    """Count entries by value type, and parameter arrays with duplicates, per scope and key."""
    param_arrays = "concat(array(event_params), coalesce(items.item_params, array()))"
    # Sorting makes entries with the same key adjacent, so arrays can be counted without an ID.
    entries = (
        events.selectExpr("shard", f"posexplode({param_arrays}) AS (bag_no, bag)")
        .selectExpr(
            "shard",
            "IF(bag_no = 0, 'event', 'item') AS scope",
            "sort_array(bag) AS bag",
        )
        .selectExpr("shard", "scope", "bag", "posexplode(bag) AS (n, entry)")
    )
    is_first_occurrence = "(n = 0 OR NOT get(bag, n - 1).key <=> entry.key)"
    next_has_same_key = "n + 1 < size(bag) AND get(bag, n + 1).key <=> entry.key"
    value_fields = {
        slot: f"entry.value.{slot}_value" for slot in ("string", "int", "double")
    }
    count_aggs = {
        "entries": "count(*)",
        **{
            f"{slot}_entries": f"count({field})" for slot, field in value_fields.items()
        },
        "empty_entries": f"count_if({' AND '.join(f'{field} IS NULL' for field in value_fields.values())})",
        "bags": f"count_if({is_first_occurrence})",
        "repeated_bags": f"count_if({is_first_occurrence} AND {next_has_same_key})",
    }
    shard_range_aggs = {"first_shard": "min(shard)", "last_shard": "max(shard)"}
    # Pre-aggregate by shard so the large stage uses hash aggregation; min() on strings needs a sort.
    return (
        entries.groupBy("scope", *aliased_columns(param_key="entry.key"), "shard")
        .agg(*aliased_columns(**count_aggs))
        .groupBy("scope", "param_key")
        .agg(
            *aliased_columns(
                **format_per_column("sum({})", count_aggs), **shard_range_aggs
            )
        )
    )


def _daily_host_counts(events: DataFrame) -> DataFrame:
    counts = (
        select_fields(events, "shard", "hostname").groupBy("shard", "hostname").count()
    )
    return counts.selectExpr(
        f"{FIELDS['shard_day']} AS date", "hostname", "count AS event_count"
    )
