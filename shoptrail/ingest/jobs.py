"""Jobs that load deliveries and maintain the stored events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shoptrail.ingest import merging, shards
from shoptrail.ingest.loading import append_new_lines, ingest_lines
from shoptrail.ingest.parsing import select_loaded_events
from shoptrail.operators.events import select_fields
from shoptrail.settings import EXAMPLE_SHOP, Settings
from shoptrail.sources.shop import Shop


def scan_event_shards(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Write the export partitioned by shard, then read back and profile the report shards.

    The output directory can then be used as the input of other jobs.
    """
    shop = Shop(spark, data_dir, settings)
    table = shop.table("web_events", partition_by="shard")
    table.replace(shop.all_events(), gather=not shop.has_shard_folders())
    return shards.profile_shards(
        table.read(f"{day:%Y%m%d}" for day in settings.report_shards.days())
    )


def ingest_export_lines(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Load raw JSON lines as nested events, quarantine invalid ones, and report each line's status.

    Earlier deliveries are preserved. Events keep their ``line_id``, so the load is idempotent.
    """
    shop = Shop(spark, data_dir, settings)
    parsed = ingest_lines(shop)
    append_new_lines(
        shop.table("delivered_events", "shard"), select_loaded_events(parsed, "line_id")
    )
    line_cols = ["line_id", "shard", "status"]
    event_fields = [
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "ga_session_id",
        "page_title",
        "value",
    ]
    item_count = "IF(status = 'loaded', coalesce(array_size(items), 0), NULL)"
    return select_fields(
        parsed.select(*line_cols, "event.*"),
        *line_cols,
        *event_fields,
        item_count=item_count,
    )


def merge_late_events(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Upsert late and corrected events into the stored shards; the latest delivery wins."""
    shop = Shop(spark, data_dir, settings)
    events = merging.add_lineage_columns(shop.all_events())
    parsed = ingest_lines(shop)
    target = shop.table("merged_events", partition_by="shard")
    if not target.exists():
        target.replace(events, gather=shop.has_scattered_shards())
    merging.merge_changes(target, merging.get_latest_changes(parsed))
    return select_fields(
        target.read(),
        *merging.MERGE_KEY,
        "market_id",
        "value",
        "merge_action",
        "line_id",
    )


def resolve_intraday_shards(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish a current event table in which daily shards supersede intraday shards."""
    shop = Shop(spark, data_dir, settings)
    resolution = shards.resolve_intraday(shop.all_events())
    current_table = shop.table("current_events", partition_by="date")
    current_table.replace(resolution.current, gather=not shop.has_shard_folders())
    unconfirmed = shop.publish("unconfirmed_events", resolution.unconfirmed)
    stored_resolution = replace(
        resolution, current=current_table.read(), unconfirmed=unconfirmed
    )
    return shards.summarize_resolution(stored_resolution)


def deduplicate_events(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_SHOP
) -> DataFrame:
    """Publish the deduplicated events and count the duplicates dropped from each shard."""
    shop = Shop(spark, data_dir, settings)
    events = shop.all_events()
    deduplicated, duplicates = shards.deduplicate(events, shop.has_shard_folders())
    shop.table("deduplicated_events", partition_by="shard").replace(
        deduplicated, gather=False
    )
    return shards.summarize_deduplication(events, duplicates)
