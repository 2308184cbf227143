"""Build a clean table of daily shards from the raw export and its late-arriving deliveries."""

from __future__ import annotations

from shoptrail.functions.sql import columns
from shoptrail.ingest import merging, shards
from shoptrail.ingest.loading import ingest_lines
from shoptrail.operators.events import filter_daily_shards
from shoptrail.sources.scratch import scratch_path, scratch_scope
from shoptrail.sources.shop import Shop
from shoptrail.sources.tables import Table


def publish_clean_events(shop: Shop) -> Table:
    """Resolve intraday shards, upsert the export lines, deduplicate, and write ``clean_events``.

    An intraday shard with no matching daily shard is promoted to the daily shard for its date.
    """
    events = shop.all_events()
    clean_table = shop.table("clean_events", partition_by="shard")
    with scratch_scope(shop.spark):
        changes = merging.get_latest_changes(ingest_lines(shop))
        current = shards.current_events(events).withColumns(
            columns(shard="right(shard, 8)")
        )
        staging_table = Table(
            shop.spark, scratch_path(shop.spark, "merged"), partition_by="shard"
        )
        base_events = merging.add_lineage_columns(current.select(*events.columns))
        staging_table.replace(base_events, gather=shop.has_scattered_shards())
        merging.merge_changes(staging_table, changes)
        daily_events = filter_daily_shards(staging_table.read()).select(*events.columns)
        deduplicated, _ = shards.deduplicate(daily_events, by_shard=True)
        clean_table.replace(deduplicated, gather=False)
    return clean_table
