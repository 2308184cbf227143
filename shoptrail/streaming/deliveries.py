"""Streaming ingestion of export lines. The stored events double as the deduplication state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.ingest.parsing import select_loaded_events, quarantined_lines
from shoptrail.sources.tables import CommitMetadata, Table


def store_new_events(table: Table, parsed: DataFrame, note: CommitMetadata) -> None:
    """Append events, deduplicated by shard and payload within the batch and against the table."""
    dedup_key = ["shard", "payload_digest"]
    events = select_loaded_events(parsed, "unhex(sha2(payload, 256)) AS payload_digest")
    new_events = events.dropDuplicates(dedup_key)
    if table.exists():
        # Read only the digests of the batch's shards. A small batch is broadcast in the semi join.
        stored_keys = table.read(table.partitions_of(events)).select(*dedup_key)
        new_events = new_events.join(
            stored_keys.join(events.select(*dedup_key), dedup_key, "left_semi"),
            dedup_key,
            "left_anti",
        )
    table.append(new_events.select(*events.columns), note)


def quarantine_bad_lines(table: Table, parsed: DataFrame, note: CommitMetadata) -> None:
    table.append(quarantined_lines(parsed), note)


def count_received_lines(table: Table, parsed: DataFrame, note: CommitMetadata) -> None:
    line_counts = parsed.selectExpr("shard", "1L AS lines")
    if table.exists():
        line_counts = line_counts.unionByName(table.read())
    table.replace(
        line_counts.groupBy("shard").agg(*aliased_columns(lines="sum(lines)")), note
    )


def delivery_summary(
    line_counts: DataFrame, events: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Summarize ingestion per shard. Lines neither stored nor quarantined count as duplicates."""
    stored_counts = events.groupBy("shard").agg(
        *aliased_columns(
            stored_events="count(*)", stored_users="count(DISTINCT user_pseudo_id)"
        )
    )
    quarantine_aggs = {
        f"{status}_lines": f"count_if(status = '{status}')"
        for status in ("bad_json", "bad_field")
    }
    return (
        line_counts.join(stored_counts, "shard", "left")
        .join(
            quarantine.groupBy("shard").agg(*aliased_columns(**quarantine_aggs)),
            "shard",
            "left",
        )
        .fillna(0)
        .withColumns(
            columns(
                repeated_lines=" - ".join(["lines", "stored_events", *quarantine_aggs])
            )
        )
        .select(
            "shard", "stored_events", "repeated_lines", *quarantine_aggs, "stored_users"
        )
    )
