"""Upsert late and corrected events into the stored shards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.ingest.parsing import select_loaded_events
from shoptrail.operators.deletion import (
    ROW_ADDRESS_COLUMNS,
    with_row_addresses,
    delete_by_address,
)
from shoptrail.operators.joins import dimension_join, bloom_prefilter
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table

MERGE_KEY = ("shard", "user_pseudo_id", "event_timestamp", "event_name")

# Wrapping the key in a struct makes joins null-safe: null fields compare as equal.
_MERGE_KEY_EXPR = f"struct({', '.join(MERGE_KEY)})"
_DELIVERY_ORDER_EXPR = "struct(delivered_at, line_id)"


def add_lineage_columns(events: DataFrame) -> DataFrame:
    """Add the lineage columns that record which delivery a stored event came from."""
    return events.withColumns(
        columns(
            delivered_at="CAST(NULL AS TIMESTAMP_NTZ)",
            line_id="CAST(NULL AS BIGINT)",
            merge_action="'kept'",
        )
    )


def get_latest_changes(parsed: DataFrame) -> DataFrame:
    """Return the last delivered valid event per merge key, breaking ties by highest ``line_id``."""
    changes = select_loaded_events(parsed, "delivered_at", "line_id")
    latest = aliased_columns(
        latest=f"max_by(struct({', '.join(changes.columns)}), {_DELIVERY_ORDER_EXPR})"
    )
    return changes.groupBy(*MERGE_KEY).agg(*latest).select("latest.*")


def merge_changes(target: Table, changes: DataFrame) -> None:
    """Upsert each change, replacing all stored events with its key unless they were delivered later.

    Only affected shards are rewritten, in one atomic commit. The merge is idempotent, and
    out-of-order deliveries produce the same events. The joins use only the keys of the stored
    events, and a Bloom filter limits the shuffle to keys that are likely to match a change.
    """
    change_cols = changes.columns
    changes = materialize(changes.withColumns(columns(key=_MERGE_KEY_EXPR)))
    stored = with_row_addresses(target.read(target.partitions_of(changes)))
    stored_keys = stored.select(
        *ROW_ADDRESS_COLUMNS,
        *aliased_columns(key=_MERGE_KEY_EXPR, delivery=_DELIVERY_ORDER_EXPR),
    )
    candidate_keys = materialize(bloom_prefilter(stored_keys, changes, ["key"]))
    matched_keys = materialize(
        dimension_join(candidate_keys, changes.select("key"), ["key"], "left_semi")
    )
    upserts = materialize(
        changes.join(
            matched_keys.groupBy("key").agg(*aliased_columns(stored="max(delivery)")),
            "key",
            "left",
        )
        .filter(f"stored.line_id IS NULL OR {_DELIVERY_ORDER_EXPR} > stored")
        .select(
            "key",
            *change_cols,
            *aliased_columns(merge_action="IF(stored IS NULL, 'inserted', 'replaced')"),
        )
    )
    if affected_shards := target.partitions_of(upserts):
        replaced_rows = materialize(
            dimension_join(matched_keys, upserts.select("key"), ["key"], "left_semi")
        )
        retained_rows = delete_by_address(target.read(affected_shards), replaced_rows)
        new_rows = upserts.drop("key").hint("rebalance", "shard")
        target.replace_partitions(
            retained_rows.unionByName(new_rows), affected_shards, gather=False
        )
