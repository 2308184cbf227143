"""Positional deletes for wide Parquet tables.

The rows to delete are identified from a narrow projection. The full rows are then read once and
shuffled at most once, in chunks that hot keys and duplicate rows cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.operators.joins import MAX_BROADCAST_ROWS, FILE_ROW_INDEX
from shoptrail.sources.scratch import materialize

CHUNK_ROWS = 250_000
# Rows covered by one deletion bitmap, which is broadcast as a single row of at most 0.5 KB.
BLOCK_ROWS = 2_048

ROW_ADDRESS_COLUMNS = ("shard", "stored_chunk", "stored_row")

_BLOCK_EXPR = f"struct(shard, stored_chunk, stored_row div {BLOCK_ROWS} AS number)"
_WORD_INDEX_EXPR = f"int(stored_row % {BLOCK_ROWS} div 64)"
_BIT_MASK_EXPR = "shiftleft(1L, int(stored_row % 64))"


def with_row_addresses(events: DataFrame) -> DataFrame:
    """Add the remaining ``ROW_ADDRESS_COLUMNS``. ``events`` must be read directly from Parquet."""
    chunk_id = f"xxhash64(_metadata.file_path, {FILE_ROW_INDEX} div {CHUNK_ROWS})"
    return events.withColumns(columns(stored_chunk=chunk_id, stored_row=FILE_ROW_INDEX))


def delete_by_address(
    events: DataFrame, addresses: DataFrame, by_shard: bool = True
) -> DataFrame:
    """Drop the ``events`` at the materialized ``addresses``, partitioned for writing by shard.

    If the events are stored ``by_shard``, they are filtered against broadcast deletion bitmaps with
    one bit per row. They are then shuffled only if there are too many bitmaps to broadcast.
    """
    addressed_events = with_row_addresses(events)
    addresses = addresses.select(*ROW_ADDRESS_COLUMNS)
    if (
        by_shard
        and (bitmaps := _build_deletion_bitmaps(addresses)).count()
        <= MAX_BROADCAST_ROWS
    ):
        with_bitmaps = addressed_events.withColumns(columns(block=_BLOCK_EXPR)).join(
            F.broadcast(bitmaps), "block", "left"
        )
        return with_bitmaps.filter(
            f"coalesce(mask[{_WORD_INDEX_EXPR}], 0) & {_BIT_MASK_EXPR} = 0"
        ).select(*events.columns)
    # Within a chunk, each delete marker sorts directly before the row that it deletes.
    with_markers = addressed_events.withColumn("is_place", F.lit(False)).unionByName(
        addresses.withColumn("is_place", F.lit(True)), allowMissingColumns=True
    )
    chunk_window = "PARTITION BY shard, stored_chunk ORDER BY stored_row, is_place DESC"
    previous_row_index = f"lag(stored_row) OVER ({chunk_window})"
    is_kept = columns(
        is_kept=f"NOT is_place AND NOT stored_row <=> {previous_row_index}"
    )
    return with_markers.withColumns(is_kept).filter("is_kept").select(*events.columns)


def _build_deletion_bitmaps(addresses: DataFrame) -> DataFrame:
    """Build a sparse ``mask`` per ``block`` with deletes, as a map of its nonzero 64-bit words."""
    words = addresses.groupBy(
        *aliased_columns(block=_BLOCK_EXPR, word=_WORD_INDEX_EXPR)
    ).agg(*aliased_columns(bits=f"bit_or({_BIT_MASK_EXPR})"))
    bitmap_agg = aliased_columns(
        mask="map_from_entries(collect_list(struct(word, bits)))"
    )
    return materialize(words.groupBy("block").agg(*bitmap_agg))
