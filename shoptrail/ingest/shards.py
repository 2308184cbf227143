"""Event shard maintenance: profiling, intraday resolution and deduplication."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, aliased_columns, is_in, quote
from shoptrail.operators.deletion import (
    ROW_ADDRESS_COLUMNS,
    with_row_addresses,
    delete_by_address,
)
from shoptrail.operators.events import FIELDS, select_fields
from shoptrail.operators.joins import FILE_ROW_INDEX, bloom_prefilter, salted_join
from shoptrail.sources.scratch import materialize

_EVENT_KEY_COLUMNS = ("date", "user_pseudo_id", "event_timestamp", "event_name")
_NEGATIVE_ZERO = r'\b":-0\.0(?=[,}])'


def profile_shards(events: DataFrame) -> DataFrame:
    """Compute per-shard statistics for verifying that rows and nested arrays were stored intact."""
    return events.groupBy("shard").agg(
        *aliased_columns(
            date=FIELDS["shard_day"],
            event_count="count(*)",
            param_entries="sum(coalesce(array_size(event_params), 0))",
            item_count="sum(coalesce(array_size(items), 0))",
            null_item_lists="count_if(items IS NULL)",
            first_timestamp="min(event_timestamp)",
            last_timestamp="max(event_timestamp)",
        )
    )


@dataclass(frozen=True)
class IntradayResolution:
    """Events from daily and intraday shards, each with a ``date`` parsed from its shard name.

    Attributes:
        current: Rows of each date's daily shard if it exists, otherwise of its intraday shard.
        superseded: Rows of intraday shards whose daily shard has arrived.
        unconfirmed: Superseded rows with no daily shard match on user, timestamp and event name.
    """

    current: DataFrame
    superseded: DataFrame
    unconfirmed: DataFrame


def current_events(events: DataFrame) -> DataFrame:
    """Return only the ``current`` rows of ``resolve_intraday``."""
    return _split_shards(events)[0]


def resolve_intraday(events: DataFrame) -> IntradayResolution:
    """Replace each provisional intraday shard with its final daily shard, if there is one."""
    current, superseded, superseding = _split_shards(events)
    confirmed_keys = superseding.select(*_EVENT_KEY_COLUMNS).distinct()
    unconfirmed = salted_join(
        superseded,
        confirmed_keys,
        _EVENT_KEY_COLUMNS,
        "left_anti",
        nulls_equal=True,
        spread_by=FILE_ROW_INDEX,
    )
    return IntradayResolution(current, superseded, unconfirmed)


def _split_shards(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the current rows, the superseded intraday rows and the daily rows that replace them.

    Only shard names (at most two per day) are collected; the filters are pushed down to the scans.
    """
    date_expr = f"coalesce({FIELDS['shard_day']}, {FIELDS['intraday_day']})"
    shard_dates = select_fields(
        events.select("shard").distinct(), "shard", date=date_expr
    ).dropna()
    shard_names = {row.shard for row in shard_dates.collect()}
    superseding_shards = sorted(
        shard for shard in shard_names if f"intraday_{shard}" in shard_names
    )
    is_superseded = is_in(
        "shard", [f"intraday_{shard}" for shard in superseding_shards]
    )
    dated_events = events.withColumns(columns(date=date_expr))
    current = dated_events.filter(f"date IS NOT NULL AND NOT {is_superseded}")
    return (
        current,
        dated_events.filter(is_superseded),
        dated_events.filter(is_in("shard", superseding_shards)),
    )


def summarize_resolution(resolution: IntradayResolution) -> DataFrame:
    """Return each date's chosen shard with event, user, superseded and unconfirmed row counts."""
    current_counts = resolution.current.groupBy(
        "date", *aliased_columns(chosen_shard="shard")
    ).agg(
        *aliased_columns(event_count="count(*)", users="count(DISTINCT user_pseudo_id)")
    )
    superseded_counts = resolution.superseded.groupBy("date").agg(
        *aliased_columns(superseded_rows="count(*)")
    )
    unconfirmed_counts = resolution.unconfirmed.groupBy("date").agg(
        *aliased_columns(unconfirmed_rows="count(*)")
    )
    return (
        current_counts.join(superseded_counts, "date", "left")
        .join(unconfirmed_counts, "date", "left")
        .fillna(0)
    )


def deduplicate(
    events: DataFrame, by_shard: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate on all columns except ``shard``, keeping one copy in the shard that sorts first.

    Returns the deduplicated rows, partitioned for writing by shard, and each dropped duplicate's
    ``shard`` and ``home`` (the shard of the retained copy). ``events`` must be read directly from
    files, and ``by_shard`` indicates whether each file contains a single shard.

    The events are scanned three times: to find repeated 64-bit hashes, to confirm duplicates among
    those candidates with a SHA-256 digest, and to output the retained rows.
    """
    content_cols = ", ".join(name for name in events.columns if name != "shard")
    # JSON distinguishes nulls from empty arrays and structs. It also distinguishes -0.0 from 0.0,
    # which are equal, so negative zero is normalized.
    canonical_json = f"regexp_replace(to_json(struct({content_cols})), {quote(_NEGATIVE_ZERO)}, '\":0.0')"
    digest = aliased_columns(digest=f"unhex(sha2({canonical_json}, 256))")
    hashed = with_row_addresses(events).withColumns(
        columns(content_hash=f"xxhash64({content_cols})")
    )
    repeated_hashes = hashed.groupBy("content_hash").count().filter("count > 1")
    candidates = materialize(
        bloom_prefilter(hashed, repeated_hashes, ["content_hash"]).select(
            *ROW_ADDRESS_COLUMNS, *digest
        )
    )
    row_address = f"struct({', '.join(ROW_ADDRESS_COLUMNS)})"
    digest_groups = candidates.groupBy("digest").agg(
        *aliased_columns(kept=f"min({row_address})", copies="count(*)")
    )
    duplicates = materialize(
        salted_join(candidates, digest_groups.filter("copies > 1"), ["digest"], "inner")
        .filter(f"{row_address} != kept")
        .select(*ROW_ADDRESS_COLUMNS, *aliased_columns(home="kept.shard"))
    )
    return delete_by_address(events, duplicates, by_shard), duplicates


def summarize_deduplication(events: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Count each shard's input rows, retained rows, and within-shard and cross-shard duplicates."""
    dropped_counts = {
        "dropped_within": "count_if(shard = home)",
        "dropped_across": "count_if(shard != home)",
    }
    return (
        events.groupBy("shard")
        .agg(*aliased_columns(rows_in="count(*)"))
        .join(
            duplicates.groupBy("shard").agg(*aliased_columns(**dropped_counts)),
            "shard",
            "left",
        )
        .fillna(0)
        .select(
            "shard",
            "rows_in",
            *aliased_columns(rows_kept=" - ".join(["rows_in", *dropped_counts])),
            *dropped_counts,
        )
    )
