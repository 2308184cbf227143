"""Partitioning for user-level streaming tables: one partition per day and user hash bucket.

For a late event, a micro-batch reads and rewrites only that user's bucket for the affected days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shoptrail.functions.dates import micros_to_date, date_to_micros, utc_day
from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import CommitMetadata, Table

PARTITION_COLUMN = "part"

# Out-of-range timestamps are clamped to these days to bound the number of partitions.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2099, 12, 31)


def with_partition_column(
    df: DataFrame, day_expr: str, metadata: CommitMetadata
) -> DataFrame:
    """Add the partition column from the user hash and ``day_expr``, with ``metadata``'s bucket count."""
    return df.withColumns(
        columns(
            part=f"concat({_bucket_expr(metadata)}, '_', {_clamped_day_expr(day_expr)})"
        )
    )


def list_partitions_since(
    table: Table, users: DataFrame, metadata: CommitMetadata
) -> list[str]:
    """List the partitions that may contain rows for ``users`` at or after each user's ``since``."""
    bucket_starts = users.groupBy(*aliased_columns(bucket=_bucket_expr(metadata))).agg(
        *aliased_columns(day=_clamped_day_expr(utc_day("min(since)")))
    )
    start_days = dict(bucket_starts.collect())
    bucket_days = (partition.split("_") for partition in table.partitions())
    return [
        f"{bucket}_{day}"
        for bucket, day in bucket_days
        if bucket in start_days and day >= start_days[bucket]
    ]


def list_partitions_between(table: Table, start: int, end: int) -> list[str]:
    """List the partitions, across all buckets, that may contain times from ``start`` to ``end``."""
    min_micros = date_to_micros(FIRST_DAY)
    max_micros = date_to_micros(LAST_DAY)
    start_day, end_day = (
        str(micros_to_date(min(max(micros, min_micros), max_micros)))
        for micros in (start, end)
    )
    return [
        partition
        for partition in table.partitions()
        if start_day <= partition.split("_")[1] <= end_day
    ]


def replace_rows(
    table: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    metadata: CommitMetadata,
) -> None:
    """Replace the rows of ``old_df`` with ``new_df``, rewriting only partitions where they differ."""
    signed_df = new_df.withColumns(columns(sign="1")).unionByName(
        old_df.withColumns(columns(sign="-1"))
    )
    net_df = signed_df.groupBy(*new_df.columns).agg(*aliased_columns(sign="sum(sign)"))
    changes_df = materialize(net_df.filter("sign != 0"))
    affected_partitions = table.partitions_of(changes_df)
    unchanged_df = table.read(affected_partitions).join(
        changes_df.filter("sign < 0"), list(key), "left_anti"
    )
    inserted_df = changes_df.filter("sign > 0").drop("sign")
    table.replace_partitions(
        inserted_df.unionByName(unchanged_df), affected_partitions, metadata
    )


def _bucket_expr(metadata: CommitMetadata) -> str:
    return f"string(pmod(xxhash64(user_pseudo_id), {metadata['buckets']}))"


def _clamped_day_expr(day_expr: str) -> str:
    return f"string(least(greatest({day_expr}, DATE'{FIRST_DAY}'), DATE'{LAST_DAY}'))"
