"""Sorting, top-k and global row numbering without moving a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.sources.scratch import materialize


def presentation_order(metric: str) -> list[Column]:
    """Return the display sort order: date descending (nulls last), then ``metric`` descending."""
    return [F.desc_nulls_last("date"), F.desc(metric)]


def order_report(report_df: DataFrame, metric: str) -> DataFrame:
    """Sort a report for display. Stored reports are unsorted, as tables do not preserve order."""
    return report_df.orderBy(*presentation_order(metric))


def top_k(df: DataFrame, metric: str, k: int, tiebreakers: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by ``metric``, sorted and with a ``rank`` column.

    Ties are broken by ``tiebreakers`` ascending, nulls last. Each task emits only its top ``k``.
    """
    sort_cols = [F.desc(metric), *map(F.asc_nulls_last, tiebreakers)]
    top_df = df.orderBy(*sort_cols).limit(k)
    return top_df.withColumn(
        "rank", F.row_number().over(Window.orderBy(*sort_cols))
    ).orderBy(*sort_cols)


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``row_position``, a consecutive 1-based row number in the given order.

    Range partitions are sorted and numbered in parallel, then offset by the row count of preceding
    partitions. End ``order_by`` with unique tiebreakers, or tied rows all land in one task.
    """
    id_cols = columns(
        _range="spark_partition_id()", _serial="monotonically_increasing_id()"
    )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    offsets_df = (
        indexed_df.groupBy("_range")
        .agg(*aliased_columns(size="count(*)", last_serial="max(_serial)"))
        .select(
            "_range",
            *aliased_columns(_shift="sum(size) OVER (ORDER BY _range) - last_serial"),
        )
    )
    position = aliased_columns(row_position="_serial + _shift")
    return indexed_df.join(offsets_df, "_range").select(*df.columns, *position)
