"""Skew-resistant window computations over the events of a user or session.

A window partitioned by user would sort all events of a hot user in one task. These operators split
each timeline into time buckets (the ``slot`` column), process them independently, and combine only
one summary row per bucket. Each task's share of a key is therefore bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shoptrail.functions.dates import DAY, HOUR, MINUTE, SECOND, time_bucket
from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.operators.joins import find_hot_keys, hot_key_condition, salted_join
from shoptrail.sources.scratch import materialize

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_timeline_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running total, lag and lead columns over the rows with the same keys.

    Buckets are one hour wide, or one second wide for any hour in which the key is hot.

    Args:
        keys: Non-null columns that identify a timeline.
        order_by: The time column, followed by tiebreaker columns.
        totals: Output name to a non-null expression to sum up to and including each row.
        previous: Output name to an expression whose nearest preceding non-null value is returned.
        following: Like ``previous``, but for the nearest following non-null value.
    """
    totals = totals or {}
    offset_specs = [
        (name, expr, "lag", "max") for name, expr in (previous or {}).items()
    ]
    offset_specs += [
        (name, expr, "lead", "min") for name, expr in (following or {}).items()
    ]
    key_list = ", ".join(keys)
    order_list = ", ".join(order_by)
    bucket_window = f"PARTITION BY {key_list}, slot ORDER BY {order_list}"
    key_window = f"PARTITION BY {key_list} ORDER BY slot"

    bucket_aggs = {}
    carry_exprs = {}
    local_exprs = {}
    final_exprs = {}
    for name, expr in totals.items():
        bucket_aggs[name] = f"sum({expr})"
        carry_exprs[f"carried_{name}"] = (
            f"sum({name}) OVER ({key_window} {_FRAME_BEFORE_CURRENT_ROW})"
        )
        local_exprs[name] = (
            f"sum({expr}) OVER ({bucket_window} {_FRAME_THROUGH_CURRENT_ROW})"
        )
        final_exprs[name] = f"{name} + coalesce(carried_{name}, 0)"
    for name, expr, offset_func, agg_func in offset_specs:
        sortable_value = (
            f"IF({expr} IS NULL, NULL, struct({order_list}, {expr} AS found))"
        )
        bucket_aggs[name] = f"{agg_func}({sortable_value}).found"
        carry_exprs[f"carried_{name}"] = (
            f"{offset_func}({name}) IGNORE NULLS OVER ({key_window})"
        )
        local_exprs[name] = f"{offset_func}({expr}) IGNORE NULLS OVER ({bucket_window})"
        final_exprs[name] = f"coalesce({name}, carried_{name})"

    materialized_df = materialize(df)
    time_col = order_by[0]
    width = f"IF({hot_key_condition(materialized_df, [*keys, time_bucket(time_col, HOUR)])}, {SECOND}, {HOUR})"
    bucket_start = f"try_subtract({time_col}, pmod({time_col}, {width}))"
    bucketed_df = materialized_df.withColumns(
        columns(slot=f"coalesce({bucket_start}, {-(2**63)}L)")
    )
    carry_df = (
        bucketed_df.groupBy(*keys, "slot")
        .agg(*aliased_columns(**bucket_aggs))
        .select(*keys, "slot", *aliased_columns(**carry_exprs))
        .dropna(how="all", subset=list(carry_exprs))
    )
    return (
        bucketed_df.withColumns(columns(**local_exprs))
        .join(carry_df, [*keys, "slot"], "left")
        .withColumns(columns(**final_exprs))
        .drop("slot", *carry_exprs)
    )


def sessionize(
    intervals_df: DataFrame, keys: Sequence[str], gap: int, **aggregations: str
) -> DataFrame:
    """Number each key's sessions, starting a new one after inactivity longer than ``gap``.

    ``intervals_df`` has ``started_at`` and ``ended_at``; intervals may overlap, and an event is a
    zero-length interval. Intervals starting in the same bucket of width ``gap`` always share a
    session, so they are merged first. Returns one row per key and ``slot`` with its 1-based session
    number ``run_no``, its ``started_at`` and ``ended_at``, and the given ``aggregations``.
    """
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY slot"
    idle_time = f"try_subtract(started_at, max(ended_at) OVER ({key_window} {_FRAME_BEFORE_CURRENT_ROW}))"
    return (
        intervals_df.groupBy(
            *keys, *aliased_columns(slot=time_bucket("started_at", gap))
        )
        .agg(
            *aliased_columns(
                started_at="min(started_at)", ended_at="max(ended_at)", **aggregations
            )
        )
        .withColumns(columns(opens_run=f"IF({idle_time} <= {gap}, 0, 1)"))
        .withColumns(
            columns(
                run_no=f"sum(opens_run) OVER ({key_window} {_FRAME_THROUGH_CURRENT_ROW})"
            )
        )
        .drop("opens_run")
    )


def count_in_forward_window(
    df: DataFrame, keys: Sequence[str], time_col: str, weight: str, duration: int
) -> DataFrame:
    """Add ``ahead``, the sum of ``weight`` per key over ``[time_col, time_col + duration)``.

    Rows near the start of a bucket are replicated to the previous one, so buckets are independent.
    The sum is a difference of two running sums, since Spark recomputes a sliding frame for each row.
    If a key is hot within a bucket, the running sums come from ``with_timeline_columns`` instead.
    """
    width = 10 * duration
    own_bucket = time_bucket(time_col, width)
    overlap_bucket = time_bucket(f"({time_col} - {duration})", width)
    df = materialize(df)
    if find_hot_keys(df, [*keys, own_bucket]):
        return _count_in_forward_window_skewed(df, keys, time_col, weight, duration)
    bucket_window = f"PARTITION BY {', '.join(keys)}, slot ORDER BY {time_col}"
    window_prefix = f"{bucket_window} RANGE BETWEEN UNBOUNDED PRECEDING"
    sum_through_end = (
        f"sum({weight}) OVER ({window_prefix} AND {duration - 1} FOLLOWING)"
    )
    sum_before_start = (
        f"coalesce(sum({weight}) OVER ({window_prefix} AND 1 PRECEDING), 0)"
    )
    return (
        df.withColumns(
            columns(slot=f"explode(sequence({overlap_bucket}, {own_bucket}))")
        )
        .withColumns(columns(ahead=f"{sum_through_end} - {sum_before_start}"))
        .filter(f"slot = {own_bucket}")
        .drop("slot")
    )


def condense_timeline(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], prune_expr: str
) -> DataFrame:
    """Collect each key's distinct ``order_by`` values into a sorted, pruned ``moments`` array.

    ``prune_expr`` reduces the ``moments`` array to a bounded length. It must keep every element that
    could affect the result, regardless of earlier or later events. It is applied per minute, then
    per day, then to the whole timeline, so no stage collects a long session in full. If a key is
    hot within a minute, millisecond and second stages run first.
    """
    collect_expr = f"sort_array(collect_set(struct({', '.join(order_by)})))"
    df = materialize(df.select(*keys, *order_by))
    time_col = order_by[0]
    fine_widths = (
        (SECOND // 1_000, SECOND)
        if find_hot_keys(df, [*keys, time_bucket(time_col, MINUTE)])
        else ()
    )
    for width in (*fine_widths, MINUTE, DAY, None):
        bucket_cols = (
            aliased_columns(slot=time_bucket(time_col, width)) if width else []
        )
        df = df.groupBy(*keys, *bucket_cols).agg(
            *aliased_columns(moments=collect_expr, began=f"min({time_col})")
        )
        df = df.withColumns(columns(moments=prune_expr))
        collect_expr = "sort_array(flatten(collect_list(moments)))"
        time_col = "began"
    return df.drop("began")


def _count_in_forward_window_skewed(
    materialized_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight: str,
    duration: int,
) -> DataFrame:
    bounds_expr = f"stack(2, {time_col}, true, own, {time_col} + {duration}, false, 0L) AS (at, is_start, own)"
    weights_df = materialized_df.groupBy(*keys, time_col).agg(
        *aliased_columns(own=f"sum({weight})")
    )
    bounds_df = weights_df.selectExpr(*keys, time_col, bounds_expr)
    window_sums_df = (
        with_timeline_columns(
            bounds_df, keys, ["at", "is_start"], totals={"so_far": "own"}
        )
        .groupBy(*keys, time_col)
        .agg(*aliased_columns(ahead="sum(IF(is_start, own - so_far, so_far))"))
    )
    return salted_join(materialized_df, window_sums_df, [*keys, time_col]).select(
        *materialized_df.columns, "ahead"
    )
