"""Streaming results that late events can retract: registration attempts and abandoned carts.

Spark's session windows and timeouts require a watermark and cannot retract rows. These sinks keep
their state in tables instead and recompute only the users in a micro-batch, starting from each
user's earliest event in that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.dates import HOUR, MINUTE, saturating_subtract, utc_day
from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.operators.events import select_fields, timed_user_events
from shoptrail.operators.joins import dimension_join
from shoptrail.operators.timeline import with_timeline_columns, sessionize
from shoptrail.reports.registration import registration_steps
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import CommitMetadata, Table
from shoptrail.streaming.parts import (
    PARTITION_COLUMN,
    list_partitions_between,
    list_partitions_since,
    replace_rows,
    with_partition_column,
)

ATTEMPT_GAP = 30 * MINUTE
CART_TIMEOUT = HOUR

_USER_KEY = ["user_pseudo_id"]
_ATTEMPT_AGGREGATES = {
    "step_events": "sum(step_events)",
    "furthest_step": "max(furthest_step)",
}


def single_step_attempts(events: DataFrame) -> DataFrame:
    """Convert each registration form event into a single-step attempt."""
    attempt_cols = aliased_columns(
        started_at="event_timestamp",
        ended_at="event_timestamp",
        step_events="1L",
        furthest_step="step",
    )
    return registration_steps(timed_user_events(events)).select(
        *_USER_KEY, *attempt_cols
    )


def merge_attempts(table: Table, batch: DataFrame, note: CommitMetadata) -> None:
    """Merge new attempts with stored ones within ``ATTEMPT_GAP``, partitioning by end date."""

    def sessionize_attempts(attempts: DataFrame) -> DataFrame:
        agg_cols = aliased_columns(
            started_at="min(started_at)",
            ended_at="max(ended_at)",
            **_ATTEMPT_AGGREGATES,
        )
        sessionized_df = sessionize(
            attempts, _USER_KEY, ATTEMPT_GAP, **_ATTEMPT_AGGREGATES
        )
        merged_df = (
            sessionized_df.groupBy(*_USER_KEY, "run_no")
            .agg(*agg_cols)
            .select(*batch.columns)
        )
        return with_partition_column(merged_df, utc_day("ended_at"), note)

    if not table.exists():
        table.replace(sessionize_attempts(batch), note)
        return
    since_agg = aliased_columns(
        since=saturating_subtract("min(started_at)", ATTEMPT_GAP)
    )
    existing_df = _read_rows_since(
        table, materialize(batch.groupBy(*_USER_KEY).agg(*since_agg)), "ended_at", note
    )
    updated_df = sessionize_attempts(
        batch.unionByName(existing_df.drop(PARTITION_COLUMN))
    )
    replace_rows(table, existing_df, updated_df, [*_USER_KEY, "started_at"], note)


def cart_actions(events: DataFrame) -> DataFrame:
    """Select each user's add-to-cart and purchase events."""
    return select_fields(
        timed_user_events(events, ["add_to_cart", "purchase"]),
        *_USER_KEY,
        time="event_timestamp",
        is_purchase="event_name = 'purchase'",
    )


def store_actions(table: Table, batch: DataFrame, note: CommitMetadata) -> None:
    table.append(with_partition_column(batch, utc_day("time"), note), note)


def find_abandoned_adds(actions: DataFrame, horizon: int) -> DataFrame:
    """Return cart adds with no purchase or further add within an hour that has elapsed by ``horizon``."""
    lookahead_exprs = {
        "next_action": "time",
        "recovered_at": "IF(is_purchase, time, NULL)",
    }
    return (
        with_timeline_columns(
            actions.distinct(),
            _USER_KEY,
            ["time", "is_purchase"],
            following=lookahead_exprs,
        )
        .filter(f"NOT is_purchase AND time <= {horizon - CART_TIMEOUT}")
        .filter(
            f"next_action IS NULL OR time < {saturating_subtract('next_action', CART_TIMEOUT)}"
        )
        .selectExpr(*_USER_KEY, "time AS added_at", "recovered_at")
    )


def revise_abandonments(
    actions: Table, table: Table, batch: DataFrame, note: CommitMetadata
) -> None:
    """Update the abandoned cart adds from ``actions``, which must already contain the batch.

    A new action can retract its user's abandonments from the preceding hour. Advancing the horizon
    (the maximum event time seen) can time out adds from the hour before the previous horizon. For
    a user's older rows, only ``recovered_at`` can change.
    """
    previous_horizon = table.note().get("horizon")
    batch_max_time = batch.selectExpr("max(time)").first()[0]
    note = {
        **note,
        "horizon": max({previous_horizon, batch_max_time} - {None}, default=None),
    }

    def compute_abandonments(user_actions: DataFrame) -> DataFrame:
        return with_partition_column(
            find_abandoned_adds(user_actions, note["horizon"] or 0),
            utc_day("added_at"),
            note,
        )

    if previous_horizon is None:
        table.replace(compute_abandonments(batch), note)
        return
    is_newly_expired = f"time > {previous_horizon - CART_TIMEOUT} AND time <= {note['horizon'] - CART_TIMEOUT}"
    pending_actions = actions.read(
        list_partitions_between(
            actions, previous_horizon - CART_TIMEOUT, previous_horizon
        )
    ).drop(PARTITION_COLUMN)
    expired_adds = pending_actions.filter(f"NOT is_purchase AND {is_newly_expired}")
    user_aggs = aliased_columns(
        since=saturating_subtract("min(time)", CART_TIMEOUT),
        bought_at="min(IF(is_purchase, time, NULL))",
    )
    affected_users = materialize(
        batch.unionByName(expired_adds).groupBy(*_USER_KEY).agg(*user_aggs)
    )
    recomputed_df = compute_abandonments(
        _read_rows_since(actions, affected_users.drop("bought_at"), "time", note).drop(
            PARTITION_COLUMN
        )
    )

    lookback_cols = columns(
        redone_from="since", since=f"IF(bought_at IS NULL, since, {-(2**63)}L)"
    )
    existing_df = _read_rows_since(
        table, affected_users.withColumns(lookback_cols), "added_at", note
    )
    recovery_col = columns(recovered_at="least(recovered_at, bought_at)")
    older_df = (
        existing_df.filter("added_at < redone_from")
        .withColumns(recovery_col)
        .select(*recomputed_df.columns)
    )
    key = [*_USER_KEY, "added_at"]
    replace_rows(
        table,
        existing_df.select(*recomputed_df.columns),
        recomputed_df.union(older_df),
        key,
        note,
    )


def _read_rows_since(
    table: Table, users: DataFrame, time_col: str, note: CommitMetadata
) -> DataFrame:
    """Read the stored rows for ``users`` whose ``time_col`` is at or after that user's ``since``."""
    candidates_df = table.read(list_partitions_since(table, users, note))
    return materialize(
        dimension_join(candidates_df, users, _USER_KEY)
        .filter(f"{time_col} >= since")
        .drop("since")
    )
