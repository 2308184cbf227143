"""Session channel assignment and marketing attribution models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from shoptrail.functions.dates import DAY
from shoptrail.functions.sql import columns, aliased_columns, quote
from shoptrail.operators.events import (
    SESSION_COLUMNS,
    select_fields,
    timed_session_events,
)
from shoptrail.operators.timeline import with_timeline_columns
from shoptrail.reports.registration import STEP_FLAGS
from shoptrail.sources.literals import literal_table
from shoptrail.sources.rules import OTHER_CHANNEL, ChannelRules

UNATTRIBUTED = "Unattributed"

_MARKOV_SCHEMA = """
    channel_group STRING, touches BIGINT, base_probability DOUBLE, probability_without DOUBLE,
    removal_effect DOUBLE, attributed_conversions DOUBLE
"""


def session_channels(events: DataFrame, rules: ChannelRules) -> DataFrame:
    """Assign each session one channel, based on its first event with both a source and a medium."""
    has_source_medium = "source IS NOT NULL AND medium IS NOT NULL"
    origin = f"min(struct(event_timestamp, source, medium)) FILTER (WHERE {has_source_medium})"
    fields = ["event_timestamp", "event_name", "source", "medium"]
    return (
        select_fields(timed_session_events(events), *SESSION_COLUMNS, *fields)
        .groupBy(*SESSION_COLUMNS)
        .agg(
            *aliased_columns(
                started_at="min(event_timestamp)",
                origin=origin,
                converted="bool_or(event_name <=> 'purchase')",
            )
        )
        .withColumns(columns(source="origin.source", medium="origin.medium"))
        .select(
            *SESSION_COLUMNS,
            "started_at",
            "source",
            "medium",
            *aliased_columns(channel_group=rules.single_label()),
            "converted",
        )
    )


def registration_dropoff(step_flags: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count the sessions that complete, stop at or skip each registration step, per channel."""
    step_cols = list(STEP_FLAGS)
    furthest_step = f"greatest({', '.join(f'IF({flag}, {step}, 0)' for step, flag in enumerate(step_cols, 1))})"
    return (
        step_flags.filter(" OR ".join(step_cols))
        .join(
            sessions.select(*SESSION_COLUMNS, "channel_group"),
            list(SESSION_COLUMNS),
            "left",
        )
        .fillna(OTHER_CHANNEL, subset="channel_group")
        .selectExpr(
            "channel_group",
            f"{furthest_step} AS furthest",
            f"posexplode(array({', '.join(step_cols)})) AS (n, done)",
        )
        .withColumns(columns(step="n + 1"))
        .groupBy("channel_group", "step")
        .agg(
            *aliased_columns(
                sessions_done="count_if(done)",
                sessions_ended="count_if(step = furthest)",
                sessions_skipped="count_if(NOT done AND step < furthest)",
                completion_rate=f"avg(int(furthest = {len(step_cols)})) FILTER (WHERE done)",
            )
        )
    )


def multi_touch_attribution(
    transactions: DataFrame,
    sessions: DataFrame,
    channels: Sequence[str],
    lookback: int = 30 * DAY,
) -> DataFrame:
    """Attribute order revenue to channels using first-touch, last-touch and linear models.

    An order's touchpoints are the user's sessions that started within ``lookback`` before it.
    Orders with none are Unattributed. ``channels`` must list every channel in ``sessions``.
    """
    touches_by_channel = f"IF(total = 0, map({quote(UNATTRIBUTED)}, 1L), by_channel)"
    attribution_aggs = aliased_columns(
        first_touch_revenue="sum(IF(total = 0 OR channel_group = first_channel, amount, 0))",
        last_touch_revenue="sum(IF(total = 0 OR channel_group = last_channel, amount, 0))",
        linear_orders="sum(share)",
        linear_revenue="sum(share * amount)",
    )
    return (
        _count_order_touchpoints(transactions, sessions, channels, lookback)
        .selectExpr("*", f"explode({touches_by_channel}) AS (channel_group, touches)")
        .filter("touches > 0")
        .withColumns(columns(share="touches / greatest(total, 1)"))
        .groupBy("channel_group")
        .agg(*attribution_aggs)
    )


def _count_order_touchpoints(
    transactions: DataFrame, sessions: DataFrame, channels: Sequence[str], lookback: int
) -> DataFrame:
    """Return each order's touchpoint counts (``total``, ``by_channel``) and first and last channel.

    Joining orders to touchpoints would be quadratic for very active users. Instead, each order adds
    a boundary row at each end of its lookback window on the user's timeline. The number of sessions
    in the window is the difference between the running counts at those two rows.
    """
    touchpoints = sessions.selectExpr(
        *SESSION_COLUMNS, "started_at AS time", "0 AS side", "channel_group"
    )
    boundary_expr = (
        f"stack(2, purchased_at - {lookback}L, -1, purchased_at, 1) AS (time, side)"
    )
    boundaries = transactions.selectExpr(
        "user_pseudo_id", "transaction_id", "amount", boundary_expr
    )
    channel_by_col = {
        f"touches_{i}": quote(channel) for i, channel in enumerate(channels)
    }
    timeline = with_timeline_columns(
        touchpoints.unionByName(boundaries, allowMissingColumns=True),
        ["user_pseudo_id"],
        ["time", "side", "ga_session_id"],
        totals={
            name: f"int(channel_group <=> {channel})"
            for name, channel in channel_by_col.items()
        },
        previous={"channel_before": "channel_group"},
        following={"channel_after": "channel_group"},
    )
    lookback_counts = {
        channel: f"sum(side * {name})" for name, channel in channel_by_col.items()
    }
    agg_exprs = aliased_columns(
        total=" + ".join(lookback_counts.values()),
        by_channel=f"map({', '.join(f'{channel}, {count}' for channel, count in lookback_counts.items())})",
        first_channel="max(channel_after) FILTER (WHERE side < 0)",
        last_channel="max(channel_before) FILTER (WHERE side > 0)",
    )
    return (
        timeline.filter("side != 0").groupBy("transaction_id", "amount").agg(*agg_exprs)
    )


def markov_attribution(sessions: DataFrame) -> DataFrame:
    """Attribute conversions to channels by their removal effect on the conversion probability.

    A journey is a user's sessions up to and including a converted one. Transitions are counted in
    Spark, so only a channel-by-channel transition matrix is collected to the driver.
    """
    timeline = with_timeline_columns(
        sessions.select(*SESSION_COLUMNS, "started_at", "channel_group", "converted"),
        ["user_pseudo_id"],
        ["started_at", "ga_session_id"],
        previous={"before": "struct(channel_group, converted)"},
    )
    previous_channel = "IF(before.converted, NULL, before.channel_group)"
    transitions = timeline.groupBy(
        *aliased_columns(came_from=previous_channel), "channel_group"
    ).agg(*aliased_columns(sessions="count(*)", conversions="count_if(converted)"))
    return literal_table(
        sessions.sparkSession,
        _compute_removal_effects(transitions.collect()),
        _MARKOV_SCHEMA,
    )


def _compute_removal_effects(transitions: Sequence[Row]) -> list[tuple]:
    channels = sorted({row.channel_group for row in transitions})
    num_channels = len(channels)
    # The last matrix row counts transitions from the start state.
    state_index = {name: i for i, name in enumerate([*channels, None])}
    counts = np.zeros((num_channels + 1, num_channels))
    conversions = np.zeros(num_channels)
    for row in transitions:
        counts[state_index[row.came_from], state_index[row.channel_group]] = (
            row.sessions
        )
        conversions[state_index[row.channel_group]] += row.conversions
    touches = counts.sum(axis=0)
    transition_probs = counts[:num_channels] / touches[:, None]
    start_probs = counts[num_channels] / max(1, counts[num_channels].sum())

    def compute_conversion_prob(mask: np.ndarray) -> float:
        coefficients = np.eye(mask.sum()) - transition_probs[np.ix_(mask, mask)]
        return max(
            0.0,
            start_probs[mask]
            @ np.linalg.solve(coefficients, (conversions / touches)[mask]),
        )

    can_convert = conversions > 0
    for _ in channels:
        can_convert |= transition_probs @ can_convert > 0
    base_prob = compute_conversion_prob(np.full(num_channels, True))
    removal_probs = np.array(
        [
            (
                compute_conversion_prob(np.arange(num_channels) != i)
                if can_convert[i]
                else base_prob
            )
            for i in range(num_channels)
        ]
    )
    removal_effects = (
        1 - removal_probs / base_prob if base_prob else np.zeros(num_channels)
    )
    attributed_conversions = (
        conversions.sum() * removal_effects / (removal_effects.sum() or 1)
    )
    return list(
        zip(
            channels,
            touches.astype(int),
            [base_prob] * num_channels,
            removal_probs,
            removal_effects,
            attributed_conversions,
        )
    )
