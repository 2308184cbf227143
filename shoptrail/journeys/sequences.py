"""Ordered funnel analysis and sequential pattern mining over session events."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase

from pyspark.sql import DataFrame

from shoptrail.functions.dates import SECOND, utc_day
from shoptrail.functions.sql import columns, aliased_columns, quote
from shoptrail.operators.events import (
    SESSION_COLUMNS,
    select_fields,
    timed_session_events,
)
from shoptrail.operators.timeline import condense_timeline
from shoptrail.reports.facts import SHOPPING_EVENTS

PURCHASE_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def ordered_funnel(
    events: DataFrame, steps: Sequence[str] = PURCHASE_STEPS
) -> DataFrame:
    """Count the sessions that reach each funnel step in order, by date of the first step.

    A step is reached by its earliest event at or after the time of the previous step.
    """
    step_names = _name_array(steps)
    step_events = select_fields(
        timed_session_events(events, steps),
        *SESSION_COLUMNS,
        time="event_timestamp",
        step=f"int(array_position({step_names}, event_name))",
    )
    # Keep an event only if it is the first of its step, or the first since a retained event of the
    # previous step; no others affect the result. ``awaited`` is a bitmask of the steps whose next
    # event will be retained.
    prune_expr = """aggregate(
        moments, struct(-1 AS awaited, slice(moments, 1, 0) AS kept),
        (state, moment) -> IF(
            getbit(state.awaited, moment.step) = 0, state,
            struct(state.awaited ^ shiftleft(1, moment.step) | shiftleft(2, moment.step) AS awaited,
                   concat(state.kept, array(moment)) AS kept)),
        state -> state.kept)"""
    step_times_expr = """aggregate(
        moments, slice(moments.time, 1, 0),
        (times, moment) ->
            IF(moment.step = size(times) + 1, concat(times, array(moment.time)), times))"""
    elapsed_expr = f"(get(times, step - 1) - get(times, step - 2)) / {SECOND}"
    rate_expr = (
        "try_divide(sessions, lag(sessions) OVER (PARTITION BY date ORDER BY step))"
    )
    return (
        condense_timeline(step_events, SESSION_COLUMNS, ["time", "step"], prune_expr)
        .filter("array_contains(moments.step, 1)")
        .select(*aliased_columns(times=step_times_expr))
        .select(
            "times",
            *aliased_columns(
                date=utc_day("get(times, 0)"),
                step=f"explode(sequence(1, {len(steps)}))",
            ),
        )
        .groupBy("date", "step")
        .agg(
            *aliased_columns(
                sessions="count_if(size(times) >= step)",
                mean_seconds=f"avg({elapsed_expr})",
            )
        )
        .withColumns(
            columns(event_name=f"element_at({step_names}, step)", step_rate=rate_expr)
        )
        .select("date", "step", "event_name", "sessions", "step_rate", "mean_seconds")
    )


def frequent_event_sequences(
    events: DataFrame,
    event_names: Sequence[str] = SHOPPING_EVENTS,
    max_length: int = 5,
    support_divisor: int = 50,
) -> DataFrame:
    """Find event sequences that occur in at least ``1 / support_divisor`` of sessions.

    A sequence has two or more events with strictly increasing timestamps. Each session is encoded
    as a short string with one letter per event name and a pipe after each timestamp, such as
    ``c|cd|g|``. Identical strings are counted together. Each string is then expanded into its
    distinct subsequences by greedily matching the earliest next occurrence of each letter.
    """
    letters = ascii_lowercase[: len(event_names)]
    # The encoded sessions are small but expensive to expand, so repartition across all cores.
    num_partitions = events.sparkSession.sparkContext.defaultParallelism
    encoded_sessions = _encode_sessions(events, event_names, max_length).repartition(
        num_partitions, "text"
    )

    event_name_expr = (
        f"element_at({_name_array(event_names)}, instr('{letters}', letter))"
    )
    output_cols = aliased_columns(
        event_sequence=f"array_join(transform(split(pattern, ''), letter -> {event_name_expr}), ' > ')",
        sequence_length="length(pattern)",
        sessions="sessions",
        session_share="sessions / total",
    )
    # Every session contains the empty pattern, so the maximum count is the session total. The
    # unpartitioned window is bounded by the number of possible patterns, not sessions.
    return (
        _explode_subsequences(encoded_sessions, letters, max_length)
        .groupBy("pattern")
        .agg(*aliased_columns(sessions="sum(sessions)"))
        .withColumns(columns(total="max(sessions) OVER ()"))
        .filter(f"length(pattern) >= 2 AND sessions * {support_divisor} >= total")
        .select(*output_cols)
    )


def _explode_subsequences(
    encoded_sessions: DataFrame, letters: str, max_length: int
) -> DataFrame:
    """Explode each session into one row per subsequence ``pattern`` of up to ``max_length``."""
    # An empty letter terminates a pattern. Position 0 marks it as terminated.
    next_letter_expr = (
        f"explode(IF(position = 0, array(''), {_name_array([*letters, ''])}))"
    )
    position_expr = "IF(letter = '', 0, locate(letter, text, position))"
    extend_exprs = {
        "pattern": "concat(pattern, letter)",
        "position": "locate('|', text, position)",
    }
    patterns = encoded_sessions.withColumns(columns(pattern="''", position="1"))
    for _ in range(max_length):
        patterns = (
            patterns.withColumns(columns(letter=next_letter_expr))
            .withColumns(columns(position=position_expr))
            .filter("letter = '' OR position > 0")
            .withColumns(columns(**extend_exprs))
        )
    return patterns


def _encode_sessions(
    events: DataFrame, event_names: Sequence[str], max_length: int
) -> DataFrame:
    """Count sessions per encoded string, pruned without losing patterns up to ``max_length``."""
    bit_expr = (
        f"shiftleft(1, int(array_position({_name_array(event_names)}, event_name)) - 1)"
    )
    event_masks = (
        select_fields(
            timed_session_events(events, event_names),
            *SESSION_COLUMNS,
            time="event_timestamp",
            bit=bit_expr,
        )
        .groupBy(*SESSION_COLUMNS, "time")
        .agg(*aliased_columns(bits="bit_or(bit)"))
    )
    # Subsequence expansion only visits earliest next occurrences, so a timestamp matters only if it
    # is reachable in ``max_length`` such hops. For each event name, ``hops`` holds the minimum
    # number of hops to any timestamp whose next occurrence of that name has not been seen yet.
    has_event = "getbit(moment.bits, name) = 1"
    depth_expr = f"1 + array_min(filter(state.hops, (hop, name) -> {has_event}))"
    prune_expr = f"""IF(size(moments) <= {max_length}, moments, aggregate(
        moments, struct(array_repeat(0, {len(event_names)}) AS hops, slice(moments, 1, 0) AS kept),
        (state, moment) -> IF(
            {depth_expr} > {max_length}, state,
            struct(
                zip_with(
                    transform(state.hops, (hop, name) -> IF({has_event}, NULL, hop)),
                    array_repeat({depth_expr}, {len(event_names)}),
                    (hop, depth) -> least(hop, depth)) AS hops,
                concat(state.kept, array(moment)) AS kept)),
        state -> state.kept))"""
    letter_exprs = ", ".join(
        f"IF(getbit(bits, {n}) = 1, '{ascii_lowercase[n]}', '')"
        for n in range(len(event_names))
    )
    text_expr = (
        f"array_join(transform(moments.bits, bits -> concat({letter_exprs}, '|')), '')"
    )
    sessions = condense_timeline(
        event_masks, SESSION_COLUMNS, ["time", "bits"], prune_expr
    )
    return (
        sessions.select(*aliased_columns(text=text_expr))
        .groupBy("text")
        .agg(*aliased_columns(sessions="count(*)"))
    )


def _name_array(names: Sequence[str]) -> str:
    return f"array({', '.join(map(quote, names))})"
