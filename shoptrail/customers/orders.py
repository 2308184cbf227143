"""Transaction deduplication and buyer metrics."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame

from shoptrail.functions.dates import DAY, time_bucket
from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.operators.events import FIELDS, filter_events, select_fields
from shoptrail.operators.joins import salted_join
from shoptrail.operators.ordering import number_rows
from shoptrail.reports.registration import LAST_STEP, registration_steps
from shoptrail.sources.scratch import materialize

NUM_SCORE_BUCKETS = 5
# Maps each score to its source column. Higher values score better.
RFM_SCORE_COLUMNS = {
    "recency_score": "last_day",
    "frequency_score": "order_count",
    "spend_score": "spend_cents",
}


def unique_transactions(events: DataFrame) -> DataFrame:
    """Deduplicate purchases by transaction ID, keeping the earliest purchase event.

    Purchase events can fire more than once, sometimes with different amounts. Unlike the channel
    reports, this counts each transaction once and also reads amounts sent as integers.
    """
    order_events = select_fields(
        filter_events(events, names=["purchase", "refund"], having=["order_id"]),
        "user_pseudo_id",
        transaction_id="order_id",
        purchased_at="event_timestamp",
        is_refund="event_name = 'refund'",
        amount=f"coalesce({FIELDS['value']}, {FIELDS['integer_value']}, 0D)",
    )
    sort_key = (
        "struct(purchased_at, -amount, user_pseudo_id IS NULL, user_pseudo_id, amount)"
    )
    purchase_filter = "FILTER (WHERE NOT is_refund)"
    transaction_aggs = {
        "purchase_events": "count_if(NOT is_refund)",
        "amount_conflict": f"min(amount) {purchase_filter} != max(amount) {purchase_filter}",
        "refunded": "bool_or(is_refund)",
    }
    return (
        order_events.filter("is_refund OR purchased_at IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            *aliased_columns(
                first=f"min({sort_key}) {purchase_filter}", **transaction_aggs
            )
        )
        .filter("purchase_events > 0")
        .select(
            "transaction_id",
            "first.user_pseudo_id",
            "first.purchased_at",
            "first.amount",
            *transaction_aggs,
        )
    )


def unusable_purchases(events: DataFrame) -> DataFrame:
    """Return purchases that ``unique_transactions`` drops for a missing timestamp or order ID."""
    purchases = filter_events(events, names=["purchase"])
    return purchases.filter(f"event_timestamp IS NULL OR {FIELDS['order_id']} IS NULL")


def registration_to_purchase(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each user's first purchase time and 30-day order totals after registration."""
    registered_users = materialize(
        registration_steps(events)
        .filter(f"step = {LAST_STEP}")
        .groupBy("user_pseudo_id")
        .agg(*aliased_columns(registered_at="min(event_timestamp)"))
        .dropna()
    )
    within_30_days = (
        f"purchased_at >= registered_at AND purchased_at - registered_at < {30 * DAY}"
    )
    buyers = (
        salted_join(
            materialize(transactions), registered_users, ["user_pseudo_id"], "inner"
        )
        .groupBy("user_pseudo_id")
        .agg(
            *aliased_columns(
                first_purchase_at="min(purchased_at) FILTER (WHERE purchased_at >= registered_at)",
                orders_30d=f"count_if({within_30_days})",
                revenue_30d=f"sum(amount) FILTER (WHERE {within_30_days})",
                bought_before="bool_or(purchased_at < registered_at)",
            )
        )
    )
    fill_values = {"orders_30d": 0, "revenue_30d": 0.0, "bought_before": False}
    return registered_users.join(buyers, "user_pseudo_id", "left").fillna(fill_values)


def buyer_value_scores(transactions: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 by quintile of recency, order count and spend (RFM).

    A buyer outranks at least k/5 of all buyers if and only if their value exceeds the k-th quintile
    boundary. Only twelve exact boundaries are therefore needed, and ties get the same score.
    """
    rfm_aggs = aliased_columns(
        last_day=time_bucket("max(purchased_at)", DAY),
        order_count="count(*)",
        spend_cents="sum(bigint(round(amount * 100)))",
    )
    user_transactions = transactions.filter("user_pseudo_id IS NOT NULL")
    buyers = materialize(user_transactions.groupBy("user_pseudo_id").agg(*rfm_aggs))
    num_buyers, latest_day = buyers.selectExpr(
        "count(*)", "coalesce(max(last_day), 0)"
    ).first()

    boundaries = _compute_quintile_boundaries(buyers, num_buyers)
    score_exprs = {
        score_col: " + ".join(
            [
                "1",
                *(
                    f"int({metric_col} > {boundary})"
                    for boundary in boundaries[metric_col]
                ),
            ]
        )
        for score_col, metric_col in RFM_SCORE_COLUMNS.items()
    }
    scored_df = buyers.withColumns(
        columns(recency_days=f"int({latest_day} - last_day)", **score_exprs)
    )
    return scored_df.select(
        "user_pseudo_id", "recency_days", "order_count", "spend_cents", *score_exprs
    )


def _compute_quintile_boundaries(
    buyers: DataFrame, num_buyers: int
) -> dict[str, list[int]]:
    """Return the exact quintile boundaries of each RFM metric, in ascending order.

    The metrics are unpivoted and numbered in a single distributed sort, so each one occupies a
    contiguous range of ``num_buyers`` rows.
    """
    metric_cols = list(RFM_SCORE_COLUMNS.values())
    quintile_ranks = [
        (k * num_buyers + NUM_SCORE_BUCKETS - 1) // NUM_SCORE_BUCKETS
        for k in range(1, NUM_SCORE_BUCKETS)
    ]
    positions = {
        name: [i * num_buyers + rank for rank in quintile_ranks]
        for i, name in enumerate(metric_cols)
    }

    unpivoted_df = buyers.selectExpr(
        "user_pseudo_id", f"posexplode(array({', '.join(metric_cols)}))"
    )
    ranked_df = number_rows(unpivoted_df, ["pos", "col", "user_pseudo_id"]).select(
        "row_position", "col"
    )
    value_by_position = dict(
        ranked_df.filter(
            ranked_df.row_position.isin(*chain(*positions.values()))
        ).collect()
    )
    return {
        name: [value_by_position.get(pos, 0) for pos in metric_positions]
        for name, metric_positions in positions.items()
    }
