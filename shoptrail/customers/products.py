"""Item-level funnel, cart outcome and market basket metrics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import month_start
from shoptrail.functions.sql import aliased_columns
from shoptrail.operators.distinct import distinct_counts
from shoptrail.operators.events import (
    FIELDS,
    NOT_SET,
    SESSION_COLUMNS,
    filter_events,
    flatten_items,
    explode_item_skus,
    select_fields,
    timed_session_events,
)
from shoptrail.operators.itemsets import frequent_pairs_and_triples
from shoptrail.operators.joins import dimension_join
from shoptrail.sources.scratch import materialize

# Maps each funnel stage's output column to the event name that defines the stage.
ITEM_STAGES = {
    "list_sessions": "view_item_list",
    "view_sessions": "view_item",
    "cart_sessions": "add_to_cart",
    "purchase_sessions": "purchase",
}


def item_funnel(events: DataFrame) -> DataFrame:
    """Aggregate sessions at each funnel stage, units sold and revenue by month and SKU."""
    funnel_events = select_fields(
        filter_events(events, names=ITEM_STAGES.values()),
        "event_name",
        "items",
        report_month=month_start(FIELDS["shard_day"]),
        session=f"concat({FIELDS['ga_session_id']}, ':', user_pseudo_id)",
    )
    items = (
        flatten_items(funnel_events)
        .filter("item_position IS NOT NULL")
        .fillna({"item_sku": NOT_SET})
    )
    stage_conditions = {
        stage: f"event_name = '{name}'" for stage, name in ITEM_STAGES.items()
    }
    per_unit_exprs = {"units": "1", "item_revenue": "coalesce(price, 0)"}
    sales_exprs = {
        name: f"IF(event_name = 'purchase', coalesce(quantity, 1) * {per_unit}, 0)"
        for name, per_unit in per_unit_exprs.items()
    }
    return distinct_counts(
        items, ["report_month", "item_sku"], {"session": stage_conditions}, sales_exprs
    )


def item_cart_outcomes(events: DataFrame) -> DataFrame:
    """Count the add-to-cart sessions of each SKU by outcome: bought, removed or left in the cart.

    A SKU is bought if a purchase includes it at or after its first add. Otherwise it is removed if
    a removal occurs at or after its last add.
    """
    cart_events = timed_session_events(
        events, ["add_to_cart", "remove_from_cart", "purchase"]
    )

    def agg_timestamp(agg_func: str, event_name: str) -> str:
        return f"{agg_func}(event_timestamp) FILTER (WHERE event_name = '{event_name}')"

    outcome_expr = f"""CASE
        WHEN {agg_timestamp("max", "purchase")} >= {agg_timestamp("min", "add_to_cart")} THEN 'bought'
        WHEN {agg_timestamp("max", "remove_from_cart")} >= {agg_timestamp("max", "add_to_cart")} THEN 'removed'
        WHEN {agg_timestamp("min", "add_to_cart")} IS NOT NULL THEN 'left' END"""
    outcome_counts = {
        f"{outcome}_sessions": f"count_if(outcome = '{outcome}')"
        for outcome in ("bought", "removed", "left")
    }
    return (
        explode_item_skus(
            select_fields(
                cart_events, *SESSION_COLUMNS, "event_timestamp", "event_name", "items"
            )
        )
        .groupBy(*SESSION_COLUMNS, "item_sku")
        .agg(*aliased_columns(outcome=outcome_expr))
        .filter("outcome IS NOT NULL")
        .groupBy("item_sku")
        .agg(
            *aliased_columns(
                cart_sessions="count(*)",
                **outcome_counts,
                purchase_rate="avg(int(outcome = 'bought'))",
            )
        )
    )


def frequent_item_sets(events: DataFrame, support_divisor: int = 1_000) -> DataFrame:
    """Find pairs and triples of SKUs that are frequently bought together.

    The minimum support is ``1 / support_divisor`` of all baskets, and at least two baskets.
    ``lift`` is an itemset's share of baskets divided by the share expected under independence.
    """
    purchases = filter_events(events, names=["purchase"], having=["order_id"])
    purchased_skus = explode_item_skus(select_fields(purchases, "order_id", "items"))
    basket_items = materialize(purchased_skus.toDF("basket", "item").distinct())
    basket_count = basket_items.selectExpr("count(DISTINCT basket)").first()[0]
    min_support = max(2, math.ceil(basket_count / support_divisor))
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(f"count >= {min_support}")
    )

    pruned_basket_items = materialize(
        dimension_join(basket_items, frequent_items, ["item"], "left_semi")
    )
    itemsets = frequent_pairs_and_triples(pruned_basket_items, min_support)
    return (
        dimension_join(
            itemsets.selectExpr("*", "explode(items) AS item"), frequent_items, ["item"]
        )
        .groupBy("items", "baskets")
        .agg(F.product(F.col("count") / basket_count).alias("expected_share"))
        .select(
            *aliased_columns(
                item_skus="array_join(CAST(items AS ARRAY<STRING>), ',')",
                set_size="size(items)",
                baskets="baskets",
                lift=f"baskets / {basket_count} / expected_share",
            )
        )
    )
