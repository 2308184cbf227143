"""Recommendations of products that a user has not interacted with yet.

This is a popularity mixture model over item groups (the ``shelf`` column). A group is either a
category, weighted by the number of its products the user has interacted with, or the global group
of all products. Within a group, products are weighted by their user count. Each product is assigned
to the category on whose pages it has the most interactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.functions.urls import category_slug
from shoptrail.operators.events import (
    FIELDS,
    explode_item_skus,
    select_fields,
    timed_user_events,
)
from shoptrail.operators.joins import dimension_join
from shoptrail.operators.ordering import number_rows
from shoptrail.sources.scratch import materialize

INTERACTION_EVENTS = ("view_item", "add_to_cart", "purchase")

# The global group weighs as much as a category in which the user interacted with this many products.
# Tuned only on earlier splits of the training weeks.
GLOBAL_POPULARITY_WEIGHT = 8

_INTERACTION_KEY = ["user_pseudo_id", "item_sku"]
# Candidates are split into pages of this size to avoid skew from users with many interactions.
_PAGE_SIZE = 1_024
# Cannot collide with a category, because slugs never contain a slash.
_GLOBAL_GROUP = "'/'"


def recommend_items(events: DataFrame, cutoff: int, k: int = 10) -> DataFrame:
    """Return the top ``k`` unseen products per user, based on interactions before ``cutoff``.

    Users are never scored against the whole catalogue. If a user has interacted with n products in
    a group, its top k unseen products are among its top n + k, so scoring only those is exact.
    """
    training_events = timed_user_events(events, INTERACTION_EVENTS).filter(
        f"event_timestamp < {cutoff}"
    )
    slug = category_slug(FIELDS["page_location"])
    interactions = materialize(
        explode_item_skus(
            select_fields(training_events, "user_pseudo_id", "items", slug=slug)
        )
        .groupBy(*_INTERACTION_KEY)
        .agg(*aliased_columns(slug="max(slug)"))
    )
    # Spark also applies the rank limit before the shuffle, so each task sends at most k rows per user.
    rank_expr = (
        "row_number() OVER (PARTITION BY user_pseudo_id ORDER BY score DESC, item_sku)"
    )
    return (
        _generate_candidates(interactions, k)
        .groupBy(*_INTERACTION_KEY)
        .agg(*aliased_columns(score="max(score)"))
        .join(interactions, _INTERACTION_KEY, "left_anti")
        .withColumns(columns(item_rank=rank_expr))
        .filter(f"item_rank <= {k}")
        .select("user_pseudo_id", "item_rank", "item_sku", "score")
    )


def _generate_candidates(interactions: DataFrame, k: int) -> DataFrame:
    """Score the most popular products of every group that each user has interacted with."""
    sort_order = ["shelf", F.desc("users"), "item_sku"]
    ranked_items = materialize(
        number_rows(_item_popularity_by_group(interactions), sort_order)
    )
    group_aggs = aliased_columns(
        first="min(row_position)", last="max(row_position)", shelf_users="sum(users)"
    )
    group_stats = materialize(ranked_items.groupBy("shelf").agg(*group_aggs))
    user_group_counts = (
        dimension_join(interactions, ranked_items, ["item_sku"])
        .groupBy("user_pseudo_id", "shelf")
        .agg(*aliased_columns(met="count(*)"))
    )
    global_weight = f"{GLOBAL_POPULARITY_WEIGHT} / {max(1, interactions.count())}"
    pages = (
        dimension_join(user_group_counts, group_stats, ["shelf"])
        .withColumns(columns(last=f"least(last, first + met + {k - 1})"))
        .selectExpr(
            "user_pseudo_id",
            "last",
            f"{global_weight} + IF(shelf = {_GLOBAL_GROUP}, 0, met / shelf_users) AS draw",
            f"explode(sequence(first, last, {_PAGE_SIZE})) AS page",
        )
    )
    position_column = columns(
        row_position=f"explode(sequence(page, least(last, page + {_PAGE_SIZE - 1})))"
    )
    candidate_positions = pages.repartition("user_pseudo_id", "page").withColumns(
        position_column
    )
    candidates = dimension_join(candidate_positions, ranked_items, ["row_position"])
    return candidates.selectExpr(*_INTERACTION_KEY, "draw * users AS score")


def _item_popularity_by_group(interactions: DataFrame) -> DataFrame:
    """Count ``users`` per product, with one row for the global group and one for its category."""
    return (
        interactions.groupBy("item_sku", "slug")
        .count()
        .groupBy("item_sku")
        .agg(
            *aliased_columns(
                users="sum(count)",
                category="max(IF(slug IS NULL, NULL, struct(count, slug))).slug",
            )
        )
        .selectExpr(
            "item_sku",
            "users",
            f"explode(array_compact(array({_GLOBAL_GROUP}, category))) AS shelf",
        )
    )
