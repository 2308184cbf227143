"""Exact frequent item pairs and triples, mined with Apriori (Agrawal and Srikant, 1994).

Candidate triples are generated only from frequent pairs. Unlike FP-growth, the search stops at
triples, however much large baskets overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import aliased_columns
from shoptrail.operators.joins import dimension_join, salted_join
from shoptrail.sources.scratch import materialize

# Larger baskets are split into slices of about this many items to spread the self-join across tasks.
ITEMS_PER_SLICE = 64


def frequent_pairs_and_triples(basket_items: DataFrame, support: int) -> DataFrame:
    """Return sorted pairs and triples of ``items`` that co-occur in at least ``support`` ``baskets``.

    ``basket_items`` holds distinct (``basket``, ``item``) rows. It should be materialized and contain
    only items that are individually frequent.
    """

    def count_frequent(occurrences: DataFrame, *item_columns: str) -> DataFrame:
        support_counts = occurrences.groupBy(*item_columns).agg(
            *aliased_columns(baskets="count(*)")
        )
        return support_counts.filter(f"baskets >= {support}")

    basket_sizes = basket_items.groupBy("basket").count().filter("count > 1")
    slice_counts = basket_sizes.selectExpr(
        "basket", f"int(ceil(count / {ITEMS_PER_SLICE})) AS slices"
    )
    sliced_items = materialize(
        salted_join(basket_items, slice_counts, ["basket"], "inner")
    )
    left_items = sliced_items.selectExpr(
        "basket", "pmod(hash(item), slices) AS slice", "item AS a"
    )
    right_items = sliced_items.selectExpr(
        "basket", "explode(sequence(0, slices - 1)) AS slice", "item AS b"
    )
    basket_pairs = left_items.join(
        right_items.hint("merge"), ["basket", "slice"]
    ).filter("a < b")
    frequent_pairs = materialize(count_frequent(basket_pairs, "a", "b"))

    pruned_pairs = materialize(
        dimension_join(basket_pairs, frequent_pairs, ["a", "b"], "left_semi").drop(
            "slice"
        )
    )
    candidate_triples = pruned_pairs.join(
        pruned_pairs.withColumnRenamed("b", "c").hint("merge"), ["basket", "a"]
    )
    suffix_pairs = frequent_pairs.selectExpr("a AS b", "b AS c")
    frequent_triples = count_frequent(
        dimension_join(candidate_triples, suffix_pairs, ["b", "c"], "left_semi"),
        "a",
        "b",
        "c",
    )
    return frequent_pairs.selectExpr("array(a, b) AS items", "baskets").union(
        frequent_triples.selectExpr("array(a, b, c)", "baskets")
    )
