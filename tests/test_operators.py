"""Test the shared operators against naive implementations, on random rows with one hot key."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.dates import HOUR, MINUTE
from shoptrail.functions.sql import aliased_columns
from shoptrail.operators.distinct import distinct_counts
from shoptrail.operators.itemsets import frequent_pairs_and_triples
from shoptrail.operators.joins import (
    FILE_ROW_INDEX,
    Salting,
    dimension_join,
    null_safe_join,
    bloom_prefilter,
    salted_join,
)
from shoptrail.operators.ordering import number_rows, order_report, top_k
from shoptrail.operators.timeline import (
    with_timeline_columns,
    condense_timeline,
    count_in_forward_window,
    sessionize,
)
from shoptrail.session import preferred_config
from shoptrail.sources.literals import literal_table
from shoptrail.sources.scratch import materialize
from tests.builders import DAY_1, DAY_2
from tests.compare import assert_same_rows, to_sorted_tuples

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    data = [
        (
            serial,
            "hot" if serial % 3 == 0 else f"k{rng.randrange(300)}",
            rng.randrange(-3_000, 3_000) * MINUTE + rng.choice([-1, 0, 0, 1]),
            rng.choice([None, None, None, "x", "y", "hot"]),
        )
        for serial in range(3_000)
    ]
    schema = "serial BIGINT, key STRING, time BIGINT, label STRING"
    return materialize(literal_table(spark, data, schema))


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_distinct_counts_with_multiple_bitmasks_and_subtotals(rows):
    moduli = {"key": range(2, 60), "label": range(60, 75)}
    counts = {
        id_col: {f"n{n}": f"serial % {n} = 1" for n in ns}
        for id_col, ns in moduli.items()
    }
    df = rows.selectExpr("*", "serial % 2 AS a", "serial % 5 AS b")
    expected = df.rollup("a", "b").agg(
        *aliased_columns(
            **{
                name: f"count(DISTINCT {id_col}) FILTER (WHERE {condition})"
                for id_col, conditions in counts.items()
                for name, condition in conditions.items()
            },
            total="sum(serial)",
        )
    )
    grouping_sets = [[], ["a"], ["a", "b"]]
    result = distinct_counts(df, ["a", "b"], counts, {"total": "serial"}, grouping_sets)
    assert_same_rows(result.drop("subtotal"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, how):
    lookup_df = rows.filter("NOT label <=> 'y'").groupBy("label").count()
    assert_same_rows(
        salted_join(rows, lookup_df, ["label"], how), rows.join(lookup_df, "label", how)
    )
    null_safe_df = salted_join(rows, lookup_df, ["label"], how, nulls_equal=True)
    assert_same_rows(null_safe_df, null_safe_join(rows, lookup_df, ["label"], how))


def test_salted_join_spreads_exact_duplicates_across_partitions(spark, rows):
    duplicates_df = rows.select("key")
    lookup_df = rows.groupBy("key").count()
    with preferred_config(spark, FORCE_SHUFFLE_CONF):
        assert largest_task_share(duplicates_df.join(lookup_df, "key")) > 1 / 3
        salted_df = salted_join(
            duplicates_df, lookup_df, ["key"], spread_by=FILE_ROW_INDEX
        )
        assert largest_task_share(salted_df) < 0.2


def test_salting_replicates_only_hot_keys(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16000")
    unique_df = session.range(200_000)
    assert Salting(unique_df, ["id"]).copy(unique_df).count() == 200_000
    replica_counts = (
        Salting(rows, ["key"])
        .copy(rows.select("key").distinct())
        .groupBy("key")
        .count()
    )
    assert [count > 1 for _, count in replica_counts.collect()].count(True) == 1


def test_dimension_join_uses_salting_above_broadcast_limit(spark, rows):
    dim_df = materialize(rows.filter("key != 'k1'").groupBy("key").count())
    with preferred_config(spark, FORCE_SHUFFLE_CONF):
        joined_df = dimension_join(rows, dim_df, ["key"], "left", max_broadcast_rows=10)
        assert_same_rows(joined_df, rows.join(dim_df, "key", "left"))
        assert largest_task_share(joined_df) < 0.2


def test_dimension_join_replicates_only_hot_keys(rows, monkeypatch):
    dim_df = materialize(rows.select("key").distinct())
    right_row_counts = []
    original_join = type(rows).join

    def spy_join(left, right, *args):
        right_row_counts.append(right.count())
        return original_join(left, right, *args)

    monkeypatch.setattr(type(rows), "join", spy_join)
    assert dimension_join(rows, dim_df, ["key"], max_broadcast_rows=10).count() == 3_000
    assert dim_df.count() < sum(right_row_counts) < 1.2 * dim_df.count()


def test_dimension_join_matches_hot_keys_across_int_and_bigint(spark):
    int_key_df = spark.range(1_000).selectExpr("id AS serial", "int(id % 2) AS id")
    assert (
        dimension_join(int_key_df, spark.range(5), ["id"], max_broadcast_rows=0).count()
        == 1_000
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(rows):
    keyed_df = rows.selectExpr("serial", "struct(key, label) AS key")
    lookup_df = keyed_df.filter("serial % 100 = 1").select("key")
    matches = keyed_df.join(lookup_df, "key", "left_semi").select("serial")
    candidates = bloom_prefilter(keyed_df, lookup_df, ["key"]).select("serial")
    assert (
        matches.exceptAll(candidates).isEmpty()
        and candidates.count() < matches.count() + 10 < 1_500
    )


@pytest.mark.parametrize("time", ["time", "abs(time) div 300"], ids=["days", "burst"])
def test_with_timeline_columns_matches_window_functions_without_skew(spark, rows, time):
    rows = rows.withColumn("time", F.expr(time))
    window = "OVER (PARTITION BY key ORDER BY time, serial)"
    expected = rows.selectExpr(
        "*",
        f"sum(serial) {window} AS total",
        f"lag(label) IGNORE NULLS {window} AS before",
        f"lead(label) IGNORE NULLS {window} AS after",
    )
    with preferred_config(spark, FORCE_SHUFFLE_CONF):
        result = with_timeline_columns(
            rows,
            ["key"],
            ["time", "serial"],
            totals={"total": "serial"},
            previous={"before": "label"},
            following={"after": "label"},
        )
        assert_same_rows(result.select(*expected.columns), expected)
        assert largest_task_share(result) < 0.2


@pytest.mark.parametrize(
    "time, span",
    [("time", 20 * MINUTE), ("abs(time) div 300", MINUTE)],
    ids=["days", "burst"],
)
def test_count_in_forward_window_matches_range_frame(rows, time, span):
    rows = rows.withColumn("time", F.expr(time))
    frame = f"PARTITION BY key ORDER BY time RANGE BETWEEN CURRENT ROW AND {span - 1} FOLLOWING"
    expected = rows.selectExpr("*", f"sum(serial) OVER ({frame}) AS ahead")
    assert_same_rows(
        count_in_forward_window(rows, ["key"], "time", "serial", span), expected
    )


def test_condense_timeline_matches_plain_aggregation_on_burst(rows):
    burst_df = rows.withColumn("time", F.expr("abs(time) div 30000"))
    first_three = aliased_columns(
        moments="slice(sort_array(collect_set(struct(time, serial))), 1, 3)"
    )
    condensed_df = condense_timeline(
        burst_df, ["key"], ["time", "serial"], "slice(moments, 1, 3)"
    )
    assert_same_rows(condensed_df, burst_df.groupBy("key").agg(*first_three))


def test_sessionize_measures_gap_from_latest_interval_end(spark):
    intervals = [
        (0, 9 * HOUR),
        (2 * HOUR, 2 * HOUR),
        (10 * HOUR, 10 * HOUR),
        (11 * HOUR + 1,) * 2,
    ]
    df = literal_table(spark, intervals, "started_at BIGINT, ended_at BIGINT")
    sessions_df = sessionize(df.withColumn("key", F.lit(1)), ["key"], HOUR)
    assert to_sorted_tuples(sessions_df, "run_no") == [(1,), (1,), (1,), (2,)]


def test_number_rows_across_range_partitions(spark, rows):
    expected = rows.selectExpr(
        "*", "bigint(row_number() OVER (ORDER BY key DESC, serial)) AS row_position"
    )
    with preferred_config(spark, FORCE_SHUFFLE_CONF):
        assert_same_rows(number_rows(rows, [F.desc("key"), "serial"]), expected)


def test_ordering_puts_nulls_last(spark):
    expected = [(DAY_2, 1), (DAY_1, 5), (DAY_1, 2), (None, 5)]
    report = literal_table(spark, reversed(expected), "date DATE, users INT")
    assert order_report(report, "users").collect() == expected
    assert top_k(report, "users", 2, ["date"]).collect() == [
        (DAY_1, 5, 1),
        (None, 5, 2),
    ]


def test_frequent_itemsets_match_brute_force_enumeration(spark):
    rng = Random(2)
    baskets = [{int(rng.paretovariate(0.7)) % 40 for _ in range(6)} for _ in range(200)]
    baskets += [
        set(range(60)),
        {1},
        *(set(range(9 * n, 9 * n + 110)) for n in range(9)),
    ]
    itemset_counts = Counter(
        s for b in baskets for size in (2, 3) for s in combinations(sorted(b), size)
    )
    basket_items = [
        (str(n), item) for n, basket in enumerate(baskets) for item in basket
    ]
    df = literal_table(spark, basket_items, "basket STRING, item BIGINT")
    actual = frequent_pairs_and_triples(df, support=7).collect()
    assert {tuple(s): n for s, n in actual} == {
        s: n for s, n in itemset_counts.items() if n >= 7
    }
