"""Test data mixing against hand-computed targets and check the documents sampled to meet them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shoptrail.llm import mixing
from shoptrail.sources.literals import literal_table
from tests.llm import corpus

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_weights_df(spark, *rows):
    return literal_table(spark, rows, "source STRING, weight DOUBLE")


def group_by_source(plan: list) -> dict:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Splitting 15,000 words 3:1:2:2 gives "a" 5,625, above its cap of 2,000. Of the remaining
    # 13,000, "c" would get 5,200, above its cap of 4,000. The last 9,000 are split 1:2 between
    # "b" and the null source.
    doc_counts = {"a": 100, "b": 350, "c": 200, None: 350}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = literal_table(
        spark, [(n, "w " * 10, s) for n, s in enumerate(sources)], SCHEMA
    )
    weights = make_weights_df(
        spark, ("a", 3.0), ("b", 1.0), ("c", 1.0), ("c", 1.0), (None, 2.0)
    )
    plan = mixing.plan_mix(docs, weights, budget=1.5, max_epochs=2).collect()

    for source, target in {"a": 2_000, "b": 3_000, "c": 4_000, None: 6_000}.items():
        rows = group_by_source(plan)[source]
        assert {(row.source_size, row.target) for row in rows} == {
            (10 * doc_counts[source], target)
        }
        assert sum(row.size * row.copies for row in rows) == target
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1

    reseeded = mixing.plan_mix(
        docs, weights, budget=1.5, max_epochs=2, seed=1
    ).collect()
    assert sorted(reseeded) != sorted(plan)


def test_mix_matches_plan_for_edge_case_rows_regardless_of_order(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in corpus.edge_case_rows()]
    rows += [
        (n, corpus.generate_text(n, n), ("Zed", "é", "", None)[n % 4])
        for n in range(200)
    ]
    rows += [(500, None, "silent"), (501, "two words", "unweighted")]
    docs = corpus.with_clashing_columns(
        literal_table(spark, rows, SCHEMA), "size", "weight"
    )
    weights = mixing.assign_cyclic_weights(docs.filter("doc_id != 501"), (3, 1, 2))
    assert dict(weights.collect()) == {
        "": 3,
        "Zed": 1,
        "odd": 2,
        "silent": 3,
        "é": 1,
        None: 2,
    }

    plan = mixing.plan_mix(docs, weights, budget=0.2, max_epochs=1.5).collect()
    assert len(plan) == len(rows) and corpus.keeps_clashing_columns(plan, "weight")
    assert all(row.size == len(corpus.split_words(row.text)) for row in plan)
    by_source = group_by_source(plan)
    for source_rows in by_source.values():
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
    budget = 0.2 * sum(row.size for row in plan)
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(budget)
    assert (by_source["silent"][0].copies, by_source["unweighted"][0].copies) == (1, 0)

    mixed_df = mixing.mix(docs.repartition(5), weights, budget=0.2, max_epochs=1.5)
    actual = mixed_df.collect()
    assert Counter(row[:3] for row in actual) == Counter(
        r[:3] for r in plan for _ in range(r.copies)
    )
    assert mixed_df.columns == docs.columns and corpus.keeps_clashing_columns(
        actual, "size", "weight"
    )


def test_oversized_budget_fills_every_source_to_its_cap(spark):
    docs = literal_table(spark, [(1, "a b", "x"), (2, "c", "y")], SCHEMA)
    plan = mixing.plan_mix(
        docs, make_weights_df(spark, ("x", 1.0), ("y", 9.0)), budget=5, max_epochs=2
    )
    assert sorted(plan.select("doc_id", "target", "copies").collect()) == [
        (1, 4, 2),
        (2, 2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = literal_table(spark, [], SCHEMA)
    assert (
        mixing.mix(empty_df, mixing.assign_cyclic_weights(empty_df, [1])).collect()
        == []
    )
