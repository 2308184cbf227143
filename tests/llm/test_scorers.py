"""Tests for the toxicity and quality models, evaluated on held-out documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from shoptrail.llm import jobs, quality, toxicity
from shoptrail.sources.literals import literal_table
from shoptrail.sources.scratch import materialize
from tests.llm import corpus

LABELS_SCHEMA = "doc_id BIGINT, label INT"
EDGE_CASE_LABELS = [
    (900, 0),
    (904, 1),
    (907, 0),
    (908, 0),
    (908, 1),
    (None, 1),
    (903, None),
    (77, 1),
]


def compute_text_measures(docs):
    return materialize(
        docs.select("doc_id", quality.text_features("text").alias("measures"))
    )


@pytest.mark.parametrize(
    "job, label, rare, least_f1",
    [
        (jobs.toxicity_scores, "toxic", 1, 0.9),
        (jobs.quality_scores, "quality", 0, 0.98),
    ],
)
def test_held_out_f1_score_meets_minimum(spark, data_root, job, label, rare, least_f1):
    data_dir = str(data_root / "sf0.1")
    scored = job(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scored.filter("held_out").select("predicted", label)
    y_pred, y_true = np.array(held_out.collect()).T == rare
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= least_f1


def test_toxicity_model_learns_nonlinear_term_interactions(spark):
    # Synthetic XOR data: each word is toxic for one of two fictional groups but not the other.
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1_200)]
    rows = [
        (
            n,
            f"{('blorg', 'snarf')[a]} {('Zeps', 'Quils')[b]}! {corpus.generate_text(n, 8)}",
        )
        for n, (a, b) in enumerate(pairs)
    ]
    is_toxic = [int(a == b) for a, b in pairs]
    docs = corpus.documents(spark, rows)
    model = toxicity.fit_toxicity(
        docs, literal_table(spark, enumerate(is_toxic[:1_000]), LABELS_SCHEMA)
    )
    retained_ids = {
        row.doc_id for row in toxicity.drop_toxic(docs, model, 0.5).collect()
    }
    assert (
        np.mean([(n not in retained_ids) == is_toxic[n] for n in range(1_000, 1_200)])
        >= 0.95
    )


def test_logit_sums_linear_terms_and_pairwise_interactions():
    weights, *factors = np.random.default_rng(0).normal(size=(4, 6)).astype(np.float32)
    factors = np.column_stack(factors)
    model = toxicity.FactorizationMachine(
        3, np.arange(5), np.ones(6), -1.0, weights, factors
    )
    logits = toxicity._forward(model, np.array([1, 2, 4, 5]), np.array([0, 0, 4]))[0]
    interactions = sum(
        factors[a] @ factors[b] for a, b in combinations([1, 2, 4, 5], 2)
    )
    assert logits == pytest.approx(
        [-1, -1 + weights[[1, 2, 4, 5]].sum() + interactions], rel=1e-5
    )


@pytest.mark.parametrize("labels", [EDGE_CASE_LABELS, []])
def test_toxicity_scoring_handles_edge_case_rows(spark, labels):
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, corpus.edge_case_rows()), "terms", "turn"
    )
    config = toxicity.TrainingConfig(steps=10, max_terms=5_000)
    model = toxicity.fit_toxicity(
        docs, literal_table(spark, labels, LABELS_SCHEMA), config
    )
    scores = [score for (score,) in docs.select(model.score("text")).collect()]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert labels or set(scores) == {0.5}
    assert toxicity.drop_toxic(docs, model, 1.1).collect() == docs.collect()


def test_preferences_pair_positive_and_negative_documents_evenly(spark):
    docs = corpus.documents(spark, [(n, "") for n in range(50)])
    labels = literal_table(spark, [(n, int(n >= 10)) for n in range(60)], LABELS_SCHEMA)
    winners, losers = np.array(
        quality.preferences_from_labels(docs, labels).collect()
    ).T
    assert np.bincount(winners).tolist() == [0] * 10 + [2] * 40
    assert np.bincount(losers).tolist() == [8] * 10


def test_learns_ranking_from_preferences_and_thresholds_by_quantile(spark):
    # Synthetic texts at five noise levels. Only adjacent levels are compared in training.
    rows = [
        (n, corpus.generate_text(n, 200) + " ###" * 15 * (n % 5)) for n in range(400)
    ]
    pairs = [(n, n + 1) for n in range(300) if n % 5 < 4] + [(None, 1), (1, 999)]
    docs = compute_text_measures(corpus.documents(spark, rows))
    model = quality.fit_quality(
        docs, literal_table(spark, pairs, "winner BIGINT, loser BIGINT")
    )
    ranked = docs.filter("doc_id >= 300").withColumn(
        "strength", model.strength("measures")
    )
    scored = quality.threshold_by_quantile(ranked, drop_share=0.4).collect()
    noise_levels = [
        row.doc_id % 5 for row in sorted(scored, key=lambda row: -row.score)
    ]
    assert noise_levels == sorted([*range(5)] * 20)
    assert all((row.score >= 0.5) == (row.doc_id % 5 < 3) for row in scored)


@pytest.mark.parametrize("labels", [EDGE_CASE_LABELS, [(904, 1)]])
def test_quality_scoring_handles_edge_case_rows(spark, labels):
    docs = compute_text_measures(corpus.documents(spark, corpus.edge_case_rows()))
    docs = corpus.with_clashing_columns(docs, "score")
    labels = literal_table(spark, labels, LABELS_SCHEMA)
    model = quality.fit_quality(docs, quality.preferences_from_labels(docs, labels))
    ranked = docs.withColumn("strength", model.strength("measures"))
    actual = quality.threshold_by_quantile(ranked, labels=labels).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(
        corpus.edge_case_rows(0)
    ) and corpus.keeps_clashing_columns(actual)
    assert all(0 <= row.score <= 1 for row in actual) and scores[900] == scores[901]
    assert scores[904] >= 0.5


def test_empty_input_returns_no_rows(spark, tmp_path):
    corpus.documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels = literal_table(spark, [], "doc_id BIGINT, quality INT, toxic INT")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert jobs.toxicity_scores(spark, str(tmp_path)).collect() == []
    assert jobs.quality_scores(spark, str(tmp_path)).collect() == []
