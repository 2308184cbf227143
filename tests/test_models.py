"""Test the models on held-out sample data and on synthetic rows with known results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from shoptrail.functions.dates import DAY, SECOND, date_to_micros
from shoptrail.models import jobs
from tests.builders import START, event, make_output_settings, write_shop
from tests.compare import run_reference_sql, to_sorted_tuples
from tests.odd_shop import generate_edge_case_events

CUTOFF = date_to_micros(date(2026, 3, 1))


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(spark, sample):
    scored = jobs.purchase_propensity(spark, sample).toPandas()
    n_pos = scored.purchased.sum()
    n_neg = (~scored.purchased).sum()
    u_statistic = scored.score.rank()[scored.purchased].sum() - n_pos * (n_pos + 1) / 2
    assert u_statistic / (n_pos * n_neg) >= 0.72
    assert scored.score.mean() == pytest.approx(scored.purchased.mean(), abs=0.05)


def test_propensity_does_not_leak_later_events_or_the_purchase(spark, tmp_path):
    paired_events = [event(user="quiet"), event(user="keen")]
    paired_events += [
        event("purchase", "keen", at=1, logged_in_status="true", path="/my-account/")
    ]
    paired_events += [
        event("add_to_cart", "keen", session, 30 * SECOND) for session in (1, 2)
    ]
    data_dir = write_shop(tmp_path, generate_edge_case_events() + paired_events)
    scored = jobs.purchase_propensity(spark, data_dir).toArrow()
    scores = {row[:2]: row[-1] for row in to_sorted_tuples(scored)}
    assert 0 < scores["keen", 1] == scores["quiet", 1] < 1

    key_cols = ["user_pseudo_id", "ga_session_id", "started_at"]
    sessions = to_sorted_tuples(
        run_reference_sql("session_channels", data_dir), *key_cols, "converted"
    )
    assert to_sorted_tuples(scored, *key_cols, "purchased") == [
        row for row in sessions if row[2] >= CUTOFF
    ]


@pytest.mark.parametrize(
    ("earlier", "score"), [([], 0), (["page_view"], 0), (["purchase"], 1)]
)
def test_propensity_falls_back_to_base_rate_without_both_classes(
    spark, tmp_path, earlier, score
):
    # The purchase after the cutoff must not change the label of the earlier session.
    events = [event(name, at=-9 * DAY) for name in earlier] + [
        event("purchase"),
        event(user="b"),
    ]
    assert set(
        to_sorted_tuples(
            jobs.purchase_propensity(spark, write_shop(tmp_path, events)), "score"
        )
    ) == {(score,)}


def test_clusters_are_compact_and_converged(spark, sample):
    sessions = jobs.session_clusters(spark, sample).toPandas()
    points = np.log1p(sessions.iloc[:, 2:8].to_numpy())
    labels = sessions.cluster_id.to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("kinds", [2, 6, 7])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, kinds):
    events = [event(None, "hot", session) for session in range(500)]
    events += [event(session=n) for n in range(1, kinds) for _ in range(n)] + [
        event(user=None)
    ]
    assignments = set(
        to_sorted_tuples(
            jobs.session_clusters(spark, write_shop(tmp_path, events)),
            "page_views",
            "cluster_id",
        )
    )
    assert sorted(views for views, _ in assignments) == list(range(kinds))
    assert {cluster for _, cluster in assignments} == set(range(min(kinds, 6)))


@pytest.mark.parametrize("held_out", [True, False])
def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, sample, odd_shop, held_out
):
    data_dir = sample if held_out else odd_shop
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    columns = ["user_pseudo_id", "event_timestamp", "event_name", "products"]
    for row in (
        run_reference_sql("shop_events", data_dir)
        .select(columns)
        .drop_null()
        .to_pylist()
    ):
        if row["event_name"] in ("view_item", "add_to_cart", "purchase"):
            for sku in {product["sku"] for product in row["products"]} - {None}:
                (train_skus if row["event_timestamp"] < CUTOFF else holdout_skus)[
                    row["user_pseudo_id"]
                ].add(sku)
    users_per_sku = Counter(sku for skus in train_skus.values() for sku in skus)
    popular_skus = sorted(users_per_sku, key=lambda sku: (-users_per_sku[sku], sku))

    recs = jobs.recommend_items(spark, data_dir).toPandas()
    recs_by_user = recs.sort_values("item_rank").groupby("user_pseudo_id")
    assert set(recs_by_user.groups) == set(train_skus)
    hits = baseline_hits = 0
    for user, user_recs in recs_by_user:
        expected_count = min(10, len(users_per_sku) - len(train_skus[user]))
        assert list(user_recs.item_rank) == list(range(1, expected_count + 1))
        assert (
            len(set(user_recs.item_sku) - train_skus[user]) == expected_count
            and user_recs.score.is_monotonic_decreasing
        )
        unseen_skus = (sku for sku in popular_skus if sku not in train_skus[user])
        hits += bool(holdout_skus[user] & set(user_recs.item_sku))
        baseline_hits += bool(holdout_skus[user] & set(islice(unseen_skus, 10)))
    assert hits > 1.25 * baseline_hits or not held_out


def test_forecast_beats_mean_baseline(spark, sample):
    facts = (
        run_reference_sql("session_facts", sample)
        .to_pandas()
        .fillna({"market_id": "(not set)"})
    )
    recent = facts[facts.date.between(date(2026, 2, 19), date(2026, 3, 18))]
    daily_sessions = recent.groupby(["market_id", "date"]).session_id.nunique()
    baseline = daily_sessions.groupby("market_id").sum() / recent.date.nunique()
    forecast = jobs.forecast_daily_sessions(spark, sample).toPandas()
    baseline_error = (
        (forecast.actual_sessions - forecast.market_id.map(baseline).fillna(0))
        .abs()
        .sum()
    )
    assert (
        forecast.actual_sessions - forecast.forecast_sessions
    ).abs().sum() <= 0.8 * baseline_error


def test_forecast_ignores_outliers_gaps_and_future_data(spark, tmp_path):
    def typical_sessions(day: int) -> int:
        return 2 if day % 7 >= 5 else 10

    sessions_by_day = {day: typical_sessions(day) for day in range(-28, 17)} | {
        -3: 90,
        1: 0,
        20: 55,
    }
    events = [
        event(session=n, at=day * DAY)
        for day, count in sessions_by_day.items()
        for n in range(count)
    ]
    events.append(event(user="b", at=21 * DAY, market_id="new"))
    rows = to_sorted_tuples(
        jobs.forecast_daily_sessions(spark, write_shop(tmp_path, events))
    )
    days = [(date_to_micros(row[1]) - START) // DAY for row in rows]
    assert days == list(range(17, 31))
    assert [row[2:] for row in rows] == [
        (sessions_by_day.get(day, 0), pytest.approx(typical_sessions(day)))
        for day in days
    ]


def test_forecast_includes_long_inactive_market(spark, tmp_path):
    events = [event(session=day, at=day * DAY) for day in range(17)]
    events.append(event(user="b", at=-90 * DAY, market_id="old"))
    rows = to_sorted_tuples(
        jobs.forecast_daily_sessions(spark, write_shop(tmp_path, events))
    )
    assert [0 < row[3] < 0.01 for row in rows if row[0] == "old"] == [True] * 14


def test_uplift_adjusts_for_confounder(spark, tmp_path):
    # Email sessions add to cart far more often and prefer Acme, whose true effect is
    # ten percentage points.
    groups = [
        ("email", "acme", 400, 280),
        ("email", "zen", 100, 60),
        (None, "acme", 100, 20),
        (None, "zen", 400, 40),
    ]
    events = []
    for medium, brand, num_sessions, num_cart_adds in groups:
        users = [f"{medium}-{brand}-{n}" for n in range(num_sessions)]
        path = f"/categories/tools/{brand}"
        events += [event(user=user, path=path, traffic=("x", medium)) for user in users]
        events += [event("add_to_cart", user, at=1) for user in users[:num_cart_adds]]
        events += [
            event(user=user, at=2, path="/categories/paint/acme")
            for user in users[:num_cart_adds]
        ]
    result = jobs.page_cart_uplift(spark, write_shop(tmp_path, events))
    estimates = {row.page_label: row for row in result.collect()}
    assert set(estimates) == {"Acme", "Zen", "Tools"}
    assert (estimates["Acme"].cart_rate, estimates["Zen"].cart_rate) == (0.6, 0.2)
    assert (estimates["Acme"].uplift, estimates["Zen"].uplift) == pytest.approx(
        (0.1, -0.1)
    )
    variance = 0.8**2 * (0.7 * 0.3 / 400 + 0.6 * 0.4 / 100) + 0.2**2 * (
        0.2 * 0.8 / 100 + 0.1 * 0.9 / 400
    )
    assert estimates["Acme"].standard_error == pytest.approx(variance**0.5, rel=0.02)
    assert (estimates["Tools"].matched_sessions, estimates["Tools"].uplift) == (0, None)


def test_uplift_recovers_simulated_effects_in_study_data(spark, sample, tmp_path):
    true_effects = {
        "Drills": 0.15,
        "Paint": 0.08,
        "Ladders": -0.06,
        "Belvurn": 0.12,
        "Skeldra": 0.05,
    }
    settings = make_output_settings(tmp_path, events_table="study_events")
    estimates = {
        row.page_label: row
        for row in jobs.page_cart_uplift(spark, sample, settings).collect()
    }
    for label, effect in true_effects.items():
        tolerance = 0.02 + 2 / estimates[label].matched_sessions ** 0.5
        assert estimates[label].uplift == pytest.approx(effect, abs=tolerance)
