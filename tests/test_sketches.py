"""Compare sketch estimates with exact results on edge-case data and data that exceeds sketch capacity."""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import combinations
from random import Random

import pandas as pd
import pytest

from shoptrail.functions.dates import DAY, SECOND
from shoptrail.reports.funnels import TALL_SEGMENTS
from shoptrail.sketches import jobs
from tests.builders import event, write_shop
from tests.compare import run_reference_sql, to_sorted_tuples


@pytest.fixture(scope="module", params=["odd", "crowded"])
def data_dir(request, odd_shop, tmp_path_factory) -> str:
    if request.param == "odd":
        return odd_shop
    rng = Random(3)

    def make_page_view(index: int) -> dict:
        page_id = index if rng.random() < 0.5 else int(rng.paretovariate(0.6))
        path = f"/categories/{rng.choice(['tools', 'paint', 'unlisted'])}/{page_id}"
        time_offset = rng.randrange(3 * DAY // SECOND) * SECOND
        return event(user=f"u{rng.randrange(60_000)}", at=time_offset, path=path)

    return write_shop(
        tmp_path_factory.mktemp("crowded"), [make_page_view(n) for n in range(90_000)]
    )


@pytest.fixture(scope="module")
def events(data_dir) -> pd.DataFrame:
    flat_events = run_reference_sql("shop_events", data_dir).drop_columns(
        ["event_params", "items", "products"]
    )
    return flat_events.to_pandas()


def approx_count(exact: int, of: int | None = None):
    return pytest.approx(exact, abs=max(2, 0.05 * (of or exact)) if of or exact else 0)


def test_approx_funnel_users_within_tolerance(spark, data_dir):
    facts = (
        run_reference_sql("session_facts", data_dir)
        .to_pandas()
        .dropna(subset="user_pseudo_id")
    )
    period_start_fns = {
        "day": lambda day: day,
        "week": lambda day: day - timedelta(day.weekday()),
        "month": lambda day: day.replace(day=1),
        "all": lambda day: "",
    }
    expected = {}
    for segment, flag_col in TALL_SEGMENTS.items():
        for period, get_period_start in period_start_fns.items():
            for period_start, sessions in facts[facts[flag_col]].groupby(
                facts["date"].map(get_period_start)
            ):
                stages = (
                    sessions,
                    sessions[sessions.has_atc],
                    sessions[sessions.has_purchase],
                )
                user_counts = [
                    approx_count(stage.user_pseudo_id.nunique()) for stage in stages
                ]
                expected[period, period_start or None, segment] = (
                    len(sessions),
                    *user_counts,
                )
    assert {
        row[:3]: row[3:]
        for row in to_sorted_tuples(jobs.approx_funnel_users(spark, data_dir))
    } == expected


def test_approx_session_quantiles_within_rank_error(spark, data_dir, events):
    timestamped_events = events.dropna(subset="event_timestamp").assign(
        buys=events.event_name == "purchase"
    )
    sessions = timestamped_events.groupby(["user_pseudo_id", "ga_session_id"]).agg(
        start=("event_timestamp", "min"),
        end=("event_timestamp", "max"),
        converted=("buys", "any"),
        events=("buys", "size"),
    )
    sessions["seconds"] = (sessions.end - sessions.start) / SECOND
    month = pd.to_datetime(sessions.start, unit="us").dt.date.map(
        lambda day: day.replace(day=1)
    )
    groups = sessions.groupby([month, "converted"])

    result = jobs.approx_session_quantiles(spark, data_dir).collect()
    assert len(result) == 2 * len(groups)
    for row in result:
        values = sorted(
            groups.get_group((row.report_month, row.converted))[row.measure]
        )
        count = len(values)
        assert (row.sessions, row.max_value) == (count, values[-1])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_heavy_urls_within_tolerance(spark, data_dir, events):
    views = events[events.is_view.eq(True)].dropna(subset="page_location")
    result = jobs.approx_heavy_urls(spark, data_dir).collect()
    for month, month_views in views.groupby(
        views.shard_day.map(lambda day: day.replace(day=1))
    ):
        shares = month_views.page_location.value_counts(normalize=True)
        heavy_hitters = [row for row in result if row.report_month == month]
        heavy_urls = {row.page_location for row in heavy_hitters}
        assert (
            set(shares.index[shares >= 0.005])
            <= heavy_urls
            <= set(shares.index[shares >= 0.004])
        )
        for row in heavy_hitters:
            assert row.month_views == len(month_views)
            assert (
                abs(row.estimated_views / len(month_views) - shares[row.page_location])
                <= 0.001
            )


def test_approx_audience_overlap_within_tolerance(spark, data_dir, events):
    views = events[events.is_view.eq(True)].dropna(subset="user_pseudo_id")
    slugs = views.page_location.str.extract("/categories/([^/]+)/")[0]
    audiences = {
        slug: set(views.user_pseudo_id[slugs == slug]) for slug in ("paint", "tools")
    }
    assert to_sorted_tuples(jobs.approx_audience_overlap(spark, data_dir)) == [
        (
            slug_a,
            slug_b,
            approx_count(len(a)),
            approx_count(len(b)),
            approx_count(len(a & b), of=len(a | b)),
        )
        for (slug_a, a), (slug_b, b) in combinations(audiences.items(), 2)
    ]
