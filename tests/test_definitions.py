"""Compare each job with its SQL definition on sample, edge-case, long-session and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail import EXAMPLE_SHOP
from shoptrail.catalog import get_all_jobs, get_jobs_in_area
from shoptrail.definitions import has_sql_definition
from tests.builders import append_input_file, make_output_settings, write_shop
from tests.compare import assert_same_rows, run_reference_sql
from tests.odd_shop import (
    generate_long_sessions,
    generate_edge_case_events,
    write_edge_case_shop,
)

JOBS = get_all_jobs()
JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]
ORDER_SENSITIVE_JOBS = [
    *get_jobs_in_area("journeys"),
    "multi_touch_attribution",
    "stream_cart_abandonment",
]
CASES = [
    *((name, shop) for shop in ("odd", "sample") for name in JOBS_WITH_SQL_DEFINITION),
    *(
        (name, "long")
        for name in ORDER_SENSITIVE_JOBS
        if name in JOBS_WITH_SQL_DEFINITION
    ),
    *((name, "empty") for name in JOBS),
]


@pytest.fixture(scope="module")
def results(request, spark, odd_shop, data_root, tmp_path_factory):
    """Yield a future for each selected test case, keyed by test name.

    The cases run concurrently because a single small job leaves most cores idle.
    """
    data_dirs = {
        "odd": odd_shop,
        "sample": str(data_root / "sf0.001"),
        "long": write_shop(tmp_path_factory.mktemp("long"), generate_long_sessions()),
        "empty": write_shop(
            tmp_path_factory.mktemp("empty"), channel_mapping=[], brand_rules=[]
        ),
    }

    def run_case(name: str, shop: str):
        actual = JOBS[name](spark, data_dirs[shop], EXAMPLE_SHOP).toArrow()
        return actual, (
            run_reference_sql(name, data_dirs[shop])
            if name in JOBS_WITH_SQL_DEFINITION
            else actual.slice(0, 0)
        )

    selected_tests = [
        test for test in request.session.items if test.function is test_job
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(run_case, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "shop"), CASES)
def test_job(request, results, name, shop):
    actual, expected = results[request.node.name].result()
    assert expected.num_rows > 0 or shop == "empty", f"{name} is not exercised"
    assert_same_rows(actual, expected)


def test_downstream_jobs_read_published_tables_instead_of_raw_events(spark, tmp_path):
    data_dir = write_edge_case_shop(tmp_path)
    settings = make_output_settings(tmp_path)
    downstream_jobs = [
        "funnel_cube",
        "weekly_conversion_trend",
        "top_cart_pages",
        "retention_cohorts",
    ]
    downstream_jobs += ["buyer_value_scores", "export_ordered_report"]
    expected = {name: run_reference_sql(name, data_dir) for name in downstream_jobs}
    for name in ("refresh_reports", "unique_transactions", "page_cart_influence_basic"):
        JOBS[name](spark, data_dir, settings)

    append_input_file(tmp_path, "web_events", generate_edge_case_events(seed=8))
    for name in downstream_jobs:
        assert_same_rows(JOBS[name](spark, data_dir, settings), expected[name])
