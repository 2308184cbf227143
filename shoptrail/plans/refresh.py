"""Build the session facts and their reports in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, reduce
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.sql import aliased_columns, quote
from shoptrail.reports import jobs
from shoptrail.reports.facts import (
    FACT_COLUMNS,
    facts_from_stored_page_days,
    aggregate_page_days,
)
from shoptrail.reports.funnels import TALL_MEASURES, tall_from_page_days
from shoptrail.reports.registration import session_totals
from shoptrail.settings import Settings
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.sources.shop import Shop

log = logging.getLogger(__name__)

PUBLISHED = "published"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Step:
    """A pipeline step: its output table, job, primary metric and optional upstream table."""

    table: str
    job: Callable[[SparkSession, str, Settings], DataFrame]
    lead_metric: str
    needs: str | None = None


FACTS_STEP = Step("session_facts", jobs.session_facts, "int(has_purchase)")
WIDE_FUNNEL_STEP = Step(
    "funnel_kpis_wide", jobs.funnel_kpis_wide, "overall_sessions", FACTS_STEP.table
)
TALL_FUNNEL_STEP = Step("funnel_kpis_tall", jobs.funnel_kpis_tall, "sessions")
CHANNELS_STEP = Step(
    "channel_ecommerce", jobs.channel_ecommerce, "users", FACTS_STEP.table
)
REGISTRATION_STEP = Step(
    "registration_funnel", jobs.registration_funnel, "sessions", FACTS_STEP.table
)

FUNNEL_BUILD = (FACTS_STEP, WIDE_FUNNEL_STEP)
DAILY_REFRESH = (
    *FUNNEL_BUILD,
    TALL_FUNNEL_STEP,
    CHANNELS_STEP,
    REGISTRATION_STEP,
    Step(
        "page_cart_influence",
        jobs.page_cart_influence,
        "total_page_views",
        FACTS_STEP.table,
    ),
)


class RunFailed(RuntimeError):
    """Raised when at least one step fails. ``outcomes`` maps each table to its status."""

    def __init__(self, outcomes: dict[str, str]):
        super().__init__(
            ", ".join(f"{table}: {outcome}" for table, outcome in outcomes.items())
        )
        self.outcomes = outcomes


def run_steps(
    shop: Shop, steps: Sequence[Step], resume: bool = False
) -> dict[str, str]:
    """Run each step as soon as its upstream table is ready, and return the outcome per table.

    Independent steps run concurrently. A failed step leaves its table unchanged, skips downstream
    steps and raises ``RunFailed`` once the others finish. With ``resume``, tables completed by an
    earlier attempt of the same run are not rebuilt. Facts maintained by another job are never
    rebuilt. Each step's scratch tables are cleaned up when it ends.
    """
    shop.check_events()
    settings = replace(shop.settings, output_dir=shop.output_dir)

    def run_step(step: Step, upstream: Future[str] | None) -> str:
        if upstream and upstream.result() not in (PUBLISHED, KEPT):
            return SKIPPED
        is_externally_managed = step.table == FACTS_STEP.table != settings.facts_table
        if is_externally_managed or (resume and shop.is_current(step.table)):
            return KEPT
        try:
            with scratch_scope(shop.spark):
                step.job(shop.spark, shop.data_dir, settings)
        except Exception:
            log.exception("building %s failed", step.table)
            return FAILED
        return PUBLISHED

    futures: dict[str, Future[str]] = {}
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in steps:
            upstream = futures[step.needs] if step.needs else None
            run_in_job_group = inheritable_thread_target(shop.spark)(run_step)
            futures[step.table] = pool.submit(run_in_job_group, step, upstream)
    outcomes = {table: future.result() for table, future in futures.items()}
    for table, outcome in outcomes.items():
        log.info("%s: %s", table, outcome)
    if FAILED in outcomes.values():
        raise RunFailed(outcomes)
    return outcomes


def refresh(shop: Shop) -> dict[str, str]:
    """Validate the inputs, run ``DAILY_REFRESH``, and expire the table versions it replaced."""
    shop.check_report_inputs()
    with scratch_scope(shop.spark):
        job_overrides = (
            _jobs_sharing_page_days(shop)
            if shop.settings.facts_table == FACTS_STEP.table
            else {}
        )
        job_overrides |= _jobs_sharing_session_totals(shop)
        steps = [
            replace(step, job=job_overrides.get(step, step.job))
            for step in DAILY_REFRESH
        ]
        outcomes = run_steps(shop, steps, shop.settings.resume)
    for step in DAILY_REFRESH:
        shop.table(step.table).free_replaced(shop.settings.keep_replaced)
    return outcomes


def _jobs_sharing_page_days(shop: Shop) -> dict[Step, Callable]:
    """Return facts and tall funnel jobs that share one materialized ``aggregate_page_days``.

    Each job filters the shared result to its own date range.
    """
    settings = shop.settings
    shards = settings.shards_from(min(settings.first_shard, settings.tall_first_shard))
    get_page_days = _lazy_materialize(
        lambda: aggregate_page_days(shop.shop_events(shards), TALL_MEASURES)
    )

    def get_page_days_since(start_date: date) -> DataFrame:
        return get_page_days().filter(f"date >= DATE'{start_date}'")

    def publish_facts(*_) -> DataFrame:
        pages_df = get_page_days_since(settings.first_shard).select(
            "join_key", *FACT_COLUMNS
        )
        return shop.publish(
            FACTS_STEP.table, facts_from_stored_page_days(pages_df), "date"
        )

    def publish_tall_funnel(*_) -> DataFrame:
        report_df = tall_from_page_days(get_page_days_since(settings.tall_first_shard))
        return shop.publish(TALL_FUNNEL_STEP.table, report_df)

    return {FACTS_STEP: publish_facts, TALL_FUNNEL_STEP: publish_tall_funnel}


def _jobs_sharing_session_totals(shop: Shop) -> dict[Step, Callable]:
    """Return channel and registration jobs that share one materialized ``session_totals``."""
    get_totals = _lazy_materialize(lambda: session_totals(shop.report_events()))
    return {
        CHANNELS_STEP: lambda *args: jobs.channel_ecommerce(*args, get_totals()),
        REGISTRATION_STEP: lambda *args: jobs.registration_funnel(*args, get_totals()),
    }


def _lazy_materialize(build_df: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that materializes the DataFrame on first use.

    The result belongs to the enclosing scratch scope, so it outlives the step that requested it.
    """
    lock, outer_context = Lock(), copy_context()

    @cache
    def materialize_once() -> DataFrame:
        return outer_context.run(materialize, build_df())

    def get_materialized() -> DataFrame:
        with lock:
            return materialize_once()

    return get_materialized


def stored_rows(shop: Shop, table: str) -> DataFrame:
    """Read the current version of a refresh table. The facts resolve to ``settings.facts_table``."""
    return shop.table(
        shop.settings.facts_table if table == FACTS_STEP.table else table
    ).read()


def summarize_stored_tables(shop: Shop, metrics: dict[str, str]) -> DataFrame:
    """Return the current row count, date range and metric total of each table in ``metrics``."""
    summaries = [
        stored_rows(shop, table).agg(
            *aliased_columns(
                table_name=quote(table),
                row_count="count(*)",
                earliest_date="min(date)",
                latest_date="max(date)",
                metric_total=f"coalesce(sum({metric}), 0)",
            )
        )
        for table, metric in metrics.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
