"""Load the session facts and reports as inputs for downstream jobs.

After the daily refresh they are read from the output directory. A job that runs standalone, or for
a different run date, recomputes them from the events instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from shoptrail.functions.dates import within
from shoptrail.reports.channels import channel_ecommerce
from shoptrail.reports.facts import FACT_COLUMNS, facts_without_items, session_facts
from shoptrail.reports.funnels import funnel_kpis_wide
from shoptrail.reports.pages import page_cart_influence
from shoptrail.settings import REBUILT_FACTS_TABLE
from shoptrail.sources.shop import Shop


def current_facts(shop: Shop) -> DataFrame:
    return _read_or_build_facts(shop, lambda: session_facts(shop.report_events()))


def current_fact_flags(shop: Shop) -> DataFrame:
    """Return the session facts for jobs that do not need item attributes."""
    return _read_or_build_facts(shop, lambda: facts_without_items(shop.report_events()))


def current_wide_funnel(shop: Shop) -> DataFrame:
    return shop.published_or(
        "funnel_kpis_wide", lambda: funnel_kpis_wide(current_facts(shop))
    )


def current_channel_report(shop: Shop) -> DataFrame:
    return shop.published_or(
        "channel_ecommerce",
        lambda: channel_ecommerce(
            shop.report_events(), current_facts(shop), shop.channel_rules()
        ),
    )


def current_page_report(shop: Shop) -> DataFrame:
    return shop.published_or(
        "page_cart_influence",
        lambda: page_cart_influence(
            shop.report_events(), current_facts(shop), shop.taxonomy()
        ),
    )


def get_or_publish_facts(shop: Shop) -> DataFrame:
    """Read the fact table, publishing it first if needed, so that all reports use the same rows."""
    return _read_or_build_facts(
        shop, lambda: shop.publish(REBUILT_FACTS_TABLE, current_facts(shop), "date")
    )


def publish_report(
    shop: Shop, name: str, report: DataFrame, rules: Iterable[str] = ()
) -> DataFrame:
    """Publish a report that depends on the fact table and on the rule tables in ``rules``."""
    return shop.publish(name, report, reads=[shop.settings.facts_table], rules=rules)


def get_or_build_wide_funnel(shop: Shop) -> DataFrame:
    """Read the published wide funnel, even if stale. Build and publish it only if it is missing."""
    table_name = "funnel_kpis_wide"
    if shop.table(table_name).exists():
        return shop.table(table_name).read()
    return publish_report(shop, table_name, funnel_kpis_wide(current_facts(shop)))


def _read_or_build_facts(shop: Shop, build: Callable[[], DataFrame]) -> DataFrame:
    if shop.settings.facts_table == REBUILT_FACTS_TABLE:
        return shop.published_or(REBUILT_FACTS_TABLE, build)
    incremental_facts = shop.table(shop.settings.facts_table).read()
    return incremental_facts.filter(within("date", shop.settings.report_shards)).select(
        *FACT_COLUMNS
    )
