"""Incremental session fact loads that match a full rebuild while reading each shard only once.

A new shard can change rows of other dates, because a session's item attributes are shared across
all its days on the same page. A narrow state table therefore tracks the dates and item attributes
of each session and page.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, aliased_columns, is_in
from shoptrail.operators.events import ITEM_ATTRIBUTES
from shoptrail.operators.joins import null_safe_join
from shoptrail.reports.facts import (
    FACT_KEY,
    PAGE_KEY,
    facts_from_page_days,
    aggregate_page_days,
)
from shoptrail.sources.scratch import materialize
from shoptrail.sources.shop import Shop
from shoptrail.sources.tables import CommitMetadata, Table


def run_incremental_loads(
    shop: Shop, facts: Table, session_pages: Table, ends: Sequence[date]
) -> None:
    """Run one load per end date, covering all available, unloaded daily shards up to that date.

    Late-arriving shards are therefore picked up by the next run.
    """
    available_shards = (
        shop.daily_events(shop.settings.report_shards)
        .select("shard")
        .distinct()
        .collect()
    )
    for end in ends:
        metadata = facts.note()
        eligible_shards = {
            shard for (shard,) in available_shards if shard <= f"{end:%Y%m%d}"
        }
        new_shards = sorted(eligible_shards - set(metadata.get("shards", ())))
        if new_shards or str(end) > metadata.get("through", ""):
            events = shop.report_events().filter(is_in("shard", new_shards))
            apply_load(facts, session_pages, events, new_shards, end)


def apply_load(
    facts: Table,
    session_pages: Table,
    events: DataFrame,
    shards: Sequence[str],
    end: date,
) -> None:
    """Merge the ``events`` of additional ``shards``, older or newer, into ``facts``.

    The facts are written last, and their commit metadata marks the load as complete. Retrying a
    failed load may append duplicates to ``session_pages``, which do not affect max aggregates.
    """
    checkpoint = {"load": 0, "shards": [], "through": "", **facts.note()}
    pages_df = new_pages_df = materialize(aggregate_page_days(events))
    if checkpoint["shards"]:
        is_loaded = is_in("date_format(date, 'yyyyMMdd')", checkpoint["shards"])
        loaded_pages_df = session_pages.read().filter(is_loaded)
        affected_pages_df = null_safe_join(
            loaded_pages_df, new_pages_df.select(*PAGE_KEY), PAGE_KEY, "left_semi"
        )
        pages_df = new_pages_df.unionByName(affected_pages_df, allowMissingColumns=True)
    session_pages.append(new_pages_df.select(*PAGE_KEY, "date", *ITEM_ATTRIBUTES))

    metadata = {
        "load": checkpoint["load"] + 1,
        "shards": sorted([*checkpoint["shards"], *shards]),
        "through": max(checkpoint["through"], str(end)),
    }
    revise_facts(
        facts,
        facts_from_page_days(pages_df),
        metadata,
        last_changed_load=str(metadata["load"]),
    )


def revise_facts(
    facts: Table, updates_df: DataFrame, note: CommitMetadata, **audit_columns: str
) -> None:
    """Upsert ``updates_df`` into ``facts``, keeping the greater of the stored and new values.

    ``updates_df`` has one row per fact key; nulls leave the stored value unchanged. Only new or
    changed rows get the ``audit_columns``, and only their partitions are rewritten.
    """
    if not facts.exists():
        facts.replace(updates_df.withColumns(columns(**audit_columns)), note)
        return
    updates_df = materialize(updates_df)
    value_cols = [name for name in updates_df.columns if name not in FACT_KEY]
    value_struct = f"struct({', '.join(value_cols)})"
    target_df = facts.read(facts.partitions_of(updates_df)).select(
        *FACT_KEY, *aliased_columns(stored=value_struct)
    )
    # A small batch is broadcast here, so unmatched target rows are never shuffled.
    matched_df = null_safe_join(
        target_df, updates_df.select(*FACT_KEY), FACT_KEY, "left_semi"
    )
    changed_df = (
        null_safe_join(updates_df, matched_df, FACT_KEY)
        .withColumns(
            columns(**{name: f"greatest({name}, stored.{name})" for name in value_cols})
        )
        .filter(f"NOT {value_struct} <=> stored")
        .select(*updates_df.columns, *aliased_columns(**audit_columns))
    )
    facts.upsert(materialize(changed_df), FACT_KEY, note)
