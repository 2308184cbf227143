"""Idempotent appends of delivered lines to the event and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.ingest.parsing import parse_lines, quarantined_lines
from shoptrail.sources.scratch import materialize
from shoptrail.sources.shop import Shop
from shoptrail.sources.tables import Table


def ingest_lines(shop: Shop) -> DataFrame:
    """Parse the export lines and append the invalid ones to the quarantine table."""
    parsed = materialize(parse_lines(shop.export_lines()))
    append_new_lines(shop.table("quarantined_lines"), quarantined_lines(parsed))
    return parsed


def append_new_lines(table: Table, df: DataFrame) -> None:
    """Append the rows whose ``line_id`` is not already in the table."""
    if table.exists():
        # IDs mostly increase across deliveries, so predicate pushdown skips nearly all stored rows.
        min_line_id = df.selectExpr("min(line_id)").first()[0]
        stored_ids = table.read().select("line_id")
        candidate_ids = stored_ids.filter(stored_ids["line_id"] >= min_line_id)
        df = df.join(candidate_ids, "line_id", "left_anti").select(*df.columns)
    table.append(df)
