"""Erase accounts, and anonymous activity from their browsers, from the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.functions.sql import columns, aliased_columns
from shoptrail.operators.deletion import (
    ROW_ADDRESS_COLUMNS,
    with_row_addresses,
    delete_by_address,
)
from shoptrail.operators.joins import dimension_join
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table


def erase_accounts(events: Table, requests: DataFrame) -> dict[str, list[int]]:
    """Delete the rows of each requested ``user_id`` and the anonymous rows from its browsers.

    Rows of other accounts on a shared browser are kept. Only affected shards are rewritten, in one
    atomic commit, so an interrupted run does not lose the account-to-browser mapping. Returns the
    cumulative counts of deleted account rows and anonymous rows per shard.
    """
    event_users = with_row_addresses(events.read()).select(
        *ROW_ADDRESS_COLUMNS, "user_id", "user_pseudo_id"
    )
    account_ids = materialize(
        requests.filter("user_id != ''").select("user_id").distinct()
    )
    account_rows = materialize(
        dimension_join(event_users, account_ids, ["user_id"], "left_semi")
    )
    browser_ids = materialize(account_rows.select("user_pseudo_id").dropna().distinct())
    anonymous_rows = event_users.filter("user_id IS NULL OR user_id = ''")
    linked_anonymous_rows = dimension_join(
        anonymous_rows, browser_ids, ["user_pseudo_id"], "left_semi"
    )
    rows_to_delete = materialize(
        account_rows.unionByName(linked_anonymous_rows).withColumns(
            columns(is_own="user_id != ''")
        )
    )

    totals = {shard or "": [0, 0] for shard in events.partitions()}
    totals |= events.note().get("erased", {})
    count_cols = aliased_columns(
        own="count_if(is_own)", anonymous="count_if(is_own IS NOT TRUE)"
    )
    deletions_by_shard = rows_to_delete.groupBy("shard").agg(*count_cols).collect()
    for shard, *deleted_counts in deletions_by_shard:
        totals[shard] = [
            total + count for total, count in zip(totals[shard], deleted_counts)
        ]
    if affected_shards := [row.shard for row in deletions_by_shard]:
        retained_rows = delete_by_address(events.read(affected_shards), rows_to_delete)
        events.replace_partitions(
            retained_rows, affected_shards, {"erased": totals}, gather=False
        )
    return totals
