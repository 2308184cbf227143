"""Tests for writing events partitioned by shard and deleting rows without shuffling nested data."""

from __future__ import annotations

from unittest.mock import patch

from shoptrail.operators import deletion
from shoptrail.plans import jobs
from shoptrail.session import preferred_config
from shoptrail.sources.literals import literal_table
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import Table, would_write_small_files
from tests.builders import event, make_output_settings, write_shop
from tests.compare import assert_same_rows, to_sorted_tuples


def test_deleting_many_rows_in_few_blocks_avoids_shuffle(spark, monkeypatch, capsys):
    df = materialize(
        spark.range(0, 10_000, 1, 2).selectExpr("id", "string(id % 2) AS shard")
    )
    delete_condition = "id % 3 = 0 AND id < 9000 OR id BETWEEN 1984 AND 2111"
    addresses_df = materialize(deletion.with_row_addresses(df).filter(delete_condition))
    monkeypatch.setattr(deletion, "MAX_BROADCAST_ROWS", 20)
    remaining_df = deletion.delete_by_address(df, addresses_df.union(addresses_df))
    remaining_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(remaining_df, df.filter(f"NOT ({delete_condition})"))


def test_small_files_are_predicted_only_when_input_files_span_many_partitions(spark):
    layouts_df = spark.range(0, 3_000, 1, 30).selectExpr(
        "id div 30 AS sorted", "id % 100 AS mixed"
    )
    with preferred_config(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        df = materialize(layouts_df)
        assert would_write_small_files(df, "mixed") and not would_write_small_files(
            df, "sorted"
        )
        assert not would_write_small_files(df.filter("mixed < 0"), "mixed")


def test_task_can_write_more_partitions_than_open_file_limit(spark, tmp_path):
    df = spark.range(0, 200, 1, 1).selectExpr("id", "string(id % 40) AS shard")
    table = Table(spark, str(tmp_path / "table"), "shard")
    table.replace(df, gather=False)
    assert_same_rows(table.read(), df)


def test_erasure_writes_clustered_events_without_repartitioning(spark, tmp_path):
    events = [event() | {"user_id": "gone"}, event(at=1), event(user="b")]
    requests_df = literal_table(spark, [("gone",)], "user_id STRING")
    data_dir = write_shop(tmp_path, events)
    settings = make_output_settings(tmp_path)
    with patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        summary_df = jobs.erase_accounts(spark, data_dir, settings, requests_df)
    write_args = [call.args for call in write_spy.call_args_list]
    assert [
        repartition
        for table, _, repartition in write_args
        if table.partition_by == "shard"
    ] == [False] * 2
    assert to_sorted_tuples(
        summary_df, "account_rows", "anonymous_rows", "rows_left"
    ) == [(1, 1, 1)]
