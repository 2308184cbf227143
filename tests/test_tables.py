"""Tests for versioned table writes and the scratch directory."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shoptrail.sources.files import Location
from shoptrail.sources.literals import literal_table
from shoptrail.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from shoptrail.sources.tables import Table, register_views, scan_table
from tests.builders import DAY_1, DAY_2
from tests.compare import to_sorted_tuples

INITIAL_ROWS = [(None, "a", 0), (DAY_1, None, 1), (DAY_1, "a", 2), (DAY_2, "a", 3)]


def create_dated_df(spark, *rows):
    return literal_table(spark, rows, "date DATE, key STRING, n INT")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), partition_by="date")
    table.replace(create_dated_df(spark, *INITIAL_ROWS), {"run": 1})
    return table


def test_replace_drops_old_partitions_and_preserves_reader_snapshot(spark, table):
    snapshot_df = table.read()
    table.replace(create_dated_df(spark, (DAY_2, "b", 9)))
    assert to_sorted_tuples(table.read()) == [(DAY_2, "b", 9)]
    assert to_sorted_tuples(snapshot_df) == INITIAL_ROWS


def test_empty_table_preserves_schema(spark, table):
    table.replace(create_dated_df(spark))
    assert (table.read().dtypes, table.read().count()) == (
        create_dated_df(spark).dtypes,
        0,
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().selectExpr(
        "date", "key", "IF(n = 3, raise_error('lost'), n) AS n"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df, {"run": 2})
    assert (to_sorted_tuples(table.read()), table.note()) == (INITIAL_ROWS, {"run": 1})


def test_uncommitted_files_are_never_read(spark, table, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Location, "create_text", lambda *_: None)
        table.append(create_dated_df(spark, (DAY_1, "leftover", 7)))
    table.append(create_dated_df(spark, (DAY_2, "b", 8)))
    assert to_sorted_tuples(table.read()) == [*INITIAL_ROWS, (DAY_2, "b", 8)]
    (orphaned_dir,) = table.unused_folders()
    assert to_sorted_tuples(spark.read.parquet(orphaned_dir), "key") == [("leftover",)]


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, table):
    unaffected_dirs = [
        directory for directory in table.folders() if str(DAY_2) in directory
    ]
    table.upsert(
        create_dated_df(spark, (None, "a", 5), (DAY_1, None, 6)), ["date", "key"]
    )
    assert to_sorted_tuples(table.read()) == [
        (None, "a", 5),
        (DAY_1, None, 6),
        *INITIAL_ROWS[2:],
    ]
    assert set(unaffected_dirs) < set(table.folders())


def test_replace_partitions_with_empty_input_clears_partitions(spark, table):
    table.replace_partitions(create_dated_df(spark), [DAY_1, None])
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS[3:]


def test_compact_merges_appended_directories(spark, table):
    table.append(create_dated_df(spark, (None, "b", 7), (DAY_2, "b", 8)), {"run": 2})
    rows_before = to_sorted_tuples(table.read())
    table.compact()
    assert (to_sorted_tuples(table.read()), table.note(), len(table.folders())) == (
        rows_before,
        {"run": 2},
        3,
    )


def test_appends_share_directory_and_uncommitted_append_is_never_read(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), partition_by="date")
    table.append(create_dated_df(spark, (DAY_1, "a", 1)))
    snapshot_df = table.read()
    with monkeypatch.context() as patch:
        patch.setattr(Location, "create_text", lambda *_: None)
        table.append(create_dated_df(spark, (DAY_1, "leftover", 2)))
    table.append(create_dated_df(spark, (DAY_1, "a", 3), (DAY_2, "a", 4)))
    assert to_sorted_tuples(table.read(), "n") == [(1,), (3,), (4,)]
    assert (to_sorted_tuples(snapshot_df, "n"), len(table.folders())) == ([(1,)], 2)


def test_vacuum_preserves_current_rows_retained_versions_and_external_files(
    spark, table
):
    external_file = Path(table.folders()[0], "notes.txt")
    external_file.write_text("left here by someone else")
    for n in (4, 5):
        snapshot_df = table.read()
        table.replace_partitions(create_dated_df(spark, (DAY_1, "b", n)), [DAY_1])
    table.free_replaced(keep=1)
    assert (table.rows_held(), to_sorted_tuples(snapshot_df, "n")) == (
        4,
        [(0,), (3,), (4,)],
    )
    for _ in range(2):
        table.free_replaced(keep=0)
        assert (table.rows_held(), to_sorted_tuples(table.read(), "n")) == (
            3,
            [(0,), (3,), (5,)],
        )
    assert external_file.exists()


def test_files_from_earlier_run_are_listed_as_unused_but_never_deleted(
    spark, table, tmp_path
):
    copied_table = Table(
        spark, str(shutil.copytree(table.path, tmp_path / "inherited")), "date"
    )
    copied_table.replace(create_dated_df(spark))
    copied_table.free_replaced(keep=0)
    (unused_dir,) = copied_table.unused_folders(keep=0)
    assert (
        spark.read.parquet(unused_dir).count()
        == copied_table.rows_held()
        == len(INITIAL_ROWS)
    )


def test_new_session_queries_registered_views_and_reads_its_own_writes(
    spark, table, tmp_path
):
    session = spark.newSession()
    register_views(session, str(tmp_path))
    assert to_sorted_tuples(session.sql("SELECT * FROM table")) == INITIAL_ROWS
    Table(session, table.path, "date").replace(create_dated_df(session))
    assert session.sql("SELECT date, key, n FROM table").collect() == []


def test_string_partition_values_round_trip(spark, tmp_path):
    shards = ["", "007", "20260301", "a=b/c", "é *[x]{y}%"]
    table = Table(spark, str(tmp_path), partition_by="shard")
    table.replace(
        literal_table(spark, [(shard, 1) for shard in shards], "shard STRING, n INT")
    )
    assert to_sorted_tuples(table.read(), "shard") == [(shard,) for shard in shards]
    assert all(
        to_sorted_tuples(table.read([shard])) == [(shard, 1)] for shard in shards
    )


def test_scan_table_reads_versioned_tables_and_plain_parquet(spark, table):
    assert to_sorted_tuples(scan_table(spark, table.path, "n INT")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(scan_table(spark, table.folders()[0], "n INT")) == [
        (1,),
        (2,),
    ]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    outer_file = write_scratch_file()
    with scratch_scope(spark):
        inner_file = write_scratch_file()
        assert inner_file.exists() and inner_file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
