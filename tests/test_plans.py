"""Test the refresh, loads and backfill for idempotency, failure recovery and invalid input."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail import DateRange, cli
from shoptrail.catalog import get_all_jobs
from shoptrail.extracts.jobs import extract_event_params
from shoptrail.functions.dates import DAY
from shoptrail.ingest.jobs import scan_event_shards
from shoptrail.plans import incremental, jobs
from shoptrail.plans.refresh import (
    DAILY_REFRESH,
    FACTS_STEP,
    FUNNEL_BUILD,
    WIDE_FUNNEL_STEP,
    RunFailed,
    run_steps,
)
from shoptrail.reports import jobs as reports
from shoptrail.session import preferred_config
from shoptrail.settings import ONE_DAY
from shoptrail.sources.shop import Shop
from tests.builders import (
    DAY_1,
    DAY_2,
    HOST,
    make_arrow_table,
    append_input_file,
    event,
    make_export_line,
    make_output_settings,
    write_shop,
)
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples

TWO_DAY_EVENTS = [
    event(path="/saw", traffic=("finder", "cpc")),
    event(user="b", path="/saw"),
    event("add_to_cart", at=DAY, path="/saw?x", skus=[7], traffic=("finder", "cpc")),
]
EVENT_JOBS = sorted(
    get_all_jobs().keys() - {"ingest_export_lines", "stream_ingest_export"}
)
INVALID_CHANNEL_RULES = [("(unclosed", None, "Broken")]


def crash(*_, **__):
    raise OSError("made-up failure")


def test_cli_publishes_all_tables_and_is_idempotent(spark, tmp_path, capsys):
    argv = [
        "refresh_reports",
        "--input",
        write_shop(tmp_path, TWO_DAY_EVENTS),
        "--host",
        HOST,
    ]
    argv += ["--output", str(tmp_path / "published"), "--run-date", "2026-03-04"]
    assert (
        cli.main([*argv, "--tall-first-shard", "2026-03-03", "--save-as", "first"]) == 0
    )
    assert (
        cli.main([*argv, "--tall-first-shard", "2026-03-03", "--save-as", "second"])
        == 0
    )

    shop = Shop(spark, tmp_path, make_output_settings(tmp_path))
    summary = shop.table("first").read()
    assert to_sorted_tuples(summary) == to_sorted_tuples(shop.table("second").read())
    expected = {step.table: DAY_1 for step in DAILY_REFRESH} | {
        "funnel_kpis_tall": DAY_2
    }
    assert dict(to_sorted_tuples(summary, "table_name", "earliest_date")) == expected
    assert "registration_funnel" in capsys.readouterr().out


def test_invalid_regex_fails_refresh_before_any_write(spark, tmp_path, caplog):
    argv = [
        "--input",
        write_shop(tmp_path, TWO_DAY_EVENTS, channel_mapping=INVALID_CHANNEL_RULES),
        "--host",
        HOST,
    ]
    assert (
        cli.main(["refresh_reports", *argv, "--output", str(tmp_path / "published")])
        == 1
    )
    assert "(unclosed" in caplog.text and not (tmp_path / "published").exists()


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_schema_drift_fails_every_event_job_before_any_write(spark, tmp_path, name):
    data_dir = write_shop(tmp_path)
    (file,) = tmp_path.glob("web_events.parquet/*")
    pq.write_table(
        make_arrow_table("web_events", TWO_DAY_EVENTS).drop_columns("device"), file
    )
    with pytest.raises(ValueError, match="web_events.device is missing"):
        get_all_jobs()[name](spark, data_dir, make_output_settings(tmp_path))
    assert not (tmp_path / "published").exists()


def test_event_param_does_not_overwrite_column_with_same_name(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, [event(traffic=("finder", "cpc"), source="banner", Date="x")]
    )
    settings = make_output_settings(
        tmp_path, params={"source": "string", "Date": "string"}
    )
    df = extract_event_params(spark, data_dir, settings)
    expected = {
        "source": "finder",
        "param_source": "banner",
        "date": DAY_1,
        "param_Date": "x",
    }
    assert to_sorted_tuples(df, *expected) == [tuple(expected.values())]


def test_report_is_stale_after_rules_change(spark, tmp_path):
    shop = Shop(
        spark, write_shop(tmp_path, TWO_DAY_EVENTS), make_output_settings(tmp_path)
    )
    reports.channel_ecommerce(spark, shop.data_dir, shop.settings)
    assert shop.is_current("channel_ecommerce")
    append_input_file(tmp_path, "channel_mapping", [("cpc", "finder", "Added")])
    assert shop.is_current("session_facts") and not shop.is_current("channel_ecommerce")


def test_failed_step_skips_only_downstream_steps(spark, tmp_path):
    shop = Shop(
        spark, write_shop(tmp_path, TWO_DAY_EVENTS), make_output_settings(tmp_path)
    )
    with pytest.raises(RunFailed) as exc_info:
        run_steps(shop, [replace(FACTS_STEP, job=crash), *DAILY_REFRESH[1:3]])
    assert list(exc_info.value.outcomes.values()) == ["failed", "skipped", "published"]


def test_resumed_run_rebuilds_only_stale_tables(spark, tmp_path):
    shop = Shop(
        spark, write_shop(tmp_path, TWO_DAY_EVENTS), make_output_settings(tmp_path)
    )
    run_steps(shop, FUNNEL_BUILD)
    append_input_file(tmp_path, "web_events", [event(user="late")])
    with pytest.raises(RunFailed):
        run_steps(shop, [FACTS_STEP, replace(WIDE_FUNNEL_STEP, job=crash)])

    assert list(run_steps(shop, FUNNEL_BUILD, resume=True).values()) == [
        "kept",
        "published",
    ]
    assert to_sorted_tuples(
        shop.table(WIDE_FUNNEL_STEP.table).read().selectExpr("sum(overall_sessions)")
    ) == [(4,)]
    assert list(run_steps(shop, FUNNEL_BUILD, resume=True).values()) == ["kept", "kept"]


def test_interrupted_incremental_load_resumes_and_updates_earlier_dates(
    spark, tmp_path, monkeypatch
):
    data_dir = write_shop(tmp_path, TWO_DAY_EVENTS)

    def load_until(day):
        settings = make_output_settings(
            tmp_path, first_shard=DAY_1, run_date=day + ONE_DAY
        )
        facts_df = jobs.session_facts_incremental(spark, data_dir, settings)
        return to_sorted_tuples(
            facts_df, "date", "session_id", "item_sku", "last_changed_load"
        )

    assert load_until(DAY_1) == [(DAY_1, "a1", None, 1), (DAY_1, "b1", None, 1)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental, "revise_facts", crash)
        load_until(DAY_2)
    expected = [(DAY_1, "a1", "7", 2), (DAY_1, "b1", None, 1), (DAY_2, "a1", "7", 2)]
    assert load_until(DAY_2) == expected
    assert load_until(DAY_2) == expected


def test_late_arriving_shard_is_loaded_and_reported(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, [*TWO_DAY_EVENTS[:2], event(at=2 * DAY, path="/saw")]
    )
    settings = make_output_settings(
        tmp_path, first_shard=DAY_1, run_date=DAY_2 + 2 * ONE_DAY
    )
    jobs.session_facts_incremental(spark, data_dir, settings)
    append_input_file(tmp_path, "web_events", TWO_DAY_EVENTS[2:])
    facts_df = jobs.session_facts_incremental(spark, data_dir, settings)
    assert_same_rows(
        facts_df.drop("last_changed_load"), run_reference_sql("session_facts", data_dir)
    )
    assert to_sorted_tuples(facts_df, "item_sku", "last_changed_load") == [
        (None, 1),
        *[("7", 2)] * 3,
    ]

    expected = run_reference_sql("funnel_kpis_wide", data_dir)
    append_input_file(tmp_path, "web_events", [event(user="not loaded")])
    shop = Shop(
        spark, data_dir, replace(settings, facts_table="session_facts_incremental")
    )
    assert list(run_steps(shop, FUNNEL_BUILD).values()) == ["kept", "published"]
    assert_same_rows(shop.table(WIDE_FUNNEL_STEP.table).read(), expected)


def test_date_sharded_tables_are_cleaned_and_reported(spark, tmp_path):
    purchase = event("purchase", order="T1", value=10.0)
    events_by_shard = {
        "20260302": [purchase, purchase, event(user="b"), event(user="b")],
        "intraday_20260302": [event(user="superseded")],
        "intraday_20260303": [
            event("purchase", at=DAY, order="T2", value=5.0),
            event(user="b"),
        ],
    }
    for shard, events in events_by_shard.items():
        table = make_arrow_table("web_events", events).drop_columns("shard")
        pq.write_table(table, tmp_path / f"events_{shard}.parquet")
    lines = [
        make_export_line(1, event("purchase", order="T1", value=12.0)),
        make_export_line(2, event(None)),
    ]
    data_dir = write_shop(tmp_path, export_lines=lines)
    settings = make_output_settings(tmp_path, events_table="events_*")

    rows = to_sorted_tuples(jobs.clean_export_to_reports(spark, data_dir, settings))
    assert [row for row in rows if row[0][0] in "cs"] == [
        ("channel_ecommerce", DAY_1, 1, 2, 12.0),
        ("channel_ecommerce", DAY_2, 1, 1, 5.0),
        ("clean_events", DAY_1, 2, 1, None),
        ("clean_events", DAY_2, 1, 1, None),
        ("session_facts", DAY_1, 2, 1, None),
        ("session_facts", DAY_2, 1, 1, None),
    ]
    shop = Shop(spark, data_dir, settings)
    assert to_sorted_tuples(shop.table("quarantined_lines").read(), "line_id") == [(2,)]
    assert len(shop.daily_events(DateRange(DAY_1, DAY_2)).inputFiles()) == 1


@pytest.mark.parametrize("own_size, tasks", [(None, 3), ("128m", 1)])
def test_cleaning_job_splits_large_file_unless_max_partition_bytes_is_set(
    spark, tmp_path, monkeypatch, own_size, tasks
):
    session = spark.newSession()
    large_path = str(tmp_path / "large")
    partition_counts = []
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    if own_size:
        session.conf.set("spark.sql.files.maxPartitionBytes", own_size)

    def write_and_scan(_):
        session.range(5_000_000, numPartitions=1).selectExpr(
            "xxhash64(id) n"
        ).write.parquet(large_path)
        partition_ids = session.read.parquet(large_path).selectExpr(
            "spark_partition_id()"
        )
        partition_counts.append(partition_ids.distinct().count())
        crash()

    monkeypatch.setattr(jobs, "publish_clean_events", write_and_scan)
    with pytest.raises(OSError):
        jobs.clean_export_to_reports(
            session, write_shop(tmp_path), make_output_settings(tmp_path)
        )
    assert partition_counts == [tasks]
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) == own_size


def test_erasure_preserves_other_accounts_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    logins = [("shared", account) for account in ("gone", None, "", "stays")] + [
        (None, None)
    ]
    events = [event(user=user) | {"user_id": account} for user, account in logins]
    events += [
        event(user="other", at=DAY),
        event(user="shared") | {"shard": "intraday_20260304"},
    ]
    data_dir = write_shop(
        tmp_path, events, erasure_requests=[("gone",), ("gone",), ("",), (None,)]
    )
    shop = Shop(spark, data_dir, make_output_settings(tmp_path))
    scan_event_shards(spark, data_dir, shop.settings)
    jobs.rebuild_funnel(spark, data_dir, shop.settings)
    original_dirs = shop.table("web_events").folders()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(jobs, "run_steps", crash)
        jobs.erase_accounts(spark, data_dir, shop.settings)

    assert to_sorted_tuples(jobs.erase_accounts(spark, data_dir, shop.settings)) == [
        ("20260302", 1, 2, 2, 2, 1),
        ("20260303", 0, 0, 1, 1, 1),
        ("intraday_20260304", 0, 1, 0, None, None),
    ]
    row_counts = [
        shop.table(name).rows_held()
        for name in ("web_events", FACTS_STEP.table, WIDE_FUNNEL_STEP.table)
    ]
    assert (
        row_counts == [3, 3, 2]
        and original_dirs[1] in shop.table("web_events").folders()
    )


def test_backfill_overwrites_only_target_partitions_and_is_idempotent(spark, tmp_path):
    data_dir = write_shop(tmp_path, TWO_DAY_EVENTS)
    settings = make_output_settings(tmp_path, period=DateRange(DAY_2, DAY_2))
    reports.channel_ecommerce_basic(spark, data_dir, settings)
    first_run, second_run = (
        jobs.backfill_channel_report(spark, data_dir, settings) for _ in range(2)
    )
    expected = [
        (DAY_1, "Other"),
        (DAY_1, "Paid Other"),
        (DAY_1, "Paid Search"),
        (DAY_2, "Paid"),
    ]
    assert to_sorted_tuples(first_run, "date", "channel_group") == expected
    published_df = (
        Shop(spark, data_dir, settings).table("channel_ecommerce_basic").read()
    )
    assert (
        to_sorted_tuples(second_run)
        == to_sorted_tuples(first_run)
        == to_sorted_tuples(published_df)
    )
    (unchanged_file,) = set(first_run.inputFiles()) & set(second_run.inputFiles())
    assert f"date={DAY_1}" in unchanged_file


def test_invalid_draft_rules_fail_backfill_before_any_write(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, TWO_DAY_EVENTS, channel_mapping_draft=INVALID_CHANNEL_RULES
    )
    with pytest.raises(ValueError, match="invalid channel pattern"):
        jobs.backfill_channel_report(spark, data_dir, make_output_settings(tmp_path))
    assert not (tmp_path / "published").exists()


def test_exported_files_are_sorted_by_row_position(spark, odd_shop, tmp_path):
    with preferred_config(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reports.export_ordered_report(spark, odd_shop, make_output_settings(tmp_path))
    files = sorted(Path(tmp_path).rglob("part-*.parquet"))
    positions = [
        n
        for file in files
        for n in pq.ParquetFile(file).read()["row_position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, len(positions) + 1))
