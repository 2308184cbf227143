"""Tests for streaming jobs with out-of-order input, restarts, replayed micro-batches and late events."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.catalog import get_jobs_in_area
from shoptrail.functions.dates import DAY, HOUR, MINUTE
from shoptrail.sources.files import Location
from shoptrail.sources.tables import Table
from shoptrail.streaming import jobs, runner
from tests.builders import (
    START,
    append_input_file,
    event,
    make_export_line,
    make_output_settings,
    write_shop,
)
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.odd_shop import (
    generate_edge_case_events,
    generate_edge_case_export_lines,
    write_edge_case_shop,
)

STREAMING_JOBS = get_jobs_in_area("streaming")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unaffected_by_batch_boundaries_and_crash_recovery(
    spark, tmp_path, monkeypatch, name
):
    events = generate_edge_case_events(seed=11, count=900)
    lines = generate_edge_case_export_lines(events)
    data_dir = write_edge_case_shop(
        tmp_path, web_events=events[::3], export_lines=lines[::3]
    )
    settings = make_output_settings(tmp_path, batch_bytes=1)
    original_create_text = Location.create_text

    def commit_then_crash(self, text):
        original_create_text(self, text)
        if '"batch": 1' in text:
            raise OSError("made-up crash before Spark records the batch")

    append_input_file(tmp_path, "web_events", events[1::3])
    append_input_file(tmp_path, "export_lines", lines[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Location, "create_text", commit_then_crash)
        STREAMING_JOBS[name](spark, data_dir, settings)

    append_input_file(tmp_path, "web_events", events[2::3])
    append_input_file(tmp_path, "export_lines", lines[2::3])
    assert_same_rows(
        STREAMING_JOBS[name](spark, data_dir, settings),
        run_reference_sql(name, data_dir),
    )


@pytest.fixture
def after(spark, tmp_path):
    """Return a function that appends input events, runs a streaming job and returns its sorted rows."""
    data_dir = write_shop(tmp_path)

    def append_and_run(job, *events):
        append_input_file(tmp_path, "web_events", events)
        return to_sorted_tuples(job(spark, data_dir, make_output_settings(tmp_path)))

    return append_and_run


def test_cart_abandonments_are_emitted_marked_recovered_and_retracted(after):
    job = jobs.stream_cart_abandonment
    assert (
        after(job, event("add_to_cart", at=-MINUTE), event("purchase", "b", at=MINUTE))
        == []
    )
    assert after(job, event("purchase", "b", at=5 * DAY)) == [
        ("a", START - MINUTE, None)
    ]
    assert after(job, event("purchase", at=9 * DAY)) == [
        ("a", START - MINUTE, START + 9 * DAY)
    ]
    assert after(job, event("purchase", at=59 * MINUTE)) == []


def test_late_step_merges_two_registration_attempts_across_midnight(after):
    def make_step_event(at, name):
        return event("registration_step", at=at, registration_step=name)

    job = jobs.stream_registration_attempts
    assert (
        len(
            after(
                job,
                make_step_event(-MINUTE, "pageview"),
                make_step_event(HOUR - MINUTE, "user info"),
            )
        )
        == 2
    )
    merged_attempt = ("a", START - MINUTE, START + HOUR - MINUTE, 3, 2)
    assert after(job, make_step_event(29 * MINUTE, "captcha")) == [merged_attempt]


OUT_OF_RANGE_TIMESTAMPS = (-(2**63), -(10**17), START * 1_000, 2**63 - 1)


def test_out_of_range_timestamps_form_separate_attempts_in_any_batch(after):
    job = jobs.stream_registration_attempts
    step_event = event("registration_step")
    after(job, step_event, step_event | {"event_timestamp": OUT_OF_RANGE_TIMESTAMPS[0]})
    attempts = after(
        job,
        *(step_event | {"event_timestamp": ts} for ts in OUT_OF_RANGE_TIMESTAMPS[1:]),
    )
    assert attempts == [
        ("a", ts, ts, 1, 0) for ts in sorted([START, *OUT_OF_RANGE_TIMESTAMPS])
    ]


def test_cart_abandonment_handles_out_of_range_timestamps(after):
    job = jobs.stream_cart_abandonment
    cart_event = event("add_to_cart")
    assert (
        after(job, cart_event | {"event_timestamp": OUT_OF_RANGE_TIMESTAMPS[0]}) == []
    )
    abandonments = after(
        job,
        *(cart_event | {"event_timestamp": ts} for ts in OUT_OF_RANGE_TIMESTAMPS[1:]),
    )
    assert abandonments == [("a", ts, None) for ts in OUT_OF_RANGE_TIMESTAMPS[:-1]]


@pytest.mark.parametrize(
    "name, kind",
    [
        ("stream_registration_attempts", "registration_step"),
        ("stream_cart_abandonment", "add_to_cart"),
        ("stream_session_facts", "page_view"),
    ],
)
def test_late_event_rewrites_only_affected_day_and_user_bucket(
    spark, tmp_path, name, kind
):
    history = [
        event(kind, f"u{n}", at=day * DAY) for n in range(12) for day in range(4)
    ]
    data_dir = write_shop(tmp_path, history)
    settings = make_output_settings(tmp_path, stream_buckets=4)
    files_before = set(STREAMING_JOBS[name](spark, data_dir, settings).inputFiles())
    append_input_file(
        tmp_path, "web_events", [event(kind, "u0", at=MINUTE, market_id="late")]
    )
    files_after = set(STREAMING_JOBS[name](spark, data_dir, settings).inputFiles())
    assert (
        len(files_before) > 8
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    with pytest.raises(ValueError, match="another number of stream buckets"):
        STREAMING_JOBS[name](
            spark, data_dir, make_output_settings(tmp_path, stream_buckets=5)
        )


def test_many_batches_keep_one_directory_per_shard_and_expire_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_APPENDS", 3)
    for n in range(6):
        append_input_file(tmp_path, "export_lines", [make_export_line(n, event(at=n))])
    summary_df = jobs.stream_ingest_export(
        spark, tmp_path, make_output_settings(tmp_path, batch_bytes=1)
    )
    table_path = tmp_path / "published" / "streamed_events"
    assert to_sorted_tuples(summary_df, "stored_events") == [(6,)]
    assert len(Table(spark, str(table_path)).folders()) == 1
    assert len(list(table_path.glob("_versions/*.json"))) == 2
    assert len(list(table_path.rglob("part-*.parquet"))) == 3


def test_stream_without_input_files_publishes_empty_table(spark, tmp_path):
    (tmp_path / "web_events.parquet").mkdir()
    assert (
        jobs.stream_host_monitor(
            spark, tmp_path, make_output_settings(tmp_path)
        ).count()
        == 0
    )
    append_input_file(tmp_path, "web_events", [event()])
    assert (
        jobs.stream_host_monitor(
            spark, tmp_path, make_output_settings(tmp_path)
        ).count()
        == 4
    )
