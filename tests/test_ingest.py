"""Tests for parsing, merging and cleaning synthetic payloads, many deliberately malformed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest

from shoptrail import EXAMPLE_SHOP
from shoptrail.ingest import jobs, merging, shards
from shoptrail.ingest.parsing import parse_lines
from shoptrail.operators import deletion
from shoptrail.operators.events import filter_events
from shoptrail.operators.joins import dimension_join
from shoptrail.reports.jobs import session_facts
from shoptrail.sources.scratch import materialize
from shoptrail.sources.shop import Shop
from tests.builders import (
    bag,
    append_input_file,
    event,
    make_export_line,
    make_df,
    make_output_settings,
    write_shop,
)
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.odd_shop import generate_edge_case_events

VALID_PAYLOAD = (
    '{"event_date": "20260302", "event_timestamp": 1, "event_name": "scroll"}'
)


def valid_with(fields: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {fields}}}"


PAYLOADS_BY_OUTCOME = {
    "loaded": [
        f" {VALID_PAYLOAD}\n",
        VALID_PAYLOAD.replace("event_name", "event\\u005fname"),
        valid_with(
            '"unknown": [{"items": 5}], "unknown": 1, "Items": 3, "digest": {}, "misfit": 1'
        ),
        valid_with(
            '"user_id": null, "device": null, "items": [null, {"price": 5}, {"price": 1e3}]'
        ),
        valid_with('"event_params": [{"value": {"int_value": -9223372036854775808}}]'),
    ],
    "bad_json": [
        *[
            None,
            "",
            " ",
            "null",
            "42",
            '"text"',
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD.replace('"', "'"),
        ],
        *[
            VALID_PAYLOAD + suffix
            for suffix in (
                " x",
                VALID_PAYLOAD,
                f",{VALID_PAYLOAD}",
                ",",
                "]",
                ', {"digest": ""}]',
            )
        ],
        *map(
            valid_with,
            ['"a": NaN', '"a": 01', '"a": "\\q"', '"a": "\t"', "a: 1", '"a": [1', ""],
        ),
    ],
    "bad_field": [
        "{}",
        *[
            VALID_PAYLOAD.replace('"scroll"', name)
            for name in ("null", "5", "true", "{}", '["a"]')
        ],
        *[
            VALID_PAYLOAD.replace(" 1,", f" {timestamp},")
            for timestamp in ("null", '"1"', "1.0", "1e3", 2**63, '""')
        ],
        *[
            VALID_PAYLOAD.replace('"20260302"', day)
            for day in ('"20260230"', '"2026-03-02"', "20260302")
        ],
        *map(
            valid_with, ['"device": ""', '"device": []', '"items": {}', '"items": [[]]']
        ),
        valid_with('"device": {"web_info": {"hostname": 5}}'),
        valid_with('"items": [{"price": "NaN"}]'),
        valid_with('"items": [{}, {"quantity": 1.5}]'),
        valid_with('"items": [{"item_params": [{"value": {"string_value": false}}]}]'),
    ],
}


def test_parse_lines_assigns_expected_status(spark):
    expected = {
        payload: status
        for status, payloads in PAYLOADS_BY_OUTCOME.items()
        for payload in payloads
    }
    lines = [
        (line_id, "20260302", datetime(2026, 3, 3), payload)
        for line_id, payload in enumerate(expected)
    ]
    parsed_df = parse_lines(make_df(spark, lines, "export_lines"))
    assert dict(to_sorted_tuples(parsed_df, "payload", "status")) == expected


def test_ingest_round_trips_json_events_and_is_idempotent(spark, tmp_path):
    events = generate_edge_case_events(count=150)
    lines = [make_export_line(line_id, row) for line_id, row in enumerate(events)]
    shop = Shop(
        spark, write_shop(tmp_path, export_lines=lines), make_output_settings(tmp_path)
    )
    for _ in range(2):
        jobs.ingest_export_lines(spark, shop.data_dir, shop.settings)

    valid_df = filter_events(
        make_df(spark, events), having=["event_name", "event_timestamp", "event_day"]
    )
    assert_same_rows(shop.table("delivered_events").read().drop("line_id"), valid_df)
    assert (
        shop.table("quarantined_lines").read().count()
        == len(events) - valid_df.count()
        > 0
    )


@pytest.mark.parametrize("job", [jobs.ingest_export_lines, jobs.merge_late_events])
def test_second_batch_preserves_existing_events_and_quarantined_lines(
    spark, tmp_path, job
):
    settings = make_output_settings(tmp_path)
    for line_id in (20, 10):
        lines = [
            make_export_line(line_id, event(at=line_id)),
            make_export_line(line_id + 1, event(None)),
        ]
        batch_dir = write_shop(tmp_path / str(line_id), export_lines=lines)
        job(spark, batch_dir, settings)
    job(spark, batch_dir, settings)

    shop = Shop(spark, batch_dir, settings)
    table_name = (
        "delivered_events" if job is jobs.ingest_export_lines else "merged_events"
    )
    assert to_sorted_tuples(shop.table(table_name).read(), "line_id") == [(10,), (20,)]
    assert to_sorted_tuples(shop.table("quarantined_lines").read(), "line_id") == [
        (11,),
        (21,),
    ]


def test_shard_partitioned_output_is_lossless_and_usable_as_input(
    spark, odd_shop, tmp_path
):
    settings = make_output_settings(tmp_path)
    jobs.scan_event_shards(spark, odd_shop, settings)
    source_shop, partitioned_shop = (
        Shop(spark, data_dir, EXAMPLE_SHOP)
        for data_dir in (odd_shop, settings.output_dir)
    )
    assert_same_rows(partitioned_shop.all_events(), source_shop.all_events())
    assert_same_rows(
        session_facts(spark, partitioned_shop.data_dir),
        run_reference_sql("session_facts", odd_shop),
    )
    assert partitioned_shop.has_shard_folders() and not source_shop.has_shard_folders()
    resolved_df = jobs.resolve_intraday_shards(spark, partitioned_shop.data_dir)
    assert_same_rows(
        resolved_df, run_reference_sql("resolve_intraday_shards", odd_shop)
    )


def test_merge_above_broadcast_threshold_matches_reference_sql(
    spark, odd_shop, monkeypatch
):
    monkeypatch.setattr(
        merging, "dimension_join", partial(dimension_join, max_broadcast_rows=0)
    )
    monkeypatch.setattr(deletion, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        jobs.merge_late_events(spark, odd_shop),
        run_reference_sql("merge_late_events", odd_shop),
    )


def test_merge_is_idempotent_and_ignores_stale_updates(spark, tmp_path):
    existing_events = [
        event(value=1.0),
        event(value=1.0),
        {**event(value=9.0), "shard": "20260301"},
    ]
    lines = [
        make_export_line(1, event(value=2.0), hour=5),
        make_export_line(2, event(value=3.0), hour=4),
    ]
    data_dir = write_shop(tmp_path, existing_events, export_lines=lines)
    settings = make_output_settings(tmp_path)
    initial_df = jobs.merge_late_events(spark, data_dir, settings)
    assert to_sorted_tuples(initial_df, "merge_action", "value") == [
        ("kept", 9.0),
        ("replaced", 2.0),
    ]

    append_input_file(
        tmp_path, "export_lines", [make_export_line(3, event(value=4.0), hour=3)]
    )
    assert (
        jobs.merge_late_events(spark, data_dir, settings).inputFiles()
        == initial_df.inputFiles()
    )

    append_input_file(
        tmp_path, "export_lines", [make_export_line(4, event(value=5.0), hour=5)]
    )
    updated_df = jobs.merge_late_events(spark, data_dir, settings)
    assert to_sorted_tuples(updated_df, "merge_action", "value") == [
        ("kept", 9.0),
        ("replaced", 5.0),
    ]
    (unchanged_file,) = set(updated_df.inputFiles()) & set(initial_df.inputFiles())
    assert "shard=20260301" in unchanged_file


def test_deduplicate_removes_only_exact_duplicates(spark):
    base_event = event(skus=[1, 2])
    variants = [
        {},
        {"items": base_event["items"][::-1]},
        {"items": []},
        {"items": None},
        {"ecommerce": None},
        {"event_params": bag(value=0.0, note='x":-0.0,')},
        {"event_params": bag(value=0.0, note='x":0.0,')},
    ]
    distinct_events = [base_event | variant for variant in variants]
    duplicate_events = [
        row | {"shard": "intraday_20260302"} for row in distinct_events
    ] + distinct_events
    duplicate_events.append(
        base_event
        | {"shard": "20260303", "event_params": bag(value=-0.0, note='x":0.0,')}
    )
    deduplicated_df, _ = shards.deduplicate(
        materialize(make_df(spark, distinct_events + duplicate_events))
    )
    assert_same_rows(deduplicated_df, make_df(spark, distinct_events))
    assert_same_rows(
        shards.deduplicate(materialize(deduplicated_df))[0], deduplicated_df
    )
