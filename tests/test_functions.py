"""Tests for scalar SQL expressions on synthetic edge-case values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from shoptrail.functions import bags, dates, text, urls
from shoptrail.functions.sql import quote
from shoptrail.operators.events import extract_params
from tests.builders import bag, event, make_df
from tests.compare import to_sorted_tuples


def evaluate(spark, build_expr, values):
    literals = ["string(NULL)" if value is None else quote(value) for value in values]
    return dict(
        zip(values, spark.range(1).selectExpr(*map(build_expr, literals)).first())
    )


def test_quoted_strings_round_trip_through_sql_parser(spark):
    values = [
        "",
        "it's",
        "a\\b\\",
        "\\%\\_",
        "${spark.master}",
        "two\nlines",
        "é\U0001f600",
    ]
    assert list(evaluate(spark, str, values).values()) == values


def test_parse_day_accepts_only_valid_yyyymmdd_dates(spark):
    invalid_dates = [
        None,
        "",
        "20260230",
        "00000101",
        "2026031",
        "202603011",
        "2026031 ",
        "2026031T",
    ]
    invalid_dates += [
        "2026-3-1",
        " 2026031",
        "2026 301",
        "202603 1",
        "+0260301",
        "２0260301",
    ]
    expected = {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    assert evaluate(spark, dates.parse_day, expected) == expected


def test_utc_day_handles_pre_epoch_timestamps(spark):
    days_df = spark.range(-1, 1).selectExpr(dates.utc_day("id"))
    assert to_sorted_tuples(days_df) == [(date(1969, 12, 31),), (date(1970, 1, 1),)]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("^cpc$", {"cpc": True, "cpc\n": False, None: None}),
        ("^a.b", {"a\rb": True, "a\nb": False}),
        (r"[$]\$\Q$\E$", {"$$$": True, "$$$x": False}),
    ],
)
def test_regex_matching_semantics(spark, pattern, expected):
    assert (
        evaluate(spark, lambda value: text.matches(value, pattern), expected)
        == expected
    )


def test_text_normalization_handles_unicode_whitespace(spark):
    value = "　User \t Info\xa0\n"
    assert evaluate(spark, text.fold, [value]) == {value: "user \t info"}
    assert evaluate(spark, text.fold_and_squeeze, [value]) == {value: "user info"}


def test_page_path(spark):
    expected = {
        "https://h": "",
        "http://h/a/?q#f": "/a/",
        "HTTPS://h/a": "/",
        None: "/",
    }
    expected["app://open?url=https://h/a"] = "/a"
    assert evaluate(spark, urls.page_path, expected) == expected


def test_extract_params_reads_only_requested_type_from_first_matching_entry(spark):
    cases = [None, [], bag(n="7"), bag(n="7") + bag(n=8), [None, *bag(n=1), *bag(n=2)]]
    events_df = make_df(spark, [{"event_params": params} for params in cases])
    extracted_df = extract_params(events_df, {"n": "int"}).select(
        "n", "has_repeated_key"
    )
    assert extracted_df.collect() == [*[(None, False)] * 3, (None, True), (1, True)]


def test_strict_extraction_raises_on_duplicate_key(spark):
    events_df = make_df(spark, [{"event_params": bag(n=1, m=5) + bag(n=2)}])
    assert to_sorted_tuples(
        extract_params(events_df, {"m": "int"}, strict=True), "m"
    ) == [(5,)]
    with pytest.raises(PySparkException, match="parameter n is repeated"):
        extract_params(events_df, {"n": "int"}, strict=True).collect()


def test_param_lookups_are_callable_from_sql(spark):
    bags.register_sql_functions(spark)
    query = """
        SELECT string_param(event_params, 'market_id') AS market,
               int_param(items[0].item_params, 'item_sku') AS sku,
               double_param(event_params, 'missing') AS missing
        FROM {events}"""
    events_df = make_df(spark, [event(market_id="US", skus=[9])])
    assert to_sorted_tuples(spark.sql(query, events=events_df)) == [("US", 9, None)]
