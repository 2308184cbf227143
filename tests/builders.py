"""Builders for nested test events and input directories. All values are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail import EXAMPLE_SHOP, Settings
from shoptrail.functions.dates import micros_to_date, date_to_micros

HOST = EXAMPLE_SHOP.host
SITE = f"https://{HOST}"
DAY_1, DAY_2 = date(2026, 3, 2), date(2026, 3, 3)
START = date_to_micros(DAY_1)

_TEXT = pa.string()
_INT = pa.int64()
_DOUBLE = pa.float64()
_PARAM_VALUE_TYPE = pa.struct(
    {"string_value": _TEXT, "int_value": _INT, "double_value": _DOUBLE}
)
_PARAMS_TYPE = pa.list_(pa.struct({"key": _TEXT, "value": _PARAM_VALUE_TYPE}))
_ITEM_FIELDS = {
    "item_category": _TEXT,
    "item_variant": _TEXT,
    "price": _DOUBLE,
    "quantity": _INT,
}
_CHANNEL_RULE_FIELDS = {
    "medium_pattern": _TEXT,
    "source_pattern": _TEXT,
    "channel_group": _TEXT,
}
SCHEMAS = {
    "web_events": {
        "shard": _TEXT,
        "event_date": _TEXT,
        "event_timestamp": _INT,
        "event_name": _TEXT,
        "user_pseudo_id": _TEXT,
        "user_id": _TEXT,
        "event_params": _PARAMS_TYPE,
        "device": pa.struct({"web_info": pa.struct({"hostname": _TEXT})}),
        "traffic_source": pa.struct({"source": _TEXT, "medium": _TEXT, "name": _TEXT}),
        "ecommerce": pa.struct({"transaction_id": _TEXT}),
        "items": pa.list_(pa.struct({**_ITEM_FIELDS, "item_params": _PARAMS_TYPE})),
    },
    "export_lines": {
        "line_id": _INT,
        "shard": _TEXT,
        "delivered_at": pa.timestamp("us"),
        "payload": _TEXT,
    },
    "erasure_requests": {"user_id": _TEXT},
    "channel_mapping": _CHANNEL_RULE_FIELDS,
    "channel_mapping_draft": _CHANNEL_RULE_FIELDS,
    "brand_rules": {"rule_order": _INT, "brand_token": _TEXT, "brand_label": _TEXT},
    "page_categories": {
        "slug": _TEXT,
        "category_label": _TEXT,
        "master_category": _TEXT,
    },
}

RULE_TABLES = {
    "channel_mapping": [
        ("^cpc$", "finder", "Paid Search"),
        ("cpc", ".*", "Paid Other"),
        ("^organic$", ".*", "Organic Search"),
        ("^email$", ".*", "Email"),
        ("none", "direct", "Direct"),
        ("^unknown$", "^unknown$", "Unassigned"),
    ],
    "channel_mapping_draft": [("cpc", ".*", "Paid"), ("organic|email", "", "Free")],
    "brand_rules": [(2, "zen", "Zen"), (1, "acme", "Acme")],
    "page_categories": [("tools", "Tools", "Hardware"), ("paint", "Paint", "Decor")],
}


def bag(**values) -> list[dict]:
    """Build a key-value parameter list, storing each non-null value in the field for its type."""
    field_by_type = {str: "string_value", int: "int_value", float: "double_value"}
    return [
        {"key": key, "value": {field_by_type[type(value)]: value}}
        for key, value in values.items()
        if value is not None
    ]


def item(sku, **fields) -> dict:
    return {"item_params": bag(item_sku=sku), **fields}


def event(
    name="page_view",
    user="a",
    session=1,
    at=0,
    *,
    path=None,
    skus=(),
    traffic=(None, None, None),
    order=None,
    host=HOST,
    **params,
) -> dict:
    """Build an event ``at`` microseconds after the start of ``DAY_1``, sharded by event date."""
    event_date = f"{micros_to_date(START + at):%Y%m%d}"
    if path is not None:
        params["page_location"] = SITE + path
    return {
        "shard": event_date,
        "event_date": event_date,
        "event_timestamp": START + at,
        "event_name": name,
        "user_pseudo_id": user,
        "event_params": bag(ga_session_id=session, **params),
        "device": {"web_info": {"hostname": host}},
        "traffic_source": dict(zip(["source", "medium", "name"], traffic)),
        "ecommerce": {"transaction_id": order},
        "items": [item(sku) for sku in skus],
    }


def make_export_line(line_id: int, record: dict, hour: int = 0) -> tuple:
    payload = json.dumps(
        {key: value for key, value in record.items() if key != "shard"}
    )
    return line_id, record["shard"], datetime(2026, 4, 1, hour), payload


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], name: str = "web_events"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def append_input_file(
    data_dir: str | Path, name: str, rows: Iterable[dict | tuple]
) -> None:
    """Append one Parquet file to the input table ``name``."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_shop(data_dir: Path, events: Sequence[dict] = (), **tables: Sequence) -> str:
    """Write all input tables. Omitted tables are empty or contain the default rules."""
    rows_by_table = {
        **dict.fromkeys(SCHEMAS, ()),
        "web_events": events,
        **RULE_TABLES,
        **tables,
    }
    for name, rows in rows_by_table.items():
        append_input_file(data_dir, name, rows)
    return str(data_dir)


def make_output_settings(base_dir: Path, **overrides) -> Settings:
    return replace(EXAMPLE_SHOP, output_dir=str(base_dir / "published"), **overrides)
