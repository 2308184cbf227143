"""Explicit schemas for the input tables, so reads never depend on schema inference."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

PARAMS_TYPE = (
    "ARRAY<STRUCT<key: STRING, "
    "value: STRUCT<string_value: STRING, int_value: BIGINT, double_value: DOUBLE>>>"
)

# Schema of a raw event as delivered by the exporter.
EVENT_FIELDS = f"""
    event_date STRING,
    event_timestamp BIGINT,
    event_name STRING,
    user_pseudo_id STRING,
    user_id STRING,
    event_params {PARAMS_TYPE},
    device STRUCT<web_info: STRUCT<hostname: STRING>>,
    traffic_source STRUCT<source: STRING, medium: STRING, name: STRING>,
    ecommerce STRUCT<transaction_id: STRING>,
    items ARRAY<STRUCT<item_category: STRING, item_variant: STRING, price: DOUBLE,
                       quantity: BIGINT, item_params: {PARAMS_TYPE}>>
"""

WEB_EVENTS = f"shard STRING, {EVENT_FIELDS}"
EXPORT_LINES = (
    "line_id BIGINT, shard STRING, delivered_at TIMESTAMP_NTZ, payload STRING"
)
ERASURE_REQUESTS = "user_id STRING"
CHANNEL_RULES = "medium_pattern STRING, source_pattern STRING, channel_group STRING"
BRAND_RULES = "rule_order BIGINT, brand_token STRING, brand_label STRING"
PAGE_CATEGORIES = "slug STRING, category_label STRING, master_category STRING"


def find_schema_mismatches(
    expected: DataType, actual: DataType, path: str
) -> Iterator[str]:
    """Yield a message for each missing field or type mismatch. Extra fields are allowed."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}"
            if field.name in actual.names:
                yield from find_schema_mismatches(
                    field.dataType, actual[field.name].dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from find_schema_mismatches(
            expected.elementType, actual.elementType, f"{path}[]"
        )
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
