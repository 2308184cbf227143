"""Strict parsing of export lines, each of which should be one event as a JSON object.

Spark's JSON parser is lenient: it ignores trailing content after an object and coerces any value to
a string. Both would let malformed records into the event table, so both are checked here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from shoptrail.functions.dates import parse_day
from shoptrail.functions.sql import columns
from shoptrail.functions.text import matches
from shoptrail.sources import schemas

LINE_COLUMNS = ("line_id", "shard", "delivered_at", "payload")
IS_LOADED = "status = 'loaded'"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'misfit')"
)

# Accepted variant types for each target type that Spark's JSON parser does not validate itself.
_COMPATIBLE_TYPE_PATTERNS = {
    "string": "^(VOID|STRING)",
    "double": "^(VOID|BIGINT|DECIMAL|DOUBLE)",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, if it is valid, its parsed ``event`` struct.

    The status is bad_json unless the payload is exactly one JSON object. It is bad_field if a known
    field has the wrong type at any depth, or the event name, timestamp or a valid date is missing.
    """
    event_schema = StructType.fromDDL(schemas.EVENT_FIELDS)
    raw_schema = _with_variant_leaves(event_schema).add("misfit", "string")
    # A variant stores JSON null as a value; the casts convert it to SQL NULL so it counts as missing.
    required_fields = [
        "string(raw.event_name)",
        "raw.event_timestamp",
        parse_day("string(raw.event_date)"),
    ]
    is_valid = " AND ".join(
        [
            "raw.misfit IS NULL",
            _conforms_to_type("raw", event_schema),
            *(f"{field} IS NOT NULL" for field in required_fields),
        ]
    )
    status_expr = f"IF({_is_single_json_object('payload')}, IF({is_valid}, 'loaded', 'bad_field'), 'bad_json')"
    fields = ", ".join(f"raw.{name}" for name in event_schema.names)
    event_expr = f"IF({IS_LOADED}, try_cast(struct({fields}) AS {event_schema.simpleString()}), NULL)"
    raw_expr = (
        f"from_json(payload, '{raw_schema.simpleString()}', {_STRICT_JSON_OPTIONS})"
    )
    return (
        lines.withColumns(columns(raw=raw_expr))
        .withColumns(columns(status=status_expr))
        .withColumns(columns(event=event_expr))
        .drop("raw")
    )


def select_loaded_events(parsed: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the valid lines in the event table's schema, followed by ``lineage_cols``."""
    return parsed.filter(IS_LOADED).selectExpr("shard", "event.*", *lineage_cols)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their original columns and status."""
    return parsed.filter(f"NOT {IS_LOADED}").select(*LINE_COLUMNS, "status")


def _is_single_json_object(payload: str) -> str:
    # Parse the payload as an array element followed by a sentinel containing the payload's digest.
    # The sentinel is at index 1 only if the payload is exactly one JSON value.
    json_array = f"""concat('[', {payload}, ',{{"digest":"', md5({payload}), '"}}]')"""
    elements = f"from_json({json_array}, 'ARRAY<STRUCT<digest: STRING>>', {_STRICT_JSON_OPTIONS})"
    starts_with_brace = matches(payload, r"^\s*\{")
    return f"{starts_with_brace} AND get({elements}, 1).digest = md5({payload})"


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_variant_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return (
        VariantType()
        if data_type.typeName() in _COMPATIBLE_TYPE_PATTERNS
        else data_type
    )


def _conforms_to_type(value: str, data_type: DataType) -> str:
    """Check whether every variant leaf of ``value`` matches its expected type in ``data_type``."""
    if isinstance(data_type, StructType):
        return " AND ".join(
            _conforms_to_type(f"{value}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_check = _conforms_to_type("element", data_type.elementType)
        return f"coalesce(forall({value}, element -> {element_check}), true)"
    type_pattern = _COMPATIBLE_TYPE_PATTERNS.get(data_type.typeName())
    actual_type = f"schema_of_variant({value})"
    return (
        f"coalesce({matches(actual_type, type_pattern)}, true)"
        if type_pattern
        else "true"
    )
