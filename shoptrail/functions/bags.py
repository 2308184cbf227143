"""Lookups in parameter bags: arrays of key/value structs whose value has one slot per data type."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoptrail.functions.sql import quote
from shoptrail.sources.schemas import PARAMS_TYPE

SLOT_TYPES = {"string": "STRING", "int": "BIGINT", "double": "DOUBLE"}


def param(bag: str, key: str, slot: str) -> str:
    """Get ``slot`` from the first entry with ``key``, with no fallback to other slots or entries."""
    return _param_lookup_expr(bag, quote(key), slot)


def has_duplicate_key(bag: str, key: str) -> str:
    """Check whether ``key`` occurs more than once in the bag. The result is never null."""
    return f"coalesce(size({bag}.key) - size(array_remove({bag}.key, {quote(key)})) > 1, false)"


def strict_param(bag: str, key: str, slot: str) -> str:
    """Look up a value like ``param``, but fail the job if the key is duplicated."""
    error_expr = f"raise_error({quote(f'parameter {key} is repeated within one bag')})"
    return f"IF({has_duplicate_key(bag, key)}, {error_expr}, {param(bag, key, slot)})"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``string_param``, ``int_param`` and ``double_param`` (bag, key) as SQL functions."""
    for slot, sql_type in SLOT_TYPES.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {slot}_param(bag {PARAMS_TYPE}, param_key STRING) "
            f"RETURNS {sql_type} RETURN {_param_lookup_expr('bag', 'param_key', slot)}"
        )


def _param_lookup_expr(bag: str, key: str, slot: str) -> str:
    if slot not in SLOT_TYPES:
        raise ValueError(f"unknown slot {slot!r}; choose from {', '.join(SLOT_TYPES)}")
    # Unlike filter() with a lambda, this supports codegen and lets the Parquet scan prune
    # the slots that a job does not read.
    value_expr = (
        f"get({bag}.value.{slot}_value, int(array_position({bag}.key, {key})) - 1)"
    )
    # greatest(..., NULL) does not change the value. Without it, Spark adds null checks on both
    # arrays to every filter on the result, and each check copies its array again.
    return f"greatest({value_expr}, NULL)"
