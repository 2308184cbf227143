"""Pack input columns into a struct so they cannot collide with an operator's working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_rows(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add ``working_cols`` alongside it."""
    return docs.select(
        F.struct("*").alias("row"),
        *(col.alias(name) for name, col in working_cols.items()),
    )


def pack_rows_with_text(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Like ``pack_rows``, but move ``text`` to a working column and set it to null in the struct."""
    packed_df = pack_rows(docs, text=F.col("text").cast("string"), **working_cols)
    return packed_df.withColumn(
        "row", F.col("row").withField("text", F.lit(None).cast("string"))
    )


def unpack_rows(packed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of ``row``, then ``extra_cols``, which replace fields of the same name."""
    row_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.select("row.*").columns
    }
    return packed_df.select(
        *(row_cols | {name: F.col(name) for name in extra_cols}).values()
    )
