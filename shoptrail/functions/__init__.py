"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL expression strings, so it works with ``selectExpr``, ``where``,
``F.expr`` and ``spark.sql``. The expressions use only built-in functions, never Python UDFs.

Expressions over the nested events avoid ``BETWEEN`` and ``nullif`` on computed values. Spark adds a
separate projection for those, which prevents nested schema pruning, so the scan reads whole structs.
"""
