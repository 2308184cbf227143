"""Shared utilities for the trained scoring models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % folds`` equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the maximum valid ``label`` (0 or 1) for each ``doc_id`` in ``docs`` that has one."""
    return (
        labels.filter(F.col("label").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
