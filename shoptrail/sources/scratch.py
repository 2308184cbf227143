"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import is_local
from shoptrail.sources.files import TemporaryFolder

_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the enclosing ``scratch_scope``, or else the application."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the application, even inside a ``scratch_scope``."""
    return f"{_get_application_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running jobs."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using session ``into`` if given.

    Intended for narrow results that are read multiple times. Downstream reads benefit from column
    pruning, and Spark plans joins using the table's actual size.
    """
    spark = into or rows.sparkSession
    return _write_and_reload(rows, scratch_path(spark, "rows"), spark)


class LoopCheckpointer:
    """Checkpoints each iteration to truncate lineage, retaining only the last two checkpoints."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = scratch_path(spark, "loop")
        self._folders: list[TemporaryFolder] = []

    def advance(self, rows: DataFrame) -> DataFrame:
        self._folders.append(TemporaryFolder(self._spark, self._parent))
        checkpoint_df = _write_and_reload(
            rows, f"{self._folders[-1].path}/rows", self._spark
        )
        if len(self._folders) > 2:
            self._folders.pop(0).remove()
        return checkpoint_df


def _write_and_reload(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(spark, get_checkpoint_dir(spark))
    return _application_folders[app_id]
