"""Versioned Parquet tables with atomic commits and snapshot reads.

Overwriting a Parquet folder first empties it, so a failed job leaves no table at all. Here every
write goes to a new folder and is committed by creating a small version file that lists the folders
making up the table::

    session_facts/_data/write=<id>/date=2026-03-01/part-00000.parquet
    session_facts/_versions/000000000007.json

For folders that receive appends, the version also lists the files of each append. Files left by a
failed write are not referenced by any version and are never read. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.operators.joins import null_safe_join
from shoptrail.session import preferred_config
from shoptrail.sources.files import Location, OwnedLocation

Partition = date | str | None
CommitMetadata = Mapping[str, Any]

# Spark's folder name for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Write small partitions in parallel instead of coalescing them into a single task.
_WRITE_CONFIG = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
# Tasks keep one file open per partition, up to this limit, to avoid sorting and spilling rows.
_UNSORTED_WRITE_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Skip the shuffle if that produces at most this many times as many files as sorted rows would.
_MAX_FRAGMENTATION = 10

# Session config key for the folder whose tables are registered as views.
_VIEWS_FOLDER_KEY = "shoptrail.viewedFolder"

# Folders and version files that this run created and may therefore delete, keyed by table path.
_created_locations: dict[str, dict[str, OwnedLocation]] = defaultdict(dict)


class Table:
    """A versioned table, optionally partitioned by one date or non-null string column.

    Every write accepts a ``note``: commit metadata that is published atomically with the rows. Jobs
    record their progress there, which is all they need to resume after a restart.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def exists(self) -> bool:
        return bool(self._version_files())

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._latest()["number"]

    def note(self) -> CommitMetadata:
        """Return the latest commit's metadata, or an empty mapping if there are no commits."""
        return self._latest()["note"]

    def folders(self) -> list[str]:
        """Return the Parquet folders of the current version, for readers other than Spark."""
        return [f"{self.path}/_data/{folder}" for folder in self._latest()["folders"]]

    def partitions(self) -> list[str | None]:
        """Return the stored partition values as strings."""
        values = sorted(
            {_parse_partition_value(folder) for folder in self._latest()["folders"]}
            - {""}
        )
        return [None if value == _NULL_PARTITION else value for value in values]

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``rows``. Their count is bounded by the date range."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or of ``partitions``. Later writes do not affect the result."""
        version = self._latest()
        if not version["number"]:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        folders = version["folders"]
        if partitions is not None:
            selected_partitions = _partition_names(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in selected_partitions
            ]
        paths = [
            f"{self.path}/_data/{folder}/{file}"
            for folder in folders
            for appended_files in version.get("appends", {}).get(folder, [[""]])
            for file in appended_files
        ]
        schema = StructType.fromJson(version["schema"])
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/_data")
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_config = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with preferred_config(self.spark, listing_config):
            df = reader.parquet(*paths)
        if any(folder.endswith(_NULL_PARTITION) for folder in folders):
            # Spark reads an empty string partition value back as null. Date columns are unaffected.
            df = df.fillna("", subset=version["partition_by"])
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def replace(
        self, rows: DataFrame, note: CommitMetadata | None = None, gather: bool = True
    ) -> None:
        """Overwrite the table with ``rows``.

        Rows are first shuffled by the partition column to limit the files per partition. Set
        ``gather=False`` if they are already clustered by that column.
        """
        self._commit(self._latest(), self._write(rows, gather), {}, rows.schema, note)

    def append(self, rows: DataFrame, note: CommitMetadata | None = None) -> None:
        """Append ``rows``. All appends to a partition share one folder."""
        self._append(rows, self._latest_alike(), note)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        note: CommitMetadata | None = None,
        gather: bool = True,
    ) -> None:
        """Atomically drop ``partitions``, including those with no new rows, and add ``rows``."""
        latest = self._latest_alike()
        dropped = _partition_names(partitions)
        retained = [
            folder
            for folder in latest["folders"]
            if _parse_partition_value(folder) not in dropped
        ]
        folders = retained + self._write(rows, gather)
        self._commit(latest, folders, latest.get("appends", {}), rows.schema, note)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], note: CommitMetadata | None = None
    ) -> None:
        """Upsert ``rows`` by ``key``, rewriting only the affected partitions.

        The key must determine the partition. ``rows`` is read three times, so materialize it first.
        """
        if not self.exists():
            self.replace(rows, note)
            return
        affected_partitions = self.partitions_of(rows)
        unchanged_df = null_safe_join(
            self.read(affected_partitions), rows.select(*key), key, "left_anti"
        )
        self.replace_partitions(
            unchanged_df.unionByName(rows), affected_partitions, note
        )

    def compact(self, max_fragments: int = 1) -> None:
        """Compact partitions made up of more than ``max_fragments`` writes, keeping rows and metadata."""
        latest = self._latest()
        fragment_counts = Counter()
        for folder in latest["folders"]:
            fragment_counts[_parse_partition_value(folder)] += len(
                latest.get("appends", {}).get(folder, [folder])
            )
        fragmented = {
            partition
            for partition, count in fragment_counts.items()
            if count > max_fragments
        }
        if fragmented:
            df = self.read(fragmented if self.partition_by else None)
            retained = [
                name
                for name in latest["folders"]
                if _parse_partition_value(name) not in fragmented
            ]
            self._append(
                df.hint("rebalance"), latest | {"folders": retained}, latest["note"]
            )

    def free_replaced(self, keep: int = 1) -> None:
        """Delete this run's superseded files, retaining the last ``keep`` superseded versions.

        Files from earlier runs are never deleted; see ``unused_folders``.
        """
        created = _created_locations[self.path]
        referenced = self._needed(keep)
        # Reverse order deletes version files before their data, and partitions before their parent.
        for name in sorted(created.keys() - referenced, reverse=True):
            created[name].remove()
            del created[name]

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List folders not referenced by the current version or the ``keep`` versions before it."""
        referenced, unused = self._needed(keep), []
        for write_folder in Location(self.spark, f"{self.path}/_data").names():
            folders = [f"_data/{write_folder}"]
            if folders[0] in referenced:
                children = Location(
                    self.spark, f"{self.path}/_data/{write_folder}"
                ).names()
                folders = [
                    f"_data/{write_folder}/{name}" for name in children if "=" in name
                ]
            unused += [
                f"{self.path}/{folder}"
                for folder in folders
                if folder not in referenced
            ]
        return unused

    def rows_held(self) -> int:
        """Count the rows in all data files, including those outside the current version."""
        reader = self.spark.read.schema("unread INT").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.path}/_data", pathGlobFilter="*.parquet").count()

    def _needed(self, keep: int) -> set[str]:
        version_files = self._version_files()[-1 - max(0, keep) :]
        folders = {
            folder
            for name in version_files
            for folder in self._version(name)["folders"]
        }
        folders |= {folder.split("/")[0] for folder in folders}
        return {f"_versions/{name}" for name in version_files} | {
            f"_data/{name}" for name in folders
        }

    def _append(
        self, rows: DataFrame, latest: dict, note: CommitMetadata | None
    ) -> None:
        folders = latest["folders"]
        appends = latest.get("appends", {})
        append_folders = {
            _parse_partition_value(folder): folder
            for folder in folders
            if folder in appends
        }
        for new_folder in self._write(rows, gather=True):
            folder = append_folders.get(_parse_partition_value(new_folder), new_folder)
            source = _created_locations[self.path][f"_data/{new_folder}"]
            files = [name for name in source.names() if name.endswith(".parquet")]
            if folder == new_folder:
                folders.append(folder)
            else:
                for file in files:
                    source.move(file, f"{self.path}/_data/{folder}/{file}")
            appends.setdefault(folder, []).append(files)
        self._commit(latest, folders, appends, rows.schema, note)

    def _write(self, rows: DataFrame, gather: bool) -> list[str]:
        """Write ``rows`` to new, uncommitted folders and return their relative paths."""
        write_folder = f"write=w{uuid.uuid4().hex}"
        target, folders = f"{self.path}/_data/{write_folder}", [write_folder]
        if self.partition_by:
            write_partitioned(rows, target, self.partition_by, gather)
            children = Location(self.spark, target).names()
            folders = [f"{write_folder}/{name}" for name in children if "=" in name]
        else:
            rows.write.parquet(target)
        self._remember(f"_data/{folder}" for folder in {write_folder, *folders})
        return folders

    def _commit(
        self,
        latest: dict,
        folders: list[str],
        appends: dict,
        schema: StructType,
        note: CommitMetadata | None,
    ) -> None:
        version = {
            "number": latest["number"] + 1,
            "note": dict(note or {}),
            "partition_by": self.partition_by,
            "folders": folders,
            "appends": {
                folder: appends[folder] for folder in folders if folder in appends
            },
            "schema": schema.jsonValue(),
        }
        version_file = f"_versions/{version['number']:012d}.json"
        Location(self.spark, f"{self.path}/{version_file}").create_text(
            json.dumps(version)
        )
        self._remember([version_file])
        parent, _, view_name = self.path.rpartition("/")
        if self.spark.conf.get(_VIEWS_FOLDER_KEY, None) == parent:
            self.read().createOrReplaceTempView(f"`{view_name}`")

    def _remember(self, created_paths: Iterable[str]) -> None:
        for name in created_paths:
            _created_locations[self.path][name] = OwnedLocation(
                self.spark, f"{self.path}/{name}"
            )

    def _version_files(self) -> list[str]:
        names = Location(self.spark, f"{self.path}/_versions").names()
        return [name for name in names if name.endswith(".json")]

    def _version(self, name: str) -> dict:
        return json.loads(
            Location(self.spark, f"{self.path}/_versions/{name}").read_text()
        )

    def _latest(self) -> dict:
        files = self._version_files()
        return (
            self._version(files[-1])
            if files
            else {"number": 0, "note": {}, "folders": []}
        )

    def _latest_alike(self) -> dict:
        """Return the latest version for an incremental write, checking that its partitioning matches."""
        latest = self._latest()
        if latest["folders"] and latest["partition_by"] != self.partition_by:
            raise ValueError(f"{self.path} is partitioned by {latest['partition_by']}")
        return latest


def write_partitioned(rows: DataFrame, path: str, column: str, gather: bool) -> None:
    """Write Parquet partitioned by ``column``. See ``Table.replace`` for ``gather``."""
    # Rebalancing clusters rows by partition and splits large partitions across tasks.
    output_df = rows.hint("rebalance", column) if gather else rows
    config = _WRITE_CONFIG if gather else _WRITE_CONFIG | _UNSORTED_WRITE_CONFIG
    with preferred_config(rows.sparkSession, config):
        output_df.write.partitionBy(column).parquet(path, compression="zstd")


def would_write_small_files(stored_df: DataFrame, column: str) -> bool:
    """Check whether partitioning by ``column`` without a shuffle would produce many small files.

    Each task writes one file per distinct value it reads. Only ``column`` is scanned to count them.
    """
    task_values = stored_df.selectExpr(
        "spark_partition_id() AS task", f"struct({column}) AS value"
    )
    counts = task_values.distinct().selectExpr(
        "count(*)", "max(task) + 1", "count(DISTINCT value)"
    )
    num_files, num_tasks, num_values = counts.first()
    return num_files > 0 and num_files > _MAX_FRAGMENTATION * (num_tasks + num_values)


def list_published_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    """Return the published tables in an output folder, keyed by name."""
    tables = {
        name: Table(spark, f"{folder}/{name}")
        for name in Location(spark, folder).names()
    }
    return {name: table for name, table in tables.items() if table.exists()}


def register_views(spark: SparkSession, folder: str) -> None:
    """Register the tables in an output folder as temp views. No server or metastore is needed.

    Views refresh whenever this session commits. Register again to see writes from other sessions.
    """
    folder = folder.rstrip("/")
    for name, table in list_published_tables(spark, folder).items():
        table.read().createOrReplaceTempView(f"`{name}`")
    spark.conf.set(_VIEWS_FOLDER_KEY, folder)


def scan_table(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read a published table or plain Parquet, selecting only the columns in ``schema`` if given."""
    table = Table(spark, location)
    if table.exists():
        return (
            table.read().select(*StructType.fromDDL(schema).names)
            if schema
            else table.read()
        )
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2])


def _partition_names(partitions: Iterable[Partition]) -> set[str]:
    return {str(value) if value else _NULL_PARTITION for value in partitions}
