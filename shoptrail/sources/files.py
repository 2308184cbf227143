"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def digest(self) -> str:
        """Hash the name, size and modification time of every file under this path.

        Any edit changes the hash, so it can be used for change detection.
        """
        file_iterator = self._files.listFiles(self._path, True)
        file_metadata = []
        while file_iterator.hasNext():
            status = file_iterator.next()
            file_metadata.append(
                (
                    status.getPath().getName(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.path)


class OwnedLocation(Location):
    """A file or directory created by this run. Only such paths may be deleted."""

    def move(self, name: str, path: str) -> None:
        """Move the directory entry ``name`` to ``path``."""
        if not self._files.rename(
            self._path.suffix(f"/{name}"), Location(self._spark, path)._path
        ):
            raise OSError(f"could not move {self.path}/{name} to {path}")

    def remove(self) -> None:
        """Delete the file, or the directory's Parquet output and then the directory if empty."""
        if not self.is_file():
            for name in self.names():
                if name == "_SUCCESS" or (
                    name.startswith("part-") and name.endswith(".parquet")
                ):
                    self._files.delete(self._path.suffix(f"/{name}"), False)
            if self.names():
                return
        self._files.delete(self._path, True)


class TemporaryFolder(Location):
    """A new, randomly named directory that is deleted on application exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/shoptrail-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
