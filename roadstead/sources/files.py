"""Read and write marker files and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from roadstead.errors import MissingDatasetError

# Read files in chunks, because bytes are copied several times in transit from the JVM.
_BYTES_PER_READ = 256 * 1024


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._file_system.makeQualified(self._handle).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path without URI escaping, as Spark's writers expect."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._handle)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._handle).getLen()

    def has_content(self) -> bool:
        """Return whether this path is a file or a non-empty directory."""
        return (
            self.exists()
            and self._file_system.listStatusIterator(self._handle).hasNext()
        )

    def require(self) -> str:
        """Return the path, raising ``MissingDatasetError`` if it does not exist."""
        if not self.exists():
            raise MissingDatasetError(f"no dataset at {self.path}")
        return self.path

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._handle) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def create_temporary(self) -> None:
        """Create this directory, which must not exist yet, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._handle)
        self._file_system.deleteOnExit(self._handle)

    def touch(self) -> None:
        """Write an empty marker file. Unlike a JSON document, it cannot be partially written."""
        self._file_system.create(self._handle, True).close()

    def write_json(self, document: Any) -> None:
        """Overwrite this file with ``document`` serialized as JSON."""
        self.write_bytes(json.dumps(document, indent=1, default=str).encode())

    def write_bytes(self, content: bytes) -> None:
        """Overwrite this file with ``content``."""
        self.write_parts([content])

    def write_parts(self, chunks: Iterable[bytes]) -> None:
        """Overwrite this file with ``chunks``, written in order."""
        stream = self._file_system.create(self._handle, True)
        try:
            for chunk in chunks:
                stream.write(chunk)
        finally:
            stream.close()

    def read_json(self) -> Any | None:
        """Parse this file as JSON, returning None if it is missing or invalid (e.g. truncated)."""
        if not self.exists():
            return None
        stream = self._file_system.open(self._handle)
        try:
            return json.loads(
                b"".join(iter(lambda: stream.readNBytes(_BYTES_PER_READ), b""))
            )
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()
