"""Directory listing, renames and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only `path`."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path.rstrip("/"))


class HadoopFileSystem:
    """Wraps the Hadoop file system for `location`. Used to manage files, never to process rows."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._session_folders = {}

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if there is no such directory."""
        if not self.is_folder(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def matches(self, pattern: str) -> dict[str, int]:
        """Map the full path of each glob match to its modification time in epoch milliseconds."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in statuses
        }

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, directory: str) -> int:
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def uri(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging directory under `parent`, and delete it with any remaining contents on exit."""
        staging_dir = f"{parent}/staging-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)

    def session_folder(self, parent: str) -> str:
        """Create a directory under `parent` that is deleted when the Spark application ends."""
        session_dir = f"{parent}/session-{uuid.uuid4().hex}"
        self.make_folder(session_dir)
        self._fs.deleteOnExit(self._path(session_dir))
        self._session_folders[session_dir] = self._path(session_dir)
        return session_dir

    def discard(self, session_dir: str) -> None:
        """Delete a session directory early. It must have been created by this instance's `session_folder`."""
        session_path = self._session_folders.pop(session_dir)
        self._fs.delete(session_path, True)
        self._fs.cancelDeleteOnExit(session_path)
