"""Directory listings and small metadata file I/O on any file system the session's Hadoop client can access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Fully qualified paths of the files and directories that this process created and is allowed to delete.
_made_in_this_run: set[str] = set()


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._file_system = self._root.getFileSystem(self._configuration)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._root).toString()

    def exists(self, name: str | None = None) -> bool:
        """Return whether the directory exists or, if `name` is given, whether it contains that entry."""
        return self._file_system.exists(self._child(name))

    def names(self, subdir: str | None = None) -> list[str]:
        """List the entry names in the directory or a subdirectory. Return an empty list if it does not exist."""
        statuses = (
            self._file_system.listStatus(self._child(subdir))
            if self.exists(subdir)
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def has_subfolder(self) -> bool:
        """Return whether the directory contains a subdirectory."""
        return any(
            status.isDirectory() for status in self._file_system.listStatus(self._root)
        )

    def first_line(self, name: str) -> str | None:
        """Read the first line of an optionally compressed UTF-8 text file. Return None if the file is empty."""
        java_io = self._jvm.java.io
        path = self._child(name)
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._configuration
        ).getCodec(path)
        stream = self._file_system.open(path)
        try:
            reader = java_io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
            return java_io.BufferedReader(reader).readLine()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._child(name)
        ):
            raise FileExistsError(self._child(name).toString())

    def claim(self, name: str) -> None:
        """Mark an entry as created by this run, which allows `reclaim` to delete it."""
        _made_in_this_run.add(f"{self.uri()}/{name}")

    def reclaim(self, name: str) -> bool:
        """Delete an entry only if this run created it, and return whether it was deleted."""
        path = f"{self.uri()}/{name}"
        if path not in _made_in_this_run:
            return False
        _made_in_this_run.remove(path)
        return self._file_system.delete(self._child(name), True)

    def _child(self, name: str | None) -> Any:
        return self._path_class(self._root, name) if name else self._root


class CommitLog:
    """A single-writer log of versioned JSON commits. The latest commit defines the table's current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def numbers(self) -> list[int]:
        """List the commit versions in ascending order."""
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return sorted(int(stem) for stem in stems if stem.isdigit())

    def read(self, version: int) -> Any:
        """Read the content of a commit."""
        return self._folder.read_json(f"{version}.json")

    def latest(self, default: Any) -> tuple[int, Any]:
        """Return the version and content of the latest commit, or `(0, default)` if the log is empty."""
        version = max(self.numbers(), default=0)
        return version, self.read(version) if version else default

    def add(self, version: int, content: Any) -> None:
        """Write a commit. Raise FileExistsError if the version already exists."""
        self._folder.create_json(f"{version}.json", content)
        self._folder.claim(f"{version}.json")

    def reclaim(self, version: int) -> bool:
        """Delete a commit only if this run created it, and return whether it was deleted."""
        return self._folder.reclaim(f"{version}.json")
