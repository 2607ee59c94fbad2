"""Metadata files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class FileSystem:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def uri_of(self, path: str) -> str:
        """Return the fully qualified URI of a path, for use by other libraries."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a folder."""
        return self._hadoop.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents, unless they exist."""
        self._hadoop.mkdirs(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            return []
        entries = self._hadoop.listStatus(self._path(folder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def empty_files(self, folder: str) -> Iterator[tuple[str, float]]:
        """Recursively yield the path and modification time of each non-hidden zero-byte file."""
        entries = self._hadoop.listStatusIterator(self._path(folder))
        while entries.hasNext():
            entry = entries.next()
            is_folder = entry.isDirectory()
            if (
                not is_folder
                and entry.getLen()
                or entry.getPath().getName().startswith(_HIDDEN_PREFIXES)
            ):
                continue
            path = entry.getPath().toString()
            if is_folder:
                yield from self.empty_files(path)
            else:
                yield path, entry.getModificationTime() / 1000

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def lines(self, path: str) -> Iterator[Iterator[str]]:
        """Open a plain or compressed UTF-8 file and yield a lazy iterator over its lines."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
        codec = codec_factory.getCodec(self._path(path))
        io = self._jvm.java.io
        stream = self._hadoop.open(self._path(path))
        try:
            stream = codec.createInputStream(stream) if codec else stream
            yield iter(
                io.BufferedReader(io.InputStreamReader(stream, "UTF-8")).readLine, None
            )
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Load a small JSON file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Write a new JSON file."""
        self.create(path, json.dumps(content).encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)


class VersionedJsonStore:
    """A small JSON document stored as numbered versions, where the latest version is current.

    Saves are append-only, so a crash at any point leaves a complete version in place.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystem(spark, folder)
        self._folder = folder
        versions = self._files.names_in(folder)
        self._version = int(versions[-1].removesuffix(".json")) if versions else 0
        self.content: dict[str, Any] = (
            self._files.read_json(self._file(0)) if versions else {}
        )

    def save(self, content: dict[str, Any]) -> None:
        """Write the next version. Fails if a concurrent writer has already created it."""
        self._files.create_json(self._file(1), content)
        self._version += 1
        self.content = content

    def _file(self, version_offset: int) -> str:
        return f"{self._folder}/{self._version + version_offset:010d}.json"
