"""File operations for any file system that Spark can access.

PySpark has no file system API, so this is the only module that calls into the JVM directly.
"""

import posixpath
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 32


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def arrow_uri(path: str) -> str:
    """Convert a fully qualified Hadoop path to an Arrow-compatible URI."""
    return quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")


@dataclass(frozen=True)
class WorkFolder:
    """A uniquely named folder owned by this run. The library never deletes any other kind of path."""

    name: str
    path: str
    discard: Callable[[], object]


class Storage:
    """Wraps the Hadoop file system for ``folder``, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def work_folder(self, parent: str, prefix: str = "") -> WorkFolder:
        """Generate a unique folder path under ``parent`` for files that may need to be discarded."""
        name = prefix + uuid4().hex
        path = f"{parent}/{name}"
        return WorkFolder(
            name, path, discard=lambda: self._files.delete(self._path(path), True)
        )

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under ``folder`` that match a glob pattern, sorted and relative to ``folder``."""
        folder = self.qualified(folder).rstrip("/")
        matches = self._files.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        return sorted(self._names(matches, folder)) if matches else []

    def files_in(self, folder: str, *, recursive: bool = False) -> Iterator[str]:
        """Yield the absolute paths of a folder's files in sorted order, or nothing if it does not exist."""
        if self.exists(folder):
            yield from self._walk(self.qualified(folder).rstrip("/"), recursive)

    def usage(self, folder: str) -> tuple[int, int]:
        """Return a folder's recursive file count (excluding its ``_SUCCESS`` marker) and size in bytes."""
        summary = self._files.getContentSummary(self._path(folder))
        return (
            summary.getFileCount() - self.exists(f"{folder}/_SUCCESS"),
            summary.getLength(),
        )

    def _walk(self, folder: str, recursive: bool) -> Iterator[str]:
        entries = self._files.listStatus(self._path(folder))
        for name, is_folder in sorted(
            zip(
                self._names(entries, folder), (entry.isDirectory() for entry in entries)
            )
        ):
            if not is_folder:
                yield f"{folder}/{name}"
            elif recursive:
                yield from self._walk(f"{folder}/{name}", recursive)

    @cached_property
    def _paths_as_text(self) -> Callable:
        """A function that serializes a listing as "{path,path}", avoiding several Py4J calls per array element."""
        to_paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths
        to_string = self._java_class("org.apache.commons.lang3.ArrayUtils").toString
        return lambda entries: to_string(to_paths(entries))

    def _names(self, entries, folder: str) -> list[str]:
        return f",{self._paths_as_text(entries)[1:-1]}".split(f",{folder}/")[1:]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> None:
        """Write a new file atomically. Raises FileExistsError if it already exists."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder. Raises FileExistsError if the destination already exists."""
        target = self._path(destination)
        if self._files.exists(target):
            raise FileExistsError(destination)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path(source), target):
            raise OSError(f"could not move {source} to {destination}")

    def move_all(self, destinations: Mapping[str, str]) -> None:
        """Move files to their destinations concurrently, since object stores implement a rename as a copy."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, destinations.keys(), destinations.values()))
