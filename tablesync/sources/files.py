"""File system operations missing from the DataFrame API, for any storage that Spark supports."""

import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


def plain_path(uri: str) -> str:
    """Normalize a file URI so that paths from listings and ``_metadata`` compare equal."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def without_globbing(path: str) -> str:
    """Escape characters that Spark readers would interpret as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def qualified(self) -> str:
        return plain_path(self._fs.makeQualified(self._path).toUri().toString())

    def data_files(self) -> dict[str, int]:
        """Recursively map file paths to sizes, excluding the hidden files that Spark skips."""
        return dict(self._walk(self._path, "")) if self.exists() else {}

    def is_empty(self, name: str) -> bool:
        return not self._fs.globStatus(self._pattern(f"{without_globbing(name)}/*"))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, if any."""
        matches = self._fs.globStatus(self._pattern(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read(self, name: str) -> bytes:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        with closing(self._fs.create(self._child(name), True)) as stream:
            stream.write(content)

    def move_once(self, name: str, new_name: str) -> None:
        """Move a file or directory idempotently, tolerating a concurrent move by another caller."""
        source = self._child(name)
        target = self._child(new_name)
        if not self._fs.exists(source) or self._fs.exists(target):
            return
        move_error = None
        try:
            self._fs.mkdirs(target.getParent())
            self._fs.rename(source, target)
        except Py4JJavaError as error:
            move_error = error
        if self._fs.exists(source):
            raise OSError(f"Cannot move {source} to {target}") from move_error

    def move_all(self, renames: Mapping[str, str]) -> None:
        """Call ``move_once`` per entry. Moves are I/O-bound, so large batches run in parallel."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            map_fn = pool.map if len(renames) > 4 * _MAX_CONCURRENT_MOVES else map
            list(map_fn(self.move_once, renames, renames.values()))

    def create_exclusively(self, name: str, file_name: str, content: bytes) -> bool:
        """Atomically create a directory containing one file; return False if it already exists.

        The directory is staged under a temporary name and then renamed. Renaming onto an existing
        directory either fails or nests the staging directory inside it, so exactly one concurrent
        caller succeeds.
        """
        staging_dir = f"_draft-{uuid4().hex}"
        self.write(f"{staging_dir}/{file_name}", content)
        renamed = self._fs.rename(self._child(staging_dir), self._child(name))
        orphan_dir = f"{name}/{staging_dir}" if renamed else staging_dir
        if renamed and not self.exists(orphan_dir):
            return True
        self._fs.delete(self._child(orphan_dir), True)
        return False

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def _pattern(self, pattern: str):
        return self._new_path(f"{without_globbing(self._path.toString())}/{pattern}")

    def _walk(self, path, prefix: str) -> Iterator[tuple[str, int]]:
        statuses = self._fs.listStatus(path)
        for index in range(len(statuses)):
            status = statuses[index]
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self._walk(status.getPath(), f"{prefix}{name}/")
            else:
                yield prefix + name, status.getLen()


class ManagedFolder(Folder):
    """A new, uniquely named directory. The library only deletes directories of this kind."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
