"""Path handling and small-file I/O for any file system that Spark supports."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.documents import CANONICAL_JSON_OPTIONS
from orderloom.runtime import create_literal_df
from orderloom.session import get_checkpoint_dir

# A local rename overwrites its target, so serialize check-and-rename across this process's threads.
_MOVE_LOCK = threading.Lock()


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the Spark session's Hadoop file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark's file sources report it."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def unique_child(self, prefix: str) -> Location:
        """Return a child path with a random suffix, unique across runs."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    def exists(self) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create the folder and any missing parents, preserving existing contents."""
        self._fs.mkdirs(self._hadoop_path)

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last child matching a glob pattern, or None."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def move_to(self, target: Location) -> bool:
        """Move with a single rename. Return False without moving if ``target`` already exists."""
        with _MOVE_LOCK:
            if not target.exists() and self._fs.rename(
                self._hadoop_path, target._hadoop_path
            ):
                return True
        if not target.exists():
            raise OSError(f"{self.path} could not be moved to {target.path}")
        return False

    def read_bytes(self) -> bytes:
        """Read a small file, such as a manifest, into memory."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. An existing file is never overwritten."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Parse a small JSON document."""
        return json.loads(self.read_bytes())

    def write_json(self, document: Any) -> None:
        """Write a new JSON file, rejecting NaN and infinite values."""
        self.write_bytes(to_canonical_json(document))

    def scan_json(self, schema: str) -> DataFrame:
        """Read this folder's JSON files, returning an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_literal_df(self.spark, schema)
        return self.spark.read.schema(schema).json(self.path, recursiveFileLookup=True)


def to_canonical_json(document: Any) -> bytes:
    """Serialize to single-line JSON with sorted keys, so the output is deterministic."""
    return json.dumps(document, **CANONICAL_JSON_OPTIONS).encode()


class StagingPath:
    """A uniquely named path owned by this run. Only these paths are ever deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent.unique_child(prefix)

    def discard(self) -> None:
        """Recursively delete the staging path."""
        self.location._fs.delete(self.location._hadoop_path, True)


@contextmanager
def fresh_folder(parent: Location, prefix: str) -> Iterator[Location]:
    """Yield a unique output folder and delete it if the block raises."""
    staging = StagingPath(parent, prefix)
    try:
        yield staging.location
    except BaseException:
        staging.discard()
        raise


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique folder shared by all executors. It is kept, as results may still read it."""
    return Location(spark, get_checkpoint_dir(spark)).unique_child(prefix)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[Location]:
    """Yield a folder like ``create_scratch_folder``, but delete it on exit."""
    staging = StagingPath(Location(spark, get_checkpoint_dir(spark)), prefix)
    try:
        yield staging.location
    finally:
        staging.discard()
