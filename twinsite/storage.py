"""Directory-level access to any file system that Spark supports (HDFS, object stores, local disks).

This module handles only paths and small metadata records. Rows are always read and written by Spark.
"""

from __future__ import annotations

import copy
import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from twinsite.errors import ConcurrentChange

# One client per file system, cached in the innermost run scope or, outside any scope, application-wide.
_APPLICATION_CLIENTS: dict[tuple, Any] = {}
_clients: ContextVar[dict[tuple, Any]] = ContextVar(
    "storage clients", default=_APPLICATION_CLIENTS
)
_CONNECTION_LOCK = Lock()


@contextmanager
def run_scope() -> Iterator[None]:
    """Scope storage clients to a job. On exit, close them and delete the job's temporary directories.

    The job's return values must not depend on those resources. Hadoop's FileSystem cache is bypassed.
    """
    scoped_clients: dict[tuple, Any] = {}
    token = _clients.set(scoped_clients)
    try:
        yield
    finally:
        _clients.reset(token)
        for client in scoped_clients.values():
            client.close()


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


class StoragePath:
    """A path bound to its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._text = str(path)
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._parse(self._text)
        self._spark = spark
        uri = self._path.toUri()
        self._system = spark.sparkContext, uri.getScheme(), uri.getAuthority()

    @property
    def _fs(self) -> Any:
        clients = _clients.get()
        with _CONNECTION_LOCK:
            if self._system not in clients:
                fs_class = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileSystem")
                hadoop_conf = self._spark._jsc.hadoopConfiguration()
                qualified_uri = self._path.makeQualified(
                    fs_class.getDefaultUri(hadoop_conf), self._parse("/")
                ).toUri()
                clients[self._system] = fs_class.newInstance(qualified_uri, hadoop_conf)
        return clients[self._system]

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child._text = f"{self._text.rstrip('/')}/{name}"
        child._path = self._parse(child._text)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def entries(self) -> Iterator[Entry]:
        """Yield directory entries lazily so that a caller can stop at the first match."""
        if not self.exists():
            return
        listing = self._fs.listStatusIterator(self._path)
        while listing.hasNext():
            status = listing.next()
            yield Entry(status.getPath().getName(), status.isDirectory())

    def count_matches(self, pattern: str) -> int:
        """Count the entries below this directory that match a Hadoop glob."""
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self._text.rstrip("/"))
        return len(self._fs.globStatus(self._parse(f"{escaped_path}/{pattern}")) or ())

    def identity(self) -> tuple[str, ...]:
        """Return the canonical location as a file system identifier followed by the path segments.

        Schemes, default ports, duplicate slashes, ``..``, mount tables and symlinks are all resolved, so one
        path is inside another if and only if its identity starts with the other's.
        """
        existing_path = self._fs.makeQualified(self._path)
        missing_segments = []
        while not existing_path.isRoot() and not self._fs.exists(existing_path):
            missing_segments.insert(0, existing_path.getName())
            existing_path = existing_path.getParent()
        resolved_path = self._fs.resolvePath(existing_path)
        uri = resolved_path.toUri()
        location = "/".join([uri.getPath(), *missing_segments])
        if uri.getScheme() == "file":
            location = os.path.realpath(location)
        service_name = StoragePath(
            self._spark, resolved_path.toString()
        )._fs.getCanonicalServiceName()
        fs_id = (
            service_name or f"{uri.getScheme()}://{uri.getAuthority() or ''}".lower()
        )
        return (fs_id, *filter(None, location.split("/")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, destination: StoragePath) -> None:
        """Rename this file or directory; raise if the destination already exists."""
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise ConcurrentChange(f"could not move {self} to {destination}")

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically; raise if it already exists."""
        temp_file = self / f"../.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


class ManagedFolders:
    """Creates and cleans up uniquely named directories. This is the only place in the library that deletes anything.

    An instance deletes only the directories it created, so no argument, setting or stored record can
    cause it to delete user data.
    """

    def __init__(self, parent: StoragePath) -> None:
        self._parent = parent
        self._made: dict[str, StoragePath] = {}

    def make(self, prefix: str, *, temporary: bool = False) -> str:
        """Create a directory and return its path. If temporary, it is deleted when the run scope or application exits."""
        folder = self._parent / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        if temporary:
            folder._fs.deleteOnExit(folder._path)
        self._made[str(folder)] = folder
        return str(folder)

    def release(self, path: str) -> None:
        """Delete the directory if this instance created it; ignore any other path."""
        folder = self._made.pop(path, None)
        if folder is not None:
            folder._fs.delete(folder._path, True)


class CommitLog:
    """An append-only log of small JSON records, each stored in a sequentially numbered file.

    A record is appended with a single rename, which is the commit point for the change it describes.
    """

    def __init__(self, folder: StoragePath) -> None:
        self._folder = folder
        self._length = 0

    def last(self) -> dict[str, Any] | None:
        self._catch_up()
        return self._read(self._length) if self._length else None

    def records(self) -> list[dict[str, Any]]:
        self._catch_up()
        return [
            self._read(sequence_number)
            for sequence_number in range(1, self._length + 1)
        ]

    def append(self, record: dict[str, Any]) -> None:
        """Append a record after the last one this instance has seen; raise if another writer committed first."""
        self._file(self._length + 1).create_text(json.dumps(record) + "\n")
        self._length += 1

    def _catch_up(self) -> None:
        # Sequence numbers are contiguous, so a galloping search finds the end without listing a long log.
        stride = 1
        while stride:
            if self._file(self._length + stride).exists():
                self._length += stride
                stride *= 2
            else:
                stride //= 2

    def _read(self, sequence_number: int) -> dict[str, Any]:
        return json.loads(self._file(sequence_number).read_text())

    def _file(self, sequence_number: int) -> StoragePath:
        return self._folder / f"{sequence_number:010d}.json"
