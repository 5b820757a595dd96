"""File system utilities for any storage that Spark can read and write."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from copy import copy
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from ebbline.errors import InvalidInputError, MissingInputError

# Hadoop's default local file system writes a checksum sidecar for each file. It hides any file
# named like a sidecar and rejects files that were edited externally. These options disable
# checksums, including for ViewFs mounts that resolve to a local folder.
WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
}
# Temporary name for an in-progress write; the placeholder takes a UUID.
PENDING_NAME_TEMPLATE = ".{}.pending"


class FileEntry(NamedTuple):
    """A file or folder at a relative ``path``. ``modified_at`` is in nanoseconds since the epoch."""

    path: str
    is_folder: bool
    size: int | None
    modified_at: int | None


class Location:
    """A file or folder accessed through the session's Hadoop file systems and credentials."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for option in (options or {}).items():
            hadoop_conf.set(*option)
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(hadoop_conf)
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, path: str) -> Location:
        child = copy(self)
        child._path = self._new_path(f"{self}/{path}")
        return child

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self._path.toUri().toString()

    @property
    def mounted_path(self) -> str | None:
        """The local path that any process can open, or None if a Hadoop file system is required."""
        scheme, _, path = str(self).partition(":")
        return path if scheme == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def require(self, label: str) -> Location:
        """Return this location, or raise `MissingInputError` naming ``label`` if it doesn't exist."""
        if not self.exists():
            raise MissingInputError(f"{label} not found: {self}")
        return self

    def require_unused(self) -> Location:
        """Return this location, or raise `InvalidInputError` if it already exists."""
        if self.exists():
            raise InvalidInputError(f"{self} already exists")
        return self

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it doesn't exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def entries(self) -> list[FileEntry]:
        """List the files and subfolders in this folder."""
        statuses = self._files.listStatus(self._path)
        return [
            _entry_from_status(status.getPath().getName(), status)
            for status in statuses
        ]

    def entry(self, path: str) -> FileEntry | None:
        """Return the entry at ``path`` relative to this folder, or None if it doesn't exist."""
        child = self / path
        return (
            _entry_from_status(path, self._files.getFileStatus(child._path))
            if child.exists()
            else None
        )

    def read_bytes(self, max_bytes: int = 2**31 - 1) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8")

    def create_folder(self) -> Location:
        """Create this folder, which must not exist yet."""
        self.require_unused()
        self._files.mkdirs(self._path)
        return self

    def create_text(self, text: str) -> None:
        """Write a new text file atomically, so readers never see partial content."""
        pending = copy(self)
        pending._path = self._new_path(self._path.getParent(), new_pending_name())
        stream = self._files.create(pending._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        pending.move_to(self)

    def move_to(self, target: Location) -> None:
        """Move this file to ``target`` on the same file system."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not create {target}")


def _entry_from_status(path: str, status: JavaObject) -> FileEntry:
    return FileEntry(
        path,
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime() * 10**6,
    )


def new_pending_name() -> str:
    """Return a unique temporary name for an in-progress write; see `is_pending`."""
    return PENDING_NAME_TEMPLATE.format(uuid.uuid4().hex)


def is_pending(name: str) -> bool:
    """Return whether ``name`` is one of this library's temporary names for in-progress writes."""
    return re.fullmatch(r"\.[0-9a-f]{32}\.pending", name) is not None


def validate_relative_path(path: str) -> str:
    """Return ``path`` if it is a safe relative path. Paths come from data, so traversal is rejected."""
    if {"", ".", ".."} & set(path.split("/")):
        raise InvalidInputError(f"Not a file name: {path!r}")
    return path
