"""Publish versioned outputs atomically, so that readers never see a partial write.

Each run writes to a new numbered directory and commits it by writing a manifest last. Readers use
the highest version that has a manifest. A rerun therefore supersedes earlier output without
modifying it, and a failed run leaves the previous version current.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.errors import MissingInputError
from ebbline.session import run_concurrently
from ebbline.sources.files import Location

MANIFEST_FILE = "_published.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)")


@dataclass
class Version:
    """A set of tables published together, with job metadata in ``notes``."""

    spark: SparkSession
    path: str
    number: int
    notes: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict] = field(default_factory=dict)

    def path_of(self, name: str) -> str:
        """Return the path of a table or other file in this version."""
        return f"{self.path}/{name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Add a Parquet table to a version that is being published."""
        rows.write.parquet(self.path_of(name), partitionBy=list(partition_by))
        self.tables[name] = rows.schema.jsonValue()

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with ``schema``, defaulting to the schema recorded at write time."""
        if name not in self.tables:
            raise MissingInputError(f"Table {name} not found in {self.path}")
        schema = schema or StructType.fromJson(self.tables[name])
        return (
            self.spark.read.schema(schema)
            .parquet(self.path_of(name))
            .select(*schema.names)
        )


class VersionStore:
    """The version history of one output. Only one job may write to a directory at a time.

    ``notes`` are added to every version published through this instance. If ``after`` is set,
    versions are committed only once that job has succeeded. The directory listing is cached, so
    later lookups of the latest version take a few existence checks regardless of version count.
    """

    def __init__(self, spark: SparkSession, folder: str, **notes: Any):
        self.spark = spark
        self.folder = folder
        self.notes = notes
        self.after: Future | None = None
        self._known = range(0)

    @property
    def name(self) -> str:
        return self.folder.rstrip("/").rpartition("/")[2]

    def published(self) -> Iterator[Version]:
        """Yield all committed versions, newest first."""
        for number in reversed(self._numbers()):
            if self._record(number).exists():
                yield self.numbered(number)

    def numbered(self, number: int) -> Version:
        """Load the committed version ``number``, raising if it does not exist."""
        manifest = json.loads(self._record(number).require("Version").read_text())
        return Version(self.spark, self.path_of(number), number, **manifest)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.published(), None)

    def current(self) -> Version:
        """Return the latest committed version, raising if there is none."""
        version = self.latest()
        if version is None:
            raise MissingInputError(f"Nothing has been published in {self.folder}")
        return version

    @contextmanager
    def publishing(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without error."""
        number = self._numbers().stop
        version = Version(self.spark, self.path_of(number), number, self.notes | notes)
        yield version
        if self.after:
            self.after.result()
        manifest_json = json.dumps(
            {"notes": version.notes, "tables": version.tables}, default=str
        )
        self._record(number).create_text(manifest_json)

    def path_of(self, number: int) -> str:
        """Return the directory of version ``number``."""
        return f"{self.folder}/v{number:06d}"

    def _record(self, number: int) -> Location:
        return Location(self.spark, f"{self.path_of(number)}/{MANIFEST_FILE}")

    def _numbers(self) -> range:
        """Return the version numbers from the oldest seen to the newest, committed or not."""

        def version_exists(number: int) -> bool:
            return Location(self.spark, self.path_of(number)).exists()

        version_range = self._known
        if not version_range or not version_exists(version_range[-1]):
            names = Location(self.spark, self.folder).names()
            numbers = [
                int(match[1])
                for match in map(_VERSION_NAME_PATTERN.fullmatch, names)
                if match
            ]
            version_range = range(min(numbers, default=1), max(numbers, default=0) + 1)
        while version_range and version_exists(version_range.stop):
            version_range = range(version_range.start, version_range.stop + 1)
        self._known = version_range
        return version_range
