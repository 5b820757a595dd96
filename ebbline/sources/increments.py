"""Incremental tables, in which each version writes only its appended or changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ebbline.operators.ranking import get_latest_rows
from ebbline.sources.versions import Version, VersionStore

CHANGES_PER_SNAPSHOT = 16
PARTS_PER_MERGE = 16


class TablePart(NamedTuple):
    """A ``table`` stored in one ``version``; ``spans`` is the number of versions whose rows it holds."""

    version: int
    table: str
    spans: int


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of the rows appended by all versions, with tiered compaction.

    Each version records the parts that make up the table. Whenever ``parts_per_merge`` parts span
    the same number of versions, they are compacted into one. This keeps both the part count and
    the write amplification logarithmic in the number of versions.
    """

    versions: VersionStore
    name: str
    schema: StructType
    parts_per_merge: int = PARTS_PER_MERGE

    def append(self, version: Version, rows: DataFrame) -> None:
        """Append ``rows``, which are also readable as the table ``name`` of ``version``."""
        version.write(self.name, rows.to(self.schema))
        parts = [*self._parts(), TablePart(version.number, self.name, 1)]
        merge_factor = self.parts_per_merge
        while (
            len(parts) >= merge_factor and parts[-merge_factor].spans == parts[-1].spans
        ):
            spans = merge_factor * parts[-1].spans
            merged_part = TablePart(version.number, f"{self.name}_last_{spans}", spans)
            version.write(merged_part.table, self._read(parts[-merge_factor:]))
            parts[-merge_factor:] = [merged_part]
        version.notes[f"{self.name}_parts"] = parts

    def read(self) -> DataFrame:
        """Read all rows as of the latest version."""
        return self._read(self._parts())

    def _parts(self) -> list[TablePart]:
        unlisted_parts = []
        for version in self.versions.published():
            if listed_parts := version.notes.get(f"{self.name}_parts"):
                return [*map(TablePart._make, listed_parts), *unlisted_parts]
            if self.name in version.tables:
                unlisted_parts.insert(0, TablePart(version.number, self.name, 1))
        return unlisted_parts

    def _read(self, parts: list[TablePart]) -> DataFrame:
        paths = [
            f"{self.versions.path_of(part.version)}/{part.table}" for part in parts
        ]
        return self.versions.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as per-version deltas and periodic snapshots.

    If ``sorted_by`` is set, each snapshot file is sorted by that column to enable data skipping.
    """

    versions: VersionStore
    name: str
    schema: StructType
    keys: Sequence[str]
    sorted_by: str | None = None
    changes_per_snapshot: int = CHANGES_PER_SNAPSHOT

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def replace(self, version: Version, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` by writing a new snapshot."""
        rows = rows.sortWithinPartitions(self.sorted_by) if self.sorted_by else rows
        version.write(self.name, rows.to(self.schema))

    def upsert(self, version: Version, rows: DataFrame) -> None:
        """Upsert ``rows`` by key, writing a new snapshot once enough versions have accumulated."""
        version.write(self._changes, rows.to(self.schema))
        if len(self._parts(version)[1]) >= self.changes_per_snapshot:
            self.replace(version, self.read(version))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of ``version``, which may be unpublished; defaults to the latest."""
        snapshot, later_versions = self._parts(version)
        if snapshot is None:
            return self._latest_changes(later_versions)
        snapshot_df = snapshot.read(self.name, self.schema)
        if not later_versions:
            return snapshot_df
        changes_df = self._latest_changes(later_versions)
        return changes_df.unionByName(
            snapshot_df.join(changes_df, list(self.keys), "left_anti")
        )

    def changes_in(self, version: Version) -> DataFrame:
        """Return the rows upserted in ``version``."""
        return self._latest_changes([version])

    def changes_since(self, base_version: Version) -> DataFrame:
        """Return the latest row for each key upserted after ``base_version``."""
        later_versions = takewhile(
            lambda v: v.number > base_version.number, self.versions.published()
        )
        return self._latest_changes(list(later_versions))

    def _parts(self, as_of: Version | None) -> tuple[Version | None, list[Version]]:
        """Return the latest snapshot version at or before ``as_of``, and the versions after it."""
        if as_of is not None and self.name in as_of.tables:
            return as_of, []
        later_versions = [] if as_of is None else [as_of]
        for version in self.versions.published():
            if as_of is None or version.number < as_of.number:
                if self.name in version.tables:
                    return version, later_versions
                later_versions.append(version)
        return None, later_versions

    def _latest_changes(self, versions: list[Version]) -> DataFrame:
        reader = self.versions.spark.read.schema(self.schema)
        paths = [
            v.path_of(self._changes) for v in versions if self._changes in v.tables
        ]
        if len(paths) <= 1:
            return reader.parquet(*paths)
        change_dfs = [
            reader.parquet(path).withColumn("_recency", lit(-age))
            for age, path in enumerate(paths)
        ]
        latest_df = get_latest_rows(
            reduce(DataFrame.unionByName, change_dfs), self.keys, ["_recency"]
        )
        return latest_df.select(*self.schema.names)
