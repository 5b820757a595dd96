"""List and read whole files on the executors, regardless of file name or storage type.

Spark's file source skips empty files and names that look hidden, but uploads can have any name,
so files are listed explicitly first. Tasks open files on mounted storage directly and read all
others through `remote_files`.
"""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import IO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from ebbline.functions.file_names import decode_file_name
from ebbline.schemas import BOOLEAN, LONG, STRING, table
from ebbline.session import run_concurrently, materialize, get_shuffle_partitions
from ebbline.sources.files import (
    WITHOUT_CHECKSUMS,
    FileEntry,
    Location,
    validate_relative_path,
    is_pending,
)
from ebbline.sources.remote_files import read_files

# Parses one file into record batches, given its listing row and a binary stream.
Parser = Callable[[dict, IO[bytes]], Iterable[pa.RecordBatch]]

_FILE_ENTRY_SCHEMA = table(path=STRING, is_folder=BOOLEAN, size=LONG, modified_at=LONG)
_ENTRIES_PER_BATCH = 10_000
_CHECKSUM_NAME = re.compile(r"\.(.+)\.crc", re.DOTALL)
_CHECKSUM_START = b"crc"
# Any other error may be transient, so it fails the task and Spark retries.
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)


@dataclass(frozen=True)
class Listing:
    """A DataFrame of ``files``, each with a unique ``path`` relative to ``folder``."""

    folder: str
    files: DataFrame

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        path: str,
        label: str = "Input",
        output: str | None = None,
    ) -> Listing:
        """List a single file, or a folder recursively, with ``size`` and ``modified_at``.

        Folders at the same depth are listed in parallel. The only files excluded are empty
        ``_SUCCESS`` markers, checksum sidecars and this library's pending files. The job's own
        ``output`` folder is also skipped if it is inside ``path``.
        """
        location = Location(spark, path, WITHOUT_CHECKSUMS).require(label)
        if location.is_file():
            folder, _, name = str(location).rpartition("/")
            return cls.of_names(spark, folder, [name])
        relative_output = (
            str(Location(spark, output)).removeprefix(f"{location}/") if output else ""
        )
        walk = _walk_remote if location.mounted_path is None else _walk_mounted
        return cls(str(location), _filter_files(walk(spark, location, relative_output)))

    @classmethod
    def of_names(
        cls, spark: SparkSession, folder: str, names: Sequence[str]
    ) -> Listing:
        """List the files with the given ``names``, skipping any that don't exist."""
        location = Location(spark, folder, WITHOUT_CHECKSUMS)
        entries = run_concurrently(
            spark, [partial(location.entry, name) for name in names]
        )
        entries_df = spark.createDataFrame(
            _to_arrow_table(filter(None, entries)), _FILE_ENTRY_SCHEMA
        )
        return cls(str(location), _filter_files(entries_df))

    def stamp(self) -> list[int]:
        """Return a fingerprint that changes when a file is added, removed, renamed or modified."""
        entry_hash = xxhash64("path", "size", "modified_at")
        return list(self.files.select(count("*"), bit_xor(entry_hash)).first())

    def read(self) -> DataFrame:
        """Return the listing with ``source`` (original file name) and ``content`` (empty if missing)."""
        if self._root is None:
            return self._read_remote()
        schema = StructType(list(self._named(self.files).schema)).add(
            "content", BinaryType()
        )
        arrow_schema = to_arrow_schema(schema)

        def read_content(entry: dict, file: IO[bytes]) -> list[pa.RecordBatch]:
            return [
                pa.RecordBatch.from_pylist(
                    [entry | {"content": file.read()}], arrow_schema
                )
            ]

        return self.parse(read_content, schema)

    def parse(self, parser: Parser, schema: StructType) -> DataFrame:
        """Apply ``parser`` to each file that `read` would return. Mounted files are streamed."""
        root = self._root

        def parse_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                file = (
                    _open(root, entry["path"])
                    if root
                    else io.BytesIO(entry.pop("content"))
                )
                with file:
                    yield from parser(entry, file)

        files_df = (
            self._read_remote()
            if root is None
            else _repartition_entries(self._named(self.files))
        )
        return files_df.mapInArrow(parse_partition, schema)

    @property
    def _root(self) -> str | None:
        return Location(self.files.sparkSession, self.folder).mounted_path

    def _read_remote(self) -> DataFrame:
        files_df = self.files
        if "size" not in files_df.columns:
            paths = files_df.select("path").toArrow()["path"].to_pylist()
            existing_df = Listing.of_names(
                files_df.sparkSession, self.folder, paths
            ).files
            files_df = files_df.join(existing_df.select("path", "size"), "path", "left")
        return read_files(self._named(files_df), self.folder)

    @staticmethod
    def _named(files_df: DataFrame) -> DataFrame:
        return files_df.withColumn("source", decode_file_name(col("path")))


def _open(root: str, path: str) -> IO[bytes]:
    try:
        return open(f"{root}/{validate_relative_path(path)}", "rb")
    except _NON_RETRYABLE_ERRORS:
        return io.BytesIO()


def _repartition_entries(entries_df: DataFrame) -> DataFrame:
    """Repartition to a fixed count, since AQE would size partitions by the listing, not the files."""
    return entries_df.repartition(get_shuffle_partitions(entries_df.sparkSession))


def _filter_files(entries_df: DataFrame) -> DataFrame:
    return entries_df.where("NOT is_folder").drop("is_folder")


def _to_arrow_table(entries: Iterable[FileEntry]) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array(entries, pa.struct(to_arrow_schema(_FILE_ENTRY_SCHEMA)))
    )


def _walk_mounted(spark: SparkSession, location: Location, skipped: str) -> DataFrame:
    root = location.mounted_path
    directory_type = arrow_fs.FileType.Directory

    def read_header(path: str, num_bytes: int) -> bytes:
        with _open(root, path) as file:
            return file.read(num_bytes)

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            selector = arrow_fs.FileSelector(f"{root}/{folder}")
            entries = [
                FileEntry(
                    info.base_name,
                    info.type == directory_type,
                    info.size,
                    info.mtime_ns,
                )
                for info in arrow_fs.LocalFileSystem().get_file_info(selector)
            ]
            entries_table = _to_arrow_table(
                _resolve_folder_entries(folder, entries, read_header)
            )
            yield from entries_table.to_batches(_ENTRIES_PER_BATCH)

    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    while True:
        level_dfs.append(
            materialize(folders_df.mapInArrow(list_folders, _FILE_ENTRY_SCHEMA))
        )
        subfolders_df = level_dfs[-1].where(col("is_folder") & (col("path") != skipped))
        if subfolders_df.isEmpty():
            return reduce(DataFrame.union, level_dfs)
        folders_df = _repartition_entries(subfolders_df.select("path"))


def _walk_remote(spark: SparkSession, location: Location, skipped: str) -> DataFrame:
    def read_header(path: str, num_bytes: int) -> bytes:
        return (location / path).read_bytes(num_bytes)

    def list_folder(folder: str) -> list[FileEntry]:
        return _resolve_folder_entries(
            folder, (location / folder).entries(), read_header
        )

    all_entries, folders = [], [""]
    while folders:
        listings = run_concurrently(
            spark, [partial(list_folder, folder) for folder in folders]
        )
        level_entries = [entry for listing in listings for entry in listing]
        folders = [
            entry.path
            for entry in level_entries
            if entry.is_folder and entry.path != skipped
        ]
        all_entries += level_entries
    return spark.createDataFrame(_to_arrow_table(all_entries), _FILE_ENTRY_SCHEMA)


def _resolve_folder_entries(
    folder: str, entries: list[FileEntry], read_header: Callable[[str, int], bytes]
) -> list[FileEntry]:
    """Prefix entry paths with ``folder``, dropping success markers, checksums and pending files."""
    names = {entry.path for entry in entries}

    def is_ignored(name: str, size: int | None) -> bool:
        if (checksum_match := _CHECKSUM_NAME.fullmatch(name)) and checksum_match[
            1
        ] in names:
            header = size and read_header(
                posixpath.join(folder, name), len(_CHECKSUM_START)
            )
            return header == _CHECKSUM_START
        return is_pending(name) or (name, size) == ("_SUCCESS", 0)

    included_entries = (
        entry for entry in entries if not is_ignored(entry.path, entry.size)
    )
    return [
        entry._replace(path=posixpath.join(folder, entry.path))
        for entry in included_entries
    ]
