"""Read and write whole files on unmounted storage, such as HDFS or an object store.

Python tasks have no access to Hadoop file systems or the session's credentials, so file I/O goes
through Spark's built-in file sources on the executors. As with any Spark source or sink, the
driver only lists and renames files and never loads their content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    zeroifnull,
)

from ebbline.operators.joins import bulk_lookup_join
from ebbline.session import run_concurrently, materialize, temporary_folder
from ebbline.sources.files import PENDING_NAME_TEMPLATE, WITHOUT_CHECKSUMS, Location

# Paths that Spark's file sources skip as hidden, interpret as glob patterns, or fail on.
_NEEDS_ALIAS = re.compile(r"/[._][^/]*\Z|\._COPYING_\Z|[*?\[\]{}\\:]")
_SCHEME_AND_HOST = re.compile(r"\A[^:]*:(//[^/]*)?")
_MOUNT_TABLE = "ebbline-aliases"
# Limit the mount table's size, since it is broadcast with the scan's configuration.
_ALIASES_PER_SCAN = 5000
_RENAME_BATCH_SIZE = 1000


def read_files(files_df: DataFrame, directory: str) -> DataFrame:
    """Add a ``content`` column to ``files_df`` (path, size), reading from ``directory``.

    Missing files (null size) get empty content.
    """
    spark = files_df.sparkSession
    is_non_empty = zeroifnull("size") > 0
    empty_files_df = files_df.filter(~is_non_empty).withColumn("content", lit(b""))
    paths = files_df.filter(is_non_empty).select("path").toArrow()["path"].to_pylist()
    if not paths:
        return empty_files_df
    contents_df = reduce(
        DataFrame.union, _iter_file_scans(spark, Location(spark, directory), paths)
    )
    return empty_files_df.unionByName(bulk_lookup_join(contents_df, files_df, ["path"]))


def write_contents(files_df: DataFrame, directory: str) -> None:
    """Write ``files_df`` (path, content) under ``directory``, byte for byte.

    Spark's text sink appends a line separator to every row, so files are grouped by their last
    byte, which is used as that separator. The sink generates its own file names, so each file is
    renamed afterwards. ``files_df`` is evaluated multiple times.
    """
    spark = files_df.sparkSession
    size = length("content")
    rows_df = files_df.select(
        "path",
        sha2("path", 256).alias("key"),
        F.hex(substring("content", -1, 1)).alias("ending"),
        substring("content", 1, size - 1).cast("string").alias("value"),
    )
    metadata_df = materialize(rows_df.drop("value"))
    target = Location(spark, directory, WITHOUT_CHECKSUMS)
    last_bytes = metadata_df.select(collect_set("ending")).first()[0]

    def write_group(last_byte: str) -> None:
        writer = (
            rows_df.filter(col("ending") == last_byte)
            .select("key", "value")
            .write.partitionBy("key")
        )
        writer = writer.options(
            **WITHOUT_CHECKSUMS, lineSep=chr(int(last_byte, 16)), encoding="latin1"
        )
        writer.text(str(staging / last_byte), compression="none")

    def commit_file(path: str, key: str, last_byte: str) -> None:
        if not last_byte:
            (target / path).create_text("")
            return
        partition_dir = staging / last_byte / f"key={key}"
        (part_file,) = partition_dir.names()
        (partition_dir / part_file).move_to(target / path)

    with temporary_folder(spark, str(target), PENDING_NAME_TEMPLATE) as staging_path:
        staging = Location(spark, staging_path, WITHOUT_CHECKSUMS)
        run_concurrently(
            spark,
            [partial(write_group, last_byte) for last_byte in last_bytes if last_byte],
        )
        renames = (partial(commit_file, *row) for row in metadata_df.toLocalIterator())
        while batch := list(islice(renames, _RENAME_BATCH_SIZE)):
            run_concurrently(spark, batch)


def _iter_file_scans(
    spark: SparkSession, directory: Location, paths: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield (path, content) DataFrames. Paths Spark can't open get a numeric ViewFS alias."""

    def scan(
        load_paths: list[str], path_col: Column, **mount_options: str
    ) -> DataFrame:
        reader = spark.read.format("binaryFile").options(
            **WITHOUT_CHECKSUMS, **mount_options
        )
        return reader.load(load_paths).select(path_col.alias("path"), "content")

    root = str(directory).rstrip("/")
    direct_paths = []
    aliased_paths = []
    root_path = _SCHEME_AND_HOST.sub("", root)
    for path in paths:
        (
            aliased_paths
            if _NEEDS_ALIAS.search(f"{root_path}/{path}")
            else direct_paths
        ).append(path)
    if direct_paths:
        yield scan(
            [f"{root}/{path}" for path in direct_paths],
            substr("path", lit(len(root) + 2)),
        )
    for start in range(0, len(aliased_paths), _ALIASES_PER_SCAN):
        batch = aliased_paths[start : start + _ALIASES_PER_SCAN]
        mount_options = {
            f"fs.viewfs.mounttable.{_MOUNT_TABLE}.link./{index}": (directory / path).uri
            for index, path in enumerate(batch)
        }
        aliases = [f"viewfs://{_MOUNT_TABLE}/{index}" for index in range(len(batch))]
        yield scan(
            aliases,
            lit(batch)[substring_index("path", "/", -1).cast("int")],
            **mount_options,
        )
