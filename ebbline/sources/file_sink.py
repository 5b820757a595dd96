"""Write files with arbitrary formats and names from parallel tasks to any storage."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from ebbline.schemas import LONG, STRING, table
from ebbline.session import materialize, temporary_spools
from ebbline.sources.files import Location, validate_relative_path, new_pending_name
from ebbline.sources.remote_files import write_contents

# Writes one file's bytes and returns the values of its metadata row.
FileWriter = Callable[[IO[bytes]], Sequence]
# Yields (path, writer) for each file of a partition. Each file is written before the next is requested.
FileGenerator = Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[str, FileWriter]]]


def write_files(
    df: DataFrame, folder: str, generate_files: FileGenerator, schema: StructType
) -> DataFrame:
    """Write each partition's files under ``folder`` and return their metadata rows with ``schema``.

    A file only gets its final name once complete, so a failed task leaves no partial file there.
    Files are streamed to mounted storage; otherwise each task buffers one at a time in memory.
    """
    root = Location(df.sparkSession, folder).mounted_path

    def write_to_mount(path: str, writer: FileWriter) -> Sequence:
        target = Path(root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        with (pending := target.with_name(new_pending_name())).open("wb") as file:
            metadata = writer(file)
        pending.replace(target)
        return metadata

    def write_to_buffer(path: str, writer: FileWriter) -> Sequence:
        buffer = io.BytesIO()
        return [*writer(buffer), path, buffer.getvalue()]

    if root is not None:
        return materialize(_map_files(df, generate_files, write_to_mount, schema))
    with temporary_spools(df.sparkSession, drop_shuffles=False) as spool:
        staging_schema = StructType(
            [*schema, *table(_path=STRING, _content=BinaryType())]
        )
        staged_df = spool(
            _map_files(df, generate_files, write_to_buffer, staging_schema)
        )
        write_contents(
            staged_df.select("_path", "_content").toDF("path", "content"), folder
        )
        return materialize(staged_df.select(*schema.names))


def save_contents(files_df: DataFrame, folder: str) -> None:
    """Write each (path, content) row as a file under ``folder``, which must not exist yet."""

    def write_content(content: pa.Buffer, file: IO[bytes]) -> list[int]:
        return [file.write(content)]

    def generate_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, FileWriter]]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield path.as_py(), partial(write_content, content.as_buffer())

    Location(files_df.sparkSession, folder).create_folder()
    write_files(
        files_df.select("path", "content"), folder, generate_files, table(size=LONG)
    )


def _map_files(
    df: DataFrame,
    generate_files: FileGenerator,
    write: Callable[[str, FileWriter], Sequence],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, writer in generate_files(batches):
            yield pa.record_batch(
                [[value] for value in write(validate_relative_path(path), writer)],
                schema=arrow_schema,
            )

    return df.mapInArrow(write_partition, schema)
