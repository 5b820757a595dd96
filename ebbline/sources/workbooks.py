"""Read workbooks from a directory or a table of uploads, decoding them on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import IO, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    date_add,
    lit,
    try_element_at,
)
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ebbline.functions.file_names import encode_file_name
from ebbline.functions.volumes import WORKBOOK_EXTENSION
from ebbline.operators.joins import bulk_lookup_join
from ebbline.schemas import SHEET_ROWS
from ebbline.session import Materializer, spool
from ebbline.sources import xlsx_reader
from ebbline.sources.file_sink import save_contents
from ebbline.sources.listings import Listing
from ebbline.sources.tables import is_parquet, read_parquet
from ebbline.sources.xlsx_plain import parse_plain_rows

Decoded = TypeVar("Decoded")

_ROWS_PER_BATCH = 4096
_SHEET_ROWS_ARROW_SCHEMA = to_arrow_schema(SHEET_ROWS)


def is_workbook(path: str) -> bool:
    """Return whether ``path`` is a workbook file, based on its extension."""
    return path.lower().endswith(WORKBOOK_EXTENSION)


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode (source, content) files into sheet rows.

    An unreadable file yields a single row with only ``source`` set. Zip files aren't splittable,
    so decoding is parallelized per file; all downstream steps operate on rows.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, content in zip(batch["source"], batch["content"], strict=True):
                yield from _decode_to_batches(source.as_py(), content.as_py())

    return files_df.select("source", "content").mapInArrow(decode_partition, SHEET_ROWS)


def decode_listing(
    listing: Listing, source_col: str = "source", sheets_col: str = ""
) -> DataFrame:
    """Decode the files in ``listing`` like `decode_files`, identifying each by ``source_col``.

    If ``sheets_col`` is given, only the sheets listed in that column are decoded for each file.
    """

    def decode_file(entry: dict, file: IO[bytes]) -> list[pa.RecordBatch]:
        return _decode_to_batches(entry[source_col], file.read(), entry.get(sheets_col))

    return listing.parse(decode_file, SHEET_ROWS)


def try_decode(decoder: Callable[[bytes], Decoded], content: bytes) -> Decoded | None:
    """Decode ``content``, or return None if it is corrupt.

    The catch is broad because a corrupt file can raise almost any error in the zip or XML layer.
    """
    try:
        return decoder(content)
    except MemoryError:
        raise
    except Exception:
        return None


def _decode_to_batches(
    source: str, content: bytes, sheets: list[str] | None = None
) -> list[pa.RecordBatch]:
    """Decode a workbook, buffering rows in compact Arrow batches until all parse successfully."""

    def build_batches(content: bytes) -> list[pa.RecordBatch]:
        batches = []

        def iter_fallback_rows() -> Iterator[xlsx_reader.SheetRow]:
            for title, open_xml, rows in xlsx_reader.iterate_sheets(content, sheets):
                if blocks := parse_plain_rows(open_xml()):
                    batches.extend(
                        _build_plain_batch(source, title, *block) for block in blocks
                    )
                else:
                    yield from rows

        rows = iter_fallback_rows()
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            columns = [[source] * len(chunk), *zip(*chunk, strict=True)]
            batches.append(pa.record_batch(columns, schema=_SHEET_ROWS_ARROW_SCHEMA))
        return batches

    batches = try_decode(build_batches, content)
    if batches is None or (not batches and sheets is None):
        return [
            pa.RecordBatch.from_pylist([{"source": source}], _SHEET_ROWS_ARROW_SCHEMA)
        ]
    return batches


def _build_plain_batch(
    source: str, title: str, row_indices: Sequence[int], cells: pa.Array
) -> pa.RecordBatch:
    constant_cols = [
        pa.repeat(pa.scalar(value, pa.string()), len(cells))
        for value in (source, title)
    ]
    return pa.record_batch(
        [*constant_cols, row_indices, cells], names=SHEET_ROWS.names
    ).cast(_SHEET_ROWS_ARROW_SCHEMA)


def repartition_uploads(uploads_df: DataFrame) -> DataFrame:
    """Repartition uploads across all cores, as scan partitions are too coarse for their cost."""
    parallelism = uploads_df.sparkSession.sparkContext.defaultParallelism
    return uploads_df.select("source", "content").repartition(parallelism, "source")


def read_sheet_rows(
    spark: SparkSession,
    path: str,
    listing: Listing | None = None,
    materializer: Materializer = spool,
) -> DataFrame:
    """Read sheet rows from a workbook, a directory of workbooks, or a ``.parquet`` table.

    Pass ``listing`` to reuse an existing listing of ``path``. ``materializer`` persists the
    decoded rows.
    """
    if is_parquet(path):
        return read_parquet(spark, path, SHEET_ROWS, "Input")
    return materializer(decode_listing(listing or Listing.of(spark, path)))


def unpack_uploads(uploads_df: DataFrame, directory: str) -> None:
    """Write uploads (source, content) to a new ``directory``; file names round-trip ``source``."""
    save_contents(
        repartition_uploads(uploads_df).withColumn(
            "path", encode_file_name(col("source"))
        ),
        directory,
    )


def select_columns_by_header(rows_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Select ``source``, ``row_idx`` and one string column per header from sheet rows.

    Sheets whose first row lacks any of the headers are skipped. Header positions are looked up
    eagerly, so that the join doesn't shuffle all rows of a large sheet into a single task.
    """
    data_df = rows_df.where(col("row_idx") > 0)
    data_df = bulk_lookup_join(
        data_df, _find_header_rows(rows_df, headers), ["source", "sheet"]
    ).dropna(subset="places")
    columns = [
        try_element_at("cells", col("places")[index]).alias(header)
        for index, header in enumerate(headers)
    ]
    return data_df.select("source", "row_idx", *columns)


def find_sources_with_headers(rows_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return each ``source`` in which `select_columns_by_header` finds a table, even if empty."""
    return _find_header_rows(rows_df, headers).select("source").distinct()


def _find_header_rows(rows_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    positions = array(
        *[array_position("cells", header).cast("int") for header in headers]
    )
    first_rows_df = rows_df.where(col("row_idx") == 0).select(
        "source", "sheet", positions.alias("places")
    )
    return first_rows_df.where(array_min("places") > 0)


def select_typed_columns(rows_df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from sheets that have all of them, cast to its types."""

    def cast_field(field: StructField) -> Column:
        cell = col(field.name)
        if not isinstance(field.dataType, DateType):
            return cell.cast(field.dataType)
        serial_date = cell.try_cast("double").try_cast("int")
        return coalesce(
            date_add(lit(xlsx_reader.EXCEL_EPOCH), serial_date), cell.cast("date")
        )

    raw_df = select_columns_by_header(rows_df, schema.names)
    return raw_df.select(*[cast_field(field).alias(field.name) for field in schema])
