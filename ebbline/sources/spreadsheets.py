"""Read a spreadsheet of one or more volumes, failing on missing, unreadable or unrelated files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ebbline.errors import InvalidInputError, MissingInputError
from ebbline.functions.volumes import (
    LABEL_HEADERS,
    LABEL_SHEET,
    VolumeLabel,
    volume_name,
)
from ebbline.operators import volumes
from ebbline.operators.sheets import ROWS_PER_BLOCK
from ebbline.schemas import LONG, STRING, table
from ebbline.session import materialize, spool
from ebbline.sources import xlsx_reader
from ebbline.sources.files import Location
from ebbline.sources.listings import Listing
from ebbline.sources.workbooks import (
    decode_listing,
    find_sources_with_headers,
    select_typed_columns,
    try_decode,
)

MAX_FILES_IN_ERROR = 5

_SHEET_NAMES_TYPE = ArrayType(STRING)
_LABEL_SCHEMA = table(
    path=STRING,
    tabs=_SHEET_NAMES_TYPE,
    set_id=STRING,
    volume=LONG,
    volumes=LONG,
    sheets=_SHEET_NAMES_TYPE,
)
_ERRORS_BY_STATE = {
    volumes.MISSING: (MissingInputError, "lacks"),
    volumes.UNREADABLE: (InvalidInputError, "cannot be read:"),
    volumes.FOREIGN: (
        InvalidInputError,
        "is mixed with files that aren't labelled as its own:",
    ),
}


def read_labels(listing: Listing) -> DataFrame:
    """Read each file's volume metadata for `audit_volumes`. Only the label sheet is decoded."""
    arrow_schema = to_arrow_schema(_LABEL_SCHEMA)

    def parse_label(entry: dict, file: IO[bytes]) -> list[pa.RecordBatch]:
        metadata = try_decode(_parse_volume_metadata, file.read()) or {}
        return [
            pa.RecordBatch.from_pylist(
                [{"path": entry["path"], **metadata}], arrow_schema
            )
        ]

    return spool(listing.parse(parse_label, _LABEL_SCHEMA))


def _parse_volume_metadata(content: bytes) -> dict:
    sheet_names = xlsx_reader.read_sheet_titles(content)
    if LABEL_SHEET not in sheet_names:
        return {"tabs": sheet_names}
    headers, *rows = (
        cells for _, _, cells in xlsx_reader.iterate_rows(content, [LABEL_SHEET])
    )
    # Re-saving the file in another application may convert the string "2" to the number 2.0.
    (label,) = {
        VolumeLabel(row[0], int(float(row[1])), int(float(row[2]))) for row in rows
    }
    if headers != LABEL_HEADERS or not (
        label.set_id and 1 <= label.volume <= label.volumes
    ):
        raise ValueError("The label has been altered")
    return {"tabs": sheet_names, **label._asdict(), "sheets": [row[3] for row in rows]}


@dataclass(frozen=True)
class Spreadsheet:
    """A spreadsheet validated as complete. ``what`` describes it in error messages.

    ``listing`` holds each file's ``volume`` number and its expected ``sheets``.
    """

    path: str
    what: str
    listing: Listing

    @classmethod
    def open(cls, spark: SparkSession, path: str, description: str) -> Spreadsheet:
        """Open the workbook at ``path`` along with exactly the volumes its label declares.

        Raises if a volume is missing, unreadable or from another export. An unlabelled workbook is
        read as a single file, unless the next volume's label shows that its own label was lost.
        """
        directory, _, first_name = str(
            Location(spark, path).require(description)
        ).rpartition("/")
        listing = Listing.of_names(spark, directory, [first_name])
        labels_df = read_labels(listing)
        first_label = labels_df.first()
        if first_label is None or first_label.tabs is None:
            raise InvalidInputError(f"{description} cannot be read: {path}")
        if first_label.volume not in (None, 1):
            raise InvalidInputError(
                f"{description} must be named by its first volume, not by {path}"
            )

        other_names = [
            volume_name(first_name, volume)
            for volume in range(2, (first_label.volumes or 2) + 1)
        ]
        if other_names and (
            first_label.volumes
            or Location(spark, f"{directory}/{other_names[0]}").exists()
        ):
            listing = Listing.of_names(spark, directory, [first_name, *other_names])
            labels_df = read_labels(listing)
            _raise_on_invalid_volumes(
                volumes.audit_volumes(labels_df), directory, description
            )
        volumes_df = (
            labels_df
            if first_label.volumes
            else labels_df.where(col("path") == first_name)
        )
        metadata_df = volumes_df.select(
            "path",
            coalesce("volume", lit(1)).alias("volume"),
            coalesce("sheets", "tabs").alias("sheets"),
        )
        return cls(
            path,
            description,
            Listing(directory, materialize(listing.files.join(metadata_df, "path"))),
        )

    def rows(
        self, title: str, headers: Sequence[str], any_title: bool = False
    ) -> DataFrame:
        """Read the rows of sheet ``title`` across all volumes; ``source`` is the volume number.

        Only that sheet is decoded, and only volumes that contain it are opened. In each volume, its
        first row must include ``headers``. With ``any_title``, a volume without a sheet of that
        title falls back to its other sheets.
        """
        has_sheet = array_contains("sheets", title)
        sheets_to_read = when(has_sheet, lit([title])).when(
            lit(any_title), col("sheets")
        )
        files_df = self.listing.files.withColumn("sheets", sheets_to_read).dropna(
            subset="sheets"
        )
        files_df = files_df.withColumn("number", col("volume").cast("string"))
        decoded_df = decode_listing(
            Listing(self.listing.folder, files_df), "number", "sheets"
        )
        file_count = files_df.count()
        rows_df = spool(_repartition_row_blocks(decoded_df, file_count))

        valid_volumes_df = find_sources_with_headers(rows_df, headers).toDF("number")
        first_invalid = (
            files_df.join(valid_volumes_df, "number", "left_anti")
            .orderBy("volume")
            .first()
        )
        if first_invalid or not file_count:
            volume = first_invalid.volume if first_invalid else 1
            volume_path = volume_name(self.path, volume)
            if rows_df.where((col("source") == str(volume)) & isnull("sheet")).first():
                raise InvalidInputError(f"{self.what} cannot be read: {volume_path}")
            columns = ", ".join(headers)
            raise InvalidInputError(
                f"{volume_path} lacks a sheet {title} with the headings {columns}"
            )
        return rows_df

    def table(
        self, title: str, schema: StructType, any_title: bool = False
    ) -> DataFrame:
        """Read `rows` as a table with the column names and types of ``schema``."""
        return select_typed_columns(self.rows(title, schema.names, any_title), schema)


def _repartition_row_blocks(rows_df: DataFrame, file_count: int) -> DataFrame:
    """Repartition by row block when there are fewer files than cores.

    Otherwise, downstream stages would be limited to one task per file.
    """
    parallelism = rows_df.sparkSession.sparkContext.defaultParallelism
    block_id = floor(col("row_idx") / ROWS_PER_BLOCK)
    return (
        rows_df
        if file_count >= parallelism
        else rows_df.repartition(parallelism, "source", block_id)
    )


def _raise_on_invalid_volumes(
    audit_df: DataFrame, directory: str, description: str
) -> None:
    if (
        invalid_rows := audit_df.where(volumes.spoils_spreadsheet())
        .orderBy("volume")
        .take(MAX_FILES_IN_ERROR)
    ):
        error_cls, message = _ERRORS_BY_STATE[invalid_rows[0].state]
        paths = [
            f"{directory}/{row.path}"
            for row in invalid_rows
            if row.state == invalid_rows[0].state
        ]
        raise error_cls(f"{description} {message} {', '.join(paths)}")
