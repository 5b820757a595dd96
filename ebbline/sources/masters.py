"""Write the customer master and read it back after manual edits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from ebbline import schemas
from ebbline.errors import InvalidInputError, MissingInputError
from ebbline.operators.mapping import NAME, TARGET
from ebbline.session import run_concurrently
from ebbline.sources.csv_files import read_csv, write_csv
from ebbline.sources.files import Location
from ebbline.sources.listings import Listing
from ebbline.sources.spreadsheets import Spreadsheet
from ebbline.sources.tables import is_parquet, read_parquet
from ebbline.sources.versions import Version, VersionStore
from ebbline.sources.workbooks import select_columns_by_header, is_workbook
from ebbline.sources.xlsx_reader import MAX_ROWS

MASTER_TABLE = "customers"
MASTER_SHEET = "Customer_Master"
EDITABLE_COPY = "review"
MAPPING_TABLE = "entries.parquet"
ABSENT_NAMES = "absent_names"

_MAPPING_SCHEMA = schemas.table(
    customer_normalized=schemas.STRING,
    customer_master=schemas.STRING,
    row_order=schemas.LONG,
    review_position=schemas.LONG,
)
_EDITABLE_FILES_MANIFEST = "_review_files.txt"
_ORDER_COLUMNS = ["row_order", "review_position"]
_UNORDERED_ROW_OFFSET = 10**10


def write_master(version: Version, master_df: DataFrame) -> None:
    """Write the sorted ``master_df`` as a Parquet table and as an editable CSV copy."""
    run_concurrently(
        version.spark,
        [
            partial(version.write, MASTER_TABLE, master_df),
            partial(write_csv, master_df, version.path_of(EDITABLE_COPY)),
        ],
    )
    manifest_text = "\n".join(sorted(_list_editable_files(version)))
    Location(version.spark, version.path_of(_EDITABLE_FILES_MANIFEST)).create_text(
        manifest_text
    )


def locate_editable_copy(version: Version) -> str:
    """Return the directory of a published master's CSV copy, validated against its manifest.

    A missing file would lose review decisions, and a duplicated file could revert an edit.
    """
    directory = version.path_of(EDITABLE_COPY)
    if (
        manifest := Location(version.spark, version.path_of(_EDITABLE_FILES_MANIFEST))
    ).exists():
        expected = set(manifest.read_text().splitlines())
        actual = _list_editable_files(version)
        if expected - actual:
            raise MissingInputError(
                f"The master lacks {directory}/{min(expected - actual)}"
            )
        if actual - expected:
            raise InvalidInputError(
                f"{directory}/{min(actual - expected)} is no part of the master"
            )
    return directory


def locate_master(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to the master's data files, using the latest version if it is versioned."""
    Location(spark, path).require("Master")
    latest = VersionStore(spark, path).latest()
    if latest is None:
        return path
    is_mapping = MAPPING_TABLE in latest.tables
    return latest.path_of(MAPPING_TABLE) if is_mapping else locate_editable_copy(latest)


def fingerprint_master(spark: SparkSession, path: str) -> list:
    """Return a fingerprint that changes whenever the master at ``path`` changes."""
    path = locate_master(spark, path)
    if is_workbook(path):
        return [path, *Spreadsheet.open(spark, path, "Master").listing.stamp()]
    return [path, *Listing.of(spark, path, "Master").stamp()]


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a master's mapping entries (customer_normalized, customer_master, row_order).

    ``path`` is a published master or mapping, a ``.parquet`` table, an ``.xlsx`` workbook, or CSV.
    """
    path = locate_master(spark, path)
    if is_workbook(path):
        return _read_workbook_entries(spark, path)
    if is_parquet(path):
        master_df = read_parquet(
            spark, path, _MAPPING_SCHEMA, "Master", optional=_ORDER_COLUMNS
        )
    else:
        master_df = read_csv(spark, path, _MAPPING_SCHEMA, required=[NAME, TARGET])
    return master_df.select(
        NAME, TARGET, _resolve_row_order(*_ORDER_COLUMNS).alias("row_order")
    )


def read_editable_copy(version: Version) -> DataFrame:
    """Read all columns of a published master from its editable copy, including manual edits."""
    schema = version.read(MASTER_TABLE).schema
    master_df = read_csv(
        version.spark, locate_editable_copy(version), schema, [NAME, TARGET]
    )
    return master_df.withColumn(
        get_order_column(master_df), _resolve_row_order(get_order_column(master_df))
    )


def get_order_column(master_df: DataFrame) -> str:
    """Return the name of the column that defines the master's row order."""
    return next(name for name in _ORDER_COLUMNS if name in master_df.columns)


def _list_editable_files(version: Version) -> set[str]:
    """List the files Spark would read, which excludes markers and hidden editor lock files."""
    file_names = Location(version.spark, version.path_of(EDITABLE_COPY)).names()
    return {name for name in file_names if not name.startswith((".", "_"))}


def _resolve_row_order(*order_cols: str) -> Column:
    """Coalesce ``order_cols``. Manually added rows have no position and go last, in file order."""
    return coalesce(*order_cols, _UNORDERED_ROW_OFFSET + monotonically_increasing_id())


def _read_workbook_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read mapping entries from a workbook.

    Raises if there are none, because continuing would silently discard review decisions.
    """
    workbook = Spreadsheet.open(spark, path, f"The workbook of {NAME} and {TARGET}")
    rows_df = workbook.rows(MASTER_SHEET, [NAME, TARGET], any_title=True)
    entries_df = select_columns_by_header(rows_df, [NAME, TARGET])
    if entries_df.isEmpty():
        raise InvalidInputError(
            f"{path} has no rows under the headings {NAME} and {TARGET}"
        )
    row_order = col("source").cast("long") * MAX_ROWS + col("row_idx")
    return entries_df.select(NAME, TARGET, row_order.alias("row_order"))
