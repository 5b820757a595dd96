"""Input tables stored as Parquet, always read with their declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline import schemas
from ebbline.errors import InvalidInputError
from ebbline.sources.files import Location

INPUT_TABLES = {
    "workbook_files": schemas.WORKBOOK_FILES,
    "sheet_rows": schemas.SHEET_ROWS,
    "revenue_long": schemas.REVENUE_LONG,
    "revenue_detail": schemas.REVENUE_DETAIL,
    "prior_master": schemas.PRIOR_MASTER,
    "master_edits": schemas.MASTER_EDITS,
    "name_links": schemas.NAME_LINKS,
    "revenue_postings": schemas.REVENUE_POSTINGS,
    "restatements": schemas.RESTATEMENTS,
    "threshold_profiles": schemas.THRESHOLD_PROFILES,
    "orders": schemas.ORDERS,
    "customer": schemas.ORDER_CUSTOMERS,
}


def is_parquet(path: str) -> bool:
    """Return whether ``path`` is a Parquet file or directory, based on its extension."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    description: str,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet table from a user-supplied path; ``description`` is used in error messages.

    Columns are validated first, because Spark would silently read a missing column as null.
    """
    Location(spark, path).require(description)
    available_cols = [*spark.read.parquet(path).columns, *optional]
    if missing_cols := [name for name in schema.names if name not in available_cols]:
        raise InvalidInputError(
            f"{description} at {path} lacks the columns {', '.join(missing_cols)}"
        )
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of the `INPUT_TABLES` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the `INPUT_TABLES` from ``data_dir``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))
