"""Read and write human-editable CSV files, preserving text exactly on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructField, StructType

from ebbline.errors import InvalidInputError
from ebbline.schemas import STRING, table
from ebbline.sources.files import WITHOUT_CHECKSUMS, Location

# Use spreadsheet-style quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **WITHOUT_CHECKSUMS,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV part files that preserve row order when read in file name order."""
    rows.write.options(**CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Read the columns of ``schema`` by header name, since users may reorder or add columns.

    Empty cells and missing columns are read as null, but a missing ``required`` column raises.
    A value that doesn't match its type fails the read rather than being dropped.
    """
    Location(spark, path).require("CSV")
    headers = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if missing := [name for name in required if name not in headers]:
        raise InvalidInputError(f"{path} lacks the columns {', '.join(missing)}")
    data_types = {field.name: field.dataType for field in schema}
    reader = spark.read.schema(
        table(**{name: data_types.get(name, STRING) for name in headers})
    )
    reader = reader.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)

    def resolve_column(field: StructField) -> Column:
        if field.name not in headers:
            return lit(None).cast(field.dataType)
        value = col(field.name)
        return nullif(value, lit("")) if field.dataType == STRING else value

    return reader.csv(path).select(
        *[resolve_column(field).alias(field.name) for field in schema]
    )
