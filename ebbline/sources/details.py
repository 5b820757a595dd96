"""Read and write the revenue detail table, the input to all analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, year

from ebbline.errors import InvalidInputError
from ebbline.functions.money import amount
from ebbline.schemas import DATE, REVENUE_DETAIL, STRING, table
from ebbline.session import spool
from ebbline.sources.files import Location
from ebbline.sources.spreadsheets import Spreadsheet
from ebbline.sources.tables import is_parquet, read_parquet
from ebbline.sources.versions import Version, VersionStore
from ebbline.sources.workbooks import is_workbook

DETAIL_TABLE = "detail"
DETAIL_SHEET = "Revenue_Detail"


def write_detail(version: Version, revenue_df: DataFrame) -> None:
    """Write revenue detail partitioned by year, in evenly sized files sorted by date and customer."""
    detail_df = revenue_df.select(*REVENUE_DETAIL.names).hint("rebalance", "year")
    version.write(
        DETAIL_TABLE,
        detail_df.sortWithinPartitions("year", "date", "customer"),
        ["year"],
    )


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    """Read revenue detail from published job output, a ``.parquet`` table or an ``.xlsx`` workbook."""
    if is_parquet(path):
        return read_parquet(spark, path, REVENUE_DETAIL, "Revenue detail")
    Location(spark, path).require("Revenue detail")
    if is_workbook(path):
        return _read_workbook_detail(spark, path)
    return VersionStore(spark, path).current().read(DETAIL_TABLE, REVENUE_DETAIL)


def _read_workbook_detail(spark: SparkSession, path: str) -> DataFrame:
    workbook = Spreadsheet.open(spark, path, "Revenue detail")
    sheet_schema = table(date=DATE, customer=STRING, revenue=STRING)
    sheet_df = workbook.table(DETAIL_SHEET, sheet_schema, any_title=True)
    month = trunc("date", "month")
    detail_df = spool(
        sheet_df.dropna(subset=["date", "customer"]).select(
            month.alias("date"),
            year(month).alias("year"),
            F.month(month).alias("month"),
            "customer",
            amount(col("revenue")).alias("revenue"),
        )
    )
    if detail_df.isEmpty():
        raise InvalidInputError(
            f"{path} has no rows under the headings date, customer and revenue"
        )
    return detail_df
