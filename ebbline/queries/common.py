"""Shared query helpers for loading inputs, creating output folders and casting money columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from ebbline.operators.book import RevenueLedger
from ebbline.operators.joins import lookup_join
from ebbline.operators.mapping import NAME, TARGET
from ebbline.plans.analytics import SUMMARY
from ebbline.plans.outputs import Outputs
from ebbline.session import new_scratch_path
from ebbline.sources.masters import MASTER_TABLE
from ebbline.sources.tables import read_table
from ebbline.sources.workbooks import unpack_uploads


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. For output only: money is summed as decimal to stay exact."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def create_scratch_outputs(spark: SparkSession) -> Outputs:
    """Return `Outputs` for a new, empty folder on shared storage."""
    return Outputs(spark, new_scratch_path(spark, "output"))


def load_detail_book(spark: SparkSession, data_dir: str) -> RevenueLedger:
    """Load the data folder's revenue detail as a single ledger."""
    return RevenueLedger(read_table(spark, data_dir, "revenue_detail"))


def create_uploads_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the data folder's uploaded workbooks into a new folder and return its path."""
    folder = new_scratch_path(spark, "uploads")
    unpack_uploads(read_table(spark, data_dir, "workbook_files"), folder)
    return folder


def read_reporting_names(outputs: Outputs) -> DataFrame:
    """Return each name in the latest run, its reporting name and the latter's lifetime revenue."""
    names = (
        outputs.master.current()
        .read(MASTER_TABLE)
        .select(NAME, TARGET, "is_new")
        .distinct()
    )
    revenue = cast_decimals_to_double(outputs.analytics.current().read(SUMMARY)).select(
        col("customer").alias(TARGET),
        col("lifetime_revenue").alias("master_lifetime_revenue"),
    )
    return lookup_join(names, revenue, [TARGET]).select(
        *names.columns, "master_lifetime_revenue"
    )
