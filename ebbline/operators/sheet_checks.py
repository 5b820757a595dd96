"""Data quality checks for revenue that is lost, duplicated or misstated during loading."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lead,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    sha2,
    struct,
    when,
    zeroifnull,
)

from ebbline.functions.money import amount, is_unparseable_amount, sum_if
from ebbline.functions.months import month_diff
from ebbline.operators.joins import lookup_join
from ebbline.operators.sheets import SHEET_KEY, explode_month_columns, month_cells
from ebbline.session import materialize

RECONCILIATION_TOLERANCE = Decimal("0.005")


def lost_amounts(classified_rows: DataFrame) -> DataFrame:
    """Find month cells in customer lines that load as 0 because they aren't plain numbers."""
    lines = classified_rows.filter(col("row_kind") == "customer")
    return month_cells(lines, *SHEET_KEY, "row_idx").filter(
        is_unparseable_amount(col("cell"))
    )


def reconcile_totals(classified_rows: DataFrame) -> DataFrame:
    """Compare each sheet's last total line with the sum of its customer lines, per month column."""
    lines = classified_rows.filter(
        col("row_kind").isin("customer", "total")
    ).withColumn("total_row", when(col("row_kind") == "total", col("row_idx")))
    return (
        month_cells(lines, *SHEET_KEY, "total_row")
        .withColumn("amount", amount(col("cell")))
        .groupBy(*SHEET_KEY, "month_column", "date")
        .agg(
            max_by("amount", "total_row").alias("stated_total"),
            sum_if(col("total_row").isNull(), "amount").alias("loaded_total"),
        )
        .dropna(subset="stated_total")
        .withColumn("difference", col("loaded_total") - col("stated_total"))
        .withColumn("reconciles", F.abs("difference") < RECONCILIATION_TOLERANCE)
    )


def repeated_uploads(uploads: DataFrame) -> DataFrame:
    """Find byte-identical duplicates of earlier uploads, each with its ``original_source``.

    Every file is loaded, so a duplicate under another name double-counts the workbook's revenue.
    Only digests are shuffled, not file contents.
    """
    digests = materialize(
        uploads.filter(length("content") > 0).select(
            "source", "modified_at", sha2("content", 256).alias("digest")
        )
    )
    original_source = min_by("source", struct("modified_at", "source")).alias(
        "original_source"
    )
    with_original = lookup_join(
        digests, digests.groupBy("digest").agg(original_source), ["digest"]
    )
    return with_original.filter("source != original_source").select(
        "source", "original_source"
    )


def find_month_coverage_issues(layouts: DataFrame) -> DataFrame:
    """Find missing or duplicated months in each workbook's date range (``columns`` != 1)."""
    column_counts = (
        explode_month_columns(layouts)
        .groupBy("source", "date")
        .agg(count("*").alias("columns"))
    )
    next_date = lead("date").over(Window.partitionBy("source").orderBy("date"))
    gap_months = zeroifnull(month_diff("date", next_date) - 1).cast("int")
    months = column_counts.withColumn("skipped", gap_months).select(
        "*", explode(sequence(lit(0), "skipped")).alias("offset")
    )
    return months.select(
        "source",
        add_months("date", "offset").alias("date"),
        when(col("offset") == 0, col("columns")).otherwise(0).alias("columns"),
    ).filter("columns != 1")


def summarize_upload_checks(
    layouts: DataFrame, duplicates: DataFrame, findings: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per upload with its ``verdict``, ``copy_of`` and a count per finding type.

    An 'unreadable' upload has null counts. A readable upload is 'faulty' if it has ``faults``,
    which would cause it to be rejected, and 'accepted' otherwise.
    """
    uploads = layouts.groupBy("source").agg((count("sheet") > 0).alias("is_readable"))
    for name, finding_df in findings.items():
        counts = finding_df.groupBy("source").agg(count("*").alias(name))
        uploads = uploads.join(counts, "source", "left")
    is_readable = col("is_readable")
    verdict = when(~is_readable, "unreadable").when(col("faults") > 0, "faulty")
    return uploads.join(duplicates, "source", "left").select(
        "source",
        verdict.otherwise("accepted").alias("verdict"),
        col("original_source").alias("copy_of"),
        *[when(is_readable, zeroifnull(name)).alias(name) for name in findings],
    )
