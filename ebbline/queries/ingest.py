"""Queries that ingest revenue from workbooks, sheets and postings and check for data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from ebbline.operators import sheet_checks, sheets
from ebbline.operators.mapping import effective_mapping
from ebbline.plans.checks import UPLOADS, publish_checks
from ebbline.plans.loading import REJECTED, load_sheets, validate_sheets
from ebbline.plans.revenue import publish_postings_detail
from ebbline.queries.common import (
    create_scratch_outputs,
    create_uploads_folder,
    cast_decimals_to_double,
)
from ebbline.session import ensure_min_partitions
from ebbline.sources.details import read_detail
from ebbline.sources.listings import Listing
from ebbline.sources.tables import read_table
from ebbline.sources.workbooks import decode_listing, read_sheet_rows


def _read_classified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows_df = read_table(spark, data_dir, "sheet_rows")
    return sheets.classify_rows(
        ensure_min_partitions(rows_df), sheets.detect_sheet_layouts(rows_df)
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of every sheet in a workbook folder; corrupt files yield only a name."""
    return decode_listing(Listing.of(spark, create_uploads_folder(spark, data_dir)))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate an earlier one and would double-count its revenue."""
    return sheet_checks.repeated_uploads(read_table(spark, data_dir, "workbook_files"))


def upload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload would be accepted and where it drops or double-counts revenue."""
    rows_df = read_sheet_rows(spark, create_uploads_folder(spark, data_dir))
    duplicates_df = repeated_uploads(spark, data_dir)
    return publish_checks(
        rows_df, create_scratch_outputs(spark), copies=duplicates_df
    ).read(UPLOADS)


def ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors of rejected workbooks and quarantine their rows."""
    rows_df = read_table(spark, data_dir, "sheet_rows")
    return validate_sheets(rows_df, create_scratch_outputs(spark)).read(REJECTED)


def header_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each year sheet's header row, customer column and number of month columns."""
    layouts_df = sheets.detect_sheet_layouts(
        read_table(spark, data_dir, "sheet_rows")
    ).dropna(subset="year")
    return layouts_df.withColumn("month_columns", array_size("month_columns")).drop(
        "blocks"
    )


def column_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year sheet's header row, customer column and column-to-month mapping."""
    return sheets.explode_month_columns(
        sheets.detect_sheet_layouts(read_table(spark, data_dir, "sheet_rows"))
    )


def load_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot valid workbooks to one row per customer line and month; save validation errors."""
    load_result = load_sheets(read_table(spark, data_dir, "sheet_rows"))
    with create_scratch_outputs(spark).validation.publishing() as version:
        version.write(REJECTED, load_result.faults)
    return cast_decimals_to_double(load_result.revenue)


def sheet_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loader's classification of each raw row, such as customer, header or total."""
    return _read_classified_rows(spark, data_dir).select(
        "source", "sheet", "row_idx", "row_kind"
    )


def unparsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable cells, such as '1,200' or '#REF!', that load as zero until fixed upstream."""
    return sheet_checks.lost_amounts(_read_classified_rows(spark, data_dir))


def sheet_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month column's loaded revenue against the total stated in its sheet."""
    return cast_decimals_to_double(
        sheet_checks.reconcile_totals(_read_classified_rows(spark, data_dir))
    )


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue per month, flagging the trailing empty months that the loader trims."""
    return cast_decimals_to_double(
        sheets.flag_trailing_empty_months(read_table(spark, data_dir, "revenue_long"))
    )


def trim_trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trailing empty months from the long-format revenue."""
    revenue_df = read_table(spark, data_dir, "revenue_long")
    return cast_decimals_to_double(sheets.trim_trailing_empty_months(revenue_df))


def postings_to_revenue_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the revenue detail from invoice postings, zero-filling missing months."""
    outputs = create_scratch_outputs(spark)
    mapping_df = effective_mapping(read_table(spark, data_dir, "prior_master"))
    publish_postings_detail(
        read_table(spark, data_dir, "revenue_postings"), outputs, mapping_df
    )
    return cast_decimals_to_double(read_detail(spark, outputs.revenue.folder))
