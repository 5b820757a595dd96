"""Queries that run a job end to end and return one of its published tables."""

from __future__ import annotations

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ebbline.functions.names import normalize_name
from ebbline.operators.mapping import apply_mapping, effective_mapping, merge_edits
from ebbline.operators.master import Merge
from ebbline.operators.reports import LISTING_COLUMNS, Tier
from ebbline.operators.restatements import exclude_withdrawn
from ebbline.operators.sheets import trim_trailing_empty_months
from ebbline.operators.summary import TOP_LISTS
from ebbline.plans import analytics, corrections
from ebbline.plans.customers import publish_reviewed_master, load_active_mapping
from ebbline.plans.full_run import RunSettings, run_all
from ebbline.plans.loading import load_sheets
from ebbline.plans.outputs import Outputs
from ebbline.plans.per_workbook import delivery_overview, publish_per_workbook
from ebbline.plans.reports import LISTING
from ebbline.plans.revenue import publish_detail
from ebbline.queries.common import (
    create_scratch_outputs,
    read_reporting_names,
    create_uploads_folder,
    cast_decimals_to_double,
)
from ebbline.session import run_concurrently
from ebbline.sources.details import read_detail
from ebbline.sources.tables import read_table, table_path
from ebbline.sources.workbooks import read_sheet_rows

# Revenue column for each analytics table.
REVENUE_COLUMNS = {
    analytics.METADATA: None,
    analytics.SUMMARY: "lifetime_revenue",
    analytics.MATRIX: "revenue",
    analytics.CONCENTRATION: "total_monthly_revenue",
    **dict.fromkeys(TOP_LISTS, "lifetime_revenue"),
}


def _read_summary(outputs: Outputs) -> DataFrame:
    return cast_decimals_to_double(outputs.analytics.current().read(analytics.SUMMARY))


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the workbook files with the prior master and return the customer summary."""
    settings = RunSettings(
        input=create_uploads_folder(spark, data_dir),
        output=create_scratch_outputs(spark).folder,
        master=table_path(data_dir, "prior_master"),
    )
    return _read_summary(run_all(spark, settings))


def full_run_merged_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn listing from an unattended initial run with auto-merge and all reports enabled."""
    settings = RunSettings(
        input=create_uploads_folder(spark, data_dir),
        output=create_scratch_outputs(spark).folder,
        merge=Merge.WHOLE_NAMES,
        reports=True,
        charts=True,
        tier=Tier.ALL,
    )
    listing = run_all(spark, settings).churn_report.current().read(LISTING)
    return cast_decimals_to_double(listing.select(*LISTING_COLUMNS))


def full_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during the analytics stage, resume the run and return the customer summary."""
    settings = RunSettings(
        input=table_path(data_dir, "sheet_rows"),
        output=create_scratch_outputs(spark).folder,
        master=table_path(data_dir, "prior_master"),
    )

    def interrupt_after_summary(completed_step: str) -> None:
        if completed_step == analytics.SUMMARY:
            raise InterruptedError

    with suppress(InterruptedError):
        run_all(spark, settings, progress=interrupt_after_summary)
    return _read_summary(run_all(spark, settings, resume=True))


def rerun_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, edit the exported master and rerun in the same output folder.

    Returns each name with its reporting name and that reporting name's total lifetime revenue.
    """
    settings = RunSettings(
        table_path(data_dir, "sheet_rows"), create_scratch_outputs(spark).folder
    )
    outputs = run_all(spark, settings)
    publish_reviewed_master(outputs, read_table(spark, data_dir, "master_edits"))
    return read_reporting_names(run_all(spark, settings))


def prepare_revenue_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the revenue detail from the raw sheets using the prior master."""
    outputs = create_scratch_outputs(spark)
    mapping = load_active_mapping(outputs, table_path(data_dir, "prior_master"))
    publish_detail(
        load_sheets(read_table(spark, data_dir, "sheet_rows")), outputs, mapping
    )
    return cast_decimals_to_double(read_detail(spark, outputs.revenue.folder))


def run_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven analytics tables and return their control totals (row count, revenue sum)."""
    detail = read_detail(spark, table_path(data_dir, "revenue_detail"))
    version = analytics.publish_analytics(detail, create_scratch_outputs(spark))
    totals = [
        version.read(table_name).select(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum(revenue_col) if revenue_col else lit(None))
            .cast("double")
            .alias("revenue_sum"),
        )
        for table_name, revenue_col in REVENUE_COLUMNS.items()
    ]
    return reduce(DataFrame.union, totals)


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose metrics or classifications change after applying the master edit log."""
    trimmed = trim_trailing_empty_months(read_table(spark, data_dir, "revenue_long"))
    revenue = trimmed.withColumn("customer", normalize_name("customer_raw"))
    prior_mapping = effective_mapping(read_table(spark, data_dir, "prior_master"))
    edited_mapping = merge_edits(
        prior_mapping, read_table(spark, data_dir, "master_edits")
    )

    def run_with_mapping(mapping: DataFrame) -> Outputs:
        outputs = create_scratch_outputs(spark)
        analytics.publish_analytics(apply_mapping(revenue, mapping), outputs)
        return outputs

    runs = run_concurrently(
        spark,
        [
            partial(run_with_mapping, mapping)
            for mapping in (prior_mapping, edited_mapping)
        ],
    )
    comparison = analytics.publish_comparison(*runs, create_scratch_outputs(spark))
    return cast_decimals_to_double(comparison.read(analytics.DIFFERENCES))


def per_workbook_deliverables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a master, analytics and reports for each workbook owner and return one row per owner."""
    sheet_rows = read_sheet_rows(spark, create_uploads_folder(spark, data_dir))
    return cast_decimals_to_double(
        delivery_overview(
            publish_per_workbook(sheet_rows, create_scratch_outputs(spark))
        )
    )


def restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert restatements and a newly closed month into the monthly revenue table."""
    outputs = create_scratch_outputs(spark)
    corrections.initialize_monthly_table(
        read_table(spark, data_dir, "revenue_detail"), outputs
    )
    corrections.merge_restatements(read_table(spark, data_dir, "restatements"), outputs)
    merged = exclude_withdrawn(corrections.monthly_table(outputs).read())
    return cast_decimals_to_double(
        merged.select("customer", "date", "revenue", "restatement_id")
    )


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored customer metrics after restatements and return them with the previous status."""
    outputs = create_scratch_outputs(spark)
    corrections.initialize_monthly_table(
        read_table(spark, data_dir, "revenue_detail"), outputs
    )
    corrections.publish_customer_metrics(outputs)
    corrections.merge_restatements(read_table(spark, data_dir, "restatements"), outputs)
    return cast_decimals_to_double(
        corrections.read_customer_metrics(corrections.publish_customer_metrics(outputs))
    )
