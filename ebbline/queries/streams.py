"""Queries that replay a stored feed through a streaming job, with a restart, and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.queries.common import cast_decimals_to_double
from ebbline.queries.masters import master_mapping
from ebbline.session import new_scratch_path
from ebbline.sources.tables import read_table
from ebbline.streaming.duplicates import DuplicatePairs
from ebbline.streaming.job import StreamJob
from ebbline.streaming.leaders import TtmLeaders
from ebbline.streaming.postings import CustomerActivity, MonthlyRevenue, NewNames
from ebbline.streaming.restatements import RestatedAmounts
from ebbline.streaming.workbooks import WorkbookIngest


def _replay_feed(job: StreamJob, data_dir: str, feed_table: str) -> DataFrame:
    return cast_decimals_to_double(
        job.replay(read_table(job.spark, data_dir, feed_table))
    )


def _create_stream_folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue lines of all valid workbooks, appended as uploads arrive."""
    return _replay_feed(
        WorkbookIngest(spark, _create_stream_folder(spark)), data_dir, "workbook_files"
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by master customer name and month, handling late and duplicate postings."""
    job = MonthlyRevenue(
        spark, _create_stream_folder(spark), master_mapping(spark, data_dir)
    )
    return _replay_feed(job, data_dir, "revenue_postings")


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime revenue, purchase date range, reactivations and status."""
    return _replay_feed(
        CustomerActivity(spark, _create_stream_folder(spark)),
        data_dir,
        "revenue_postings",
    )


def stream_new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of posted names missing from the customer master, with revenue to date."""
    job = NewNames(spark, _create_stream_folder(spark), master_mapping(spark, data_dir))
    return _replay_feed(job, data_dir, "revenue_postings")


def stream_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate pairs of posted names, each detected when its second name arrives."""
    return _replay_feed(
        DuplicatePairs(spark, _create_stream_folder(spark)),
        data_dir,
        "revenue_postings",
    )


def stream_restatement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest restated amount per customer and month, excluding withdrawn amounts."""
    return _replay_feed(
        RestatedAmounts(spark, _create_stream_folder(spark)), data_dir, "restatements"
    )


def stream_ttm_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per trailing twelve-month window, updated for late postings."""
    return _replay_feed(
        TtmLeaders(spark, _create_stream_folder(spark)), data_dir, "revenue_postings"
    )
