"""Tests that streaming jobs produce the same table regardless of batching and restarts."""

import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbline.operators.transactions import get_invalid_postings
from ebbline.queries import streams_sql
from ebbline.queries.common import cast_decimals_to_double
from ebbline.queries.masters import master_mapping
from ebbline.queries.streams import stream_workbook_ingest
from ebbline.schemas import REVENUE_POSTINGS
from ebbline.sources.tables import read_table
from ebbline.streaming.duplicates import DuplicatePairs
from ebbline.streaming.leaders import TtmLeaders
from ebbline.streaming.postings import CustomerActivity, MonthlyRevenue, NewNames
from ebbline.streaming.restatements import RestatedAmounts
from ebbline.streaming.workbooks import WorkbookIngest
from tests.support import (
    create_arrow_table,
    assert_tables_equal,
    create_df,
    timestamp_at_hour,
    month,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tests.workbook_files import decode_uploads

JOBS = {
    WorkbookIngest: ("workbook_files", streams_sql.UNTRIMMED_LINES),
    MonthlyRevenue: ("revenue_postings", streams_sql.STREAM_MONTHLY_REVENUE),
    CustomerActivity: ("revenue_postings", streams_sql.STREAM_CUSTOMER_ACTIVITY),
    NewNames: ("revenue_postings", streams_sql.STREAM_NEW_NAMES),
    DuplicatePairs: ("revenue_postings", streams_sql.STREAM_DUPLICATE_PAIRS),
    RestatedAmounts: ("restatements", streams_sql.STREAM_RESTATEMENT_UPSERT),
    TtmLeaders: ("revenue_postings", streams_sql.STREAM_TTM_LEADERS),
}


def inject_failure_after(step):
    def run_then_fail(*args):
        step(*args)
        raise InterruptedError("stopped on purpose")

    return run_then_fail


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_exactly_once_with_failures_before_and_after_publish(
    spark, awkward, tmp_path, kind
):
    source_table, sql = JOBS[kind]
    job_args = (
        [master_mapping(spark, awkward)] if kind in (MonthlyRevenue, NewNames) else []
    )
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    batches = read_table(spark, awkward, source_table).randomSplit([1.0, 1.0], seed=3)
    for batch_df, method_name in zip(
        batches, ["_publish_once", "publish"], strict=True
    ):
        batch_df.write.mode("append").parquet(input_dir)
        failing_job = kind(spark, job_dir, *job_args)
        setattr(
            failing_job,
            method_name,
            inject_failure_after(getattr(failing_job, method_name)),
        )
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            failing_job.run(input_dir)
        job = kind(spark, job_dir, *job_args)
        job.run(input_dir)
    assert [version.notes["batch"] for version in job.versions.published()] == [1, 0]
    expected = run_duckdb_sql(sql, awkward, sheet_rows=decode_uploads(awkward))
    assert_tables_equal(cast_decimals_to_double(job.result()), expected)


@pytest.mark.parametrize("folder", ["sample", "empty"])
def test_ingested_lines_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = decode_uploads(data_dir)
    expected = run_duckdb_sql(streams_sql.UNTRIMMED_LINES, data_dir, sheet_rows=rows)
    assert_tables_equal(stream_workbook_ingest(spark, data_dir), expected)


def test_invalid_uploads_are_rejected_with_reasons(spark, awkward, tmp_path):
    job = WorkbookIngest(spark, str(tmp_path))
    job.replay(read_table(spark, awkward, "workbook_files"))
    assert collect_sorted_rows(job.rejected.read()) == [
        ("cut.xlsx", None, "unreadable"),
        ("deep header.xlsx", "2021", "no_header"),
        ("empty.xlsx", None, "unreadable"),
        ("no months.xlsx", "2020", "no_month_column"),
        ("no months.xlsx", "2021", "no_header"),
        ("no years.xlsx", None, "no_year_sheet"),
        ("text.xlsx", None, "unreadable"),
    ]


def test_invalid_postings_are_quarantined_exactly_once(spark, awkward, tmp_path):
    postings_df = read_table(spark, awkward, "revenue_postings")
    job = MonthlyRevenue(spark, str(tmp_path))
    valid_count = job.replay(postings_df).groupBy().sum("postings").first()[0]
    quarantined_df = job.quarantine.read()
    assert_tables_equal(quarantined_df, get_invalid_postings(postings_df))
    assert valid_count + quarantined_df.count() == postings_df.distinct().count()


def test_top_customers_handle_expanding_date_range_and_late_postings(
    spark, awkward, tmp_path
):
    postings_df = read_table(spark, awkward, "revenue_postings")
    job = TtmLeaders(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    for month_pattern in ["2021-0[12]", "2020-01", "2022-04", "2020-06", ""]:
        batch_df = postings_df.filter(
            postings_df.invoice_date.cast("string").rlike(f"^{month_pattern}")
        )
        batch_df.write.mode("append").parquet(input_dir)
        job.run(input_dir)
        cumulative_postings = spark.read.parquet(input_dir).toArrow()
        expected = run_duckdb_sql(
            streams_sql.STREAM_TTM_LEADERS,
            awkward,
            revenue_postings=cumulative_postings,
        )
        assert_tables_equal(cast_decimals_to_double(job.result()), expected)


def run_with_postings(spark, job, input_dir, *postings):
    """Append (id, invoice date, name) postings, each with an amount of 10, and run ``job``."""
    rows = [
        (posting_id, timestamp_at_hour(0), date, name, Decimal(10))
        for posting_id, date, name in postings
    ]
    create_df(spark, rows, REVENUE_POSTINGS).write.mode("append").parquet(
        str(input_dir)
    )
    job.run(str(input_dir))


def test_top_customers_rank_postings_with_min_and_max_dates(spark, tmp_path):
    job = TtmLeaders(spark, str(tmp_path / "job"))
    run_with_postings(spark, job, tmp_path / "inbox", (1, month(0), "A"))
    run_with_postings(spark, job, tmp_path / "inbox", (2, datetime.date.max, "LATE"))
    table = create_arrow_table(
        [(3, timestamp_at_hour(0), datetime.date.min, "EARLY", Decimal(10))],
        REVENUE_POSTINGS,
    )
    pq.write_table(table, tmp_path / "inbox" / "early.parquet")
    job.run(str(tmp_path / "inbox"))
    assert [(row[0], row[2]) for row in collect_sorted_rows(job.result())] == [
        (datetime.date(1, 12, 1), "EARLY"),
        *[(month(offset), "A") for offset in range(12)],
        (datetime.date(9999, 12, 1), "LATE"),
    ]


def test_batch_without_new_names_skips_matching(spark, tmp_path, monkeypatch):
    job = DuplicatePairs(spark, str(tmp_path / "job"))
    run_with_postings(
        spark, job, tmp_path / "inbox", (1, month(0), "Acme"), (2, month(0), "Acme Inc")
    )
    monkeypatch.delattr("ebbline.streaming.duplicates.find_added_duplicates")
    run_with_postings(spark, job, tmp_path / "inbox", (3, month(1), "ACME"))
    assert [row[:2] for row in collect_sorted_rows(job.result())] == [
        ("ACME", "ACME INC")
    ]


def test_stored_status_of_idle_customer_updates_as_latest_month_advances(
    spark, tmp_path
):
    job = CustomerActivity(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for posting_id, (offset, name, expected_statuses) in enumerate(
        [
            (0, "A", ["Active"]),
            (7, "B", ["Inactive", "Active"]),
            (1, "A", ["Active", "Active"]),
        ]
    ):
        run_with_postings(spark, job, input_dir, (posting_id, month(offset), name))
        assert [
            row[-1] for row in collect_sorted_rows(job.customers.read())
        ] == expected_statuses
    assert collect_sorted_rows(
        job.customers.changes_in(job.versions.current()).select("customer")
    ) == [("A",)]


def test_running_job_processes_each_new_batch(spark, awkward, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = RestatedAmounts(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    query = job.start(input_dir, interval="100 milliseconds")
    try:
        for batch_df in read_table(spark, awkward, "restatements").randomSplit(
            [1.0] * 3, seed=2
        ):
            batch_df.write.mode("append").parquet(input_dir)
            query.processAllAvailable()
    finally:
        query.stop()
    job.run(input_dir)
    expected = run_duckdb_sql(streams_sql.STREAM_RESTATEMENT_UPSERT, awkward)
    assert_tables_equal(cast_decimals_to_double(job.result()), expected)
    assert job.versions.current().number > 1


def test_job_fails_when_checkpoint_does_not_match_table(spark, awkward, tmp_path):
    restatements_df = read_table(spark, awkward, "restatements")
    job, other_job = (
        RestatedAmounts(spark, str(tmp_path / name)) for name in ("job", "other")
    )
    job.replay(restatements_df)
    other_job.versions = job.versions
    with pytest.raises(StreamingQueryException, match="doesn't belong to its table"):
        other_job.replay(restatements_df)
