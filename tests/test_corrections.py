"""Tests for restatement merges: multiple batches, idempotency and failures."""

import pytest
from pyspark.sql.functions import raise_error

from ebbline.operators.restatements import exclude_withdrawn
from ebbline.plans import corrections
from ebbline.queries import runs_sql
from ebbline.queries.common import cast_decimals_to_double
from ebbline.queries.runs import summary_incremental_refresh
from ebbline.sources.tables import read_table
from tests.support import assert_tables_equal, collect_sorted_rows, run_duckdb_sql


def test_out_of_order_batches_match_full_recomputation(spark, awkward, outputs):
    restatements_df = read_table(spark, awkward, "restatements")
    corrections.initialize_monthly_table(
        read_table(spark, awkward, "revenue_detail"), outputs
    )
    corrections.publish_customer_metrics(outputs)
    for batch_id, batch_df in enumerate(restatements_df.randomSplit([1.0] * 3, seed=1)):
        corrections.merge_restatements(batch_df, outputs)
        if batch_id != 1:
            metrics_df = corrections.read_customer_metrics(
                corrections.publish_customer_metrics(outputs)
            )

    expected_metrics = run_duckdb_sql(
        runs_sql.SUMMARY_INCREMENTAL_REFRESH, awkward
    ).drop("previous_status")
    assert_tables_equal(
        cast_decimals_to_double(metrics_df.drop("previous_status")), expected_metrics
    )
    expected_monthly = run_duckdb_sql(runs_sql.RESTATEMENT_MERGE, awkward)
    monthly_df = exclude_withdrawn(corrections.monthly_table(outputs).read()).select(
        expected_monthly.column_names
    )
    assert_tables_equal(cast_decimals_to_double(monthly_df), expected_monthly)


def test_merge_and_refresh_are_idempotent(spark, awkward, outputs):
    corrections.initialize_monthly_table(
        read_table(spark, awkward, "revenue_detail"), outputs
    )
    corrections.publish_customer_metrics(outputs)
    results = []
    for _ in range(2):
        corrections.merge_restatements(
            read_table(spark, awkward, "restatements"), outputs
        )
        metrics_df = corrections.read_customer_metrics(
            corrections.publish_customer_metrics(outputs)
        )
        results.append(
            [
                collect_sorted_rows(metrics_df),
                collect_sorted_rows(corrections.monthly_table(outputs).read()),
            ]
        )
    assert not metrics_df.filter("status <> previous_status").isEmpty()
    assert results[0] == results[1]


def test_withdrawing_last_month_moves_end_date_back(spark, brief):
    refreshed_df = summary_incremental_refresh(spark, brief)
    assert_tables_equal(
        refreshed_df, run_duckdb_sql(runs_sql.SUMMARY_INCREMENTAL_REFRESH, brief)
    )
    assert collect_sorted_rows(refreshed_df.select("customer", "status")) == [
        ("A", "Active"),
        ("B", "Active"),
    ]


def test_failed_merge_leaves_table_unchanged(spark, brief, outputs):
    corrections.initialize_monthly_table(
        read_table(spark, brief, "revenue_detail"), outputs
    )
    rows_before = collect_sorted_rows(corrections.monthly_table(outputs).read())
    error_expr = raise_error("disk full").cast("decimal(28,6)")
    restatements_df = read_table(spark, brief, "restatements").withColumn(
        "revenue", error_expr
    )
    with pytest.raises(Exception, match="disk full"):
        corrections.merge_restatements(restatements_df, outputs)
    assert collect_sorted_rows(corrections.monthly_table(outputs).read()) == rows_before
