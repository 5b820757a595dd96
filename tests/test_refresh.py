"""An incremental refresh leaves the monthly table's rows in place unless it replaces them."""

import pytest
from pyspark.sql.functions import col

from ebbline.operators import joins
from ebbline.operators.restatements import get_restated_histories
from ebbline.queries import runs, runs_sql
from tests.support import (
    assert_tables_equal,
    create_df,
    month,
    collect_sorted_rows,
    run_duckdb_sql,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, df.filter(col("id") % 10 == 0), ["id"]
    )
    assert unmatched_df.filter(col("id") % 10 == 0).isEmpty()
    assert 20_000 - unmatched_df.count() == candidates_df.count() < 2010


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_restatement_separates_only_replaced_rows(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    schema = "customer string, date date, revenue long"
    rows = [(name, month(offset), offset) for name in "AB" for offset in range(90)]
    updates = [("A", month(offset), -1) for offset in range(60, 95)]
    replaced_df, restated_df = get_restated_histories(
        create_df(spark, rows, schema), create_df(spark, updates, schema)
    )
    assert collect_sorted_rows(replaced_df) == rows[60:90]
    assert (
        collect_sorted_rows(restated_df.filter("customer = 'A'")) == rows[:60] + updates
    )


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, awkward):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    expected = run_duckdb_sql(runs_sql.SUMMARY_INCREMENTAL_REFRESH, awkward)
    assert_tables_equal(runs.summary_incremental_refresh(spark, awkward), expected)
