"""Tests that the partition count of model training snapshots scales with the revenue row count."""

import re

from ebbline import session
from ebbline.models.snapshots import build_customer_snapshots
from ebbline.operators.activity import purchase_months
from ebbline.schemas import REVENUE_DETAIL
from tests.support import assert_tables_equal, make_detail_row, create_df


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    rows = [
        make_detail_row(f"C{n}", offset, n + 1)
        for n in range(5 * num_partitions)
        for offset in range(40)
    ]
    detail_df = create_df(spark, rows, REVENUE_DETAIL)
    expected_df = build_customer_snapshots(detail_df)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    snapshots_df = build_customer_snapshots(detail_df)
    assert snapshots_df.rdd.getNumPartitions() == num_partitions
    assert_tables_equal(snapshots_df, expected_df)


def test_monthly_aggregation_runs_only_after_repartition(spark, capsys):
    rows = [make_detail_row(f"C{n % 5}", n % 7, n % 3 - 1) for n in range(200)]
    detail_df = create_df(spark, rows, REVENUE_DETAIL)
    months_df = purchase_months(detail_df, tasks=13)
    months_df.explain()
    plan = capsys.readouterr().out
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["13", "13"]
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert_tables_equal(months_df, purchase_months(detail_df))
