"""Tests for distributed execution: cross-partition ranking, data skew and query plans."""

import random
import re
from itertools import accumulate as running_sums
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    least,
    lit,
    md5,
    spark_partition_id,
    when,
)

from ebbline.errors import SetupError
from ebbline.operators import joins
from ebbline.operators.joins import bulk_lookup_join, lookup_join
from ebbline.operators.ranking import with_running_sum, with_row_number
from ebbline.queries import (
    concentration,
    concentration_sql,
    customers,
    ingest,
    lifecycle,
    lifecycle_sql,
    masters,
    masters_sql,
    names,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from ebbline.session import (
    run_concurrently,
    job_spools,
    new_scratch_path,
    get_shared_folder,
    spool,
    temporary_spools,
)
from ebbline.sources.files import Location
from ebbline.sources.workbooks import select_columns_by_header
from tests.support import (
    assert_tables_equal,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
)


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_row_numbers_and_running_sums_continue_across_partitions(spark, scattered):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaabc"), rng.choice([0, 0, 0, 7, -3, 12]), name)
        for name in range(900)
    ]
    expected = []
    for group in "abc":
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )
        totals = running_sums(value for _, value, _ in group_rows)
        expected += [
            (*row, row_number, next(totals))
            for row_number, row in enumerate(group_rows, 1)
        ]

    df = create_df(spark, rows, "book string, value long, name long")
    order_by = [desc("value"), "name"]
    assert collect_sorted_rows(
        with_running_sum(df, order_by, "value", "total", ["book"])
    ) == sorted(expected)
    assert collect_sorted_rows(with_row_number(df, order_by, ["book"])) == sorted(
        row[:4] for row in expected
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (concentration.pareto_curve, concentration_sql.PARETO_CURVE),
        (lifecycle.year_versus_trailing_rank, lifecycle_sql.YEAR_VERSUS_TRAILING_RANK),
        (
            masters.prepare_customers_auto_merge,
            masters_sql.PREPARE_CUSTOMERS_AUTO_MERGE,
        ),
        (reports.churn_report, reports_sql.CHURN_REPORT),
        (streams.stream_monthly_revenue, streams_sql.STREAM_MONTHLY_REVENUE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_do_not_depend_on_partitioning(spark, scattered, sample, query, sql):
    assert_tables_equal(query(spark, sample), run_duckdb_sql(sql, sample))


def test_lookup_join_splits_skewed_partition_when_joining_aggregate(
    spark, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.shuffle.partitions": 40,
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key, md5(F.bin("id")).alias("text")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
    assert "skew=true" in get_final_plan(aggregated_df, capsys)


def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, settings, monkeypatch, capsys
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(900).withColumn("key", least("id", lit(5)))
    lookup_df = spark.range(1, 6).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    broadcast_join_df = bulk_lookup_join(skewed_df, lookup_df, ["key"])
    assert "BroadcastHashJoin" in get_final_plan(broadcast_join_df, capsys)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    shuffle_join_df = bulk_lookup_join(skewed_df, lookup_df, ["key"])
    assert "Broadcast" not in get_final_plan(shuffle_join_df, capsys)
    assert_tables_equal(shuffle_join_df, broadcast_join_df)
    assert (
        max(
            count
            for _, count in shuffle_join_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 450
    )


@pytest.mark.parametrize(
    "query",
    [
        customers.customer_summary,
        customers.monthly_matrix,
        customers.top_customers_ttm,
        customers.trailing_revenue,
        concentration.pareto_curve,
        concentration.rolling_concentration,
        ingest.load_revenue,
        lifecycle.false_churn_audit,
        lifecycle.status_transitions,
        masters.prepare_customers_update,
        names.duplicate_pairs,
        reports.churn_report,
        reports.threshold_scenarios,
    ],
)
def test_plans_use_only_equi_joins_and_vectorized_udfs(
    spark, sample, query, capsys, monkeypatch
):
    """Check the final plan and the plans of all intermediate checkpoints and writes."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or write(df))
    )
    plan = get_final_plan(query(spark, sample), capsys)
    assert "AdaptiveSparkPlan" in plan
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert not re.search(
        r"windowspecdefinition\([^,]*(ASC|DESC)", plan
    ), "unpartitioned window"


def test_metric_filter_does_not_recompute_histories(spark, sample, capsys):
    high_value_df = customers.customer_segments(spark, sample).filter("is_high_value")
    plan_lines = get_final_plan(high_value_df, capsys).splitlines()
    assert not [
        line for line in plan_lines if " Filter " in line and "array_repeat" in line
    ]


def test_scan_pushes_down_nonzero_filter_and_prunes_columns(spark, sample, capsys):
    plan = get_final_plan(lifecycle.repeat_revenue_by_year(spark, sample), capsys)
    assert "Not(EqualTo(revenue,0.000000))" in plan
    assert "ReadSchema: struct<date:date,customer:string,revenue:decimal(28,6)>" in plan


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


@pytest.mark.parametrize(("chosen", "used"), [(None, "snappy"), ("zstd", "zstd")])
def test_temporary_spools_use_requested_compression_codec(spark, chosen, used):
    with temporary_spools(spark, compression=chosen) as materialize:
        files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.endswith(f".{used}.parquet") for file in files)


def test_temporary_spools_are_deleted_on_error(spark):
    with pytest.raises(InterruptedError), temporary_spools(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
        assert all(Location(spark, file).exists() for file in files)
        raise InterruptedError
    assert files and not any(Location(spark, file).exists() for file in files)


def test_job_deletes_only_spools_created_in_its_scope(spark):
    def create_spool_file():
        return Location(spark, spool(spark.range(3)).inputFiles()[0])

    existing_file = create_spool_file()
    with job_spools(spark):
        with job_spools(spark):
            inner_file = create_spool_file()
        (outer_file,) = run_concurrently(spark, [create_spool_file])
        assert outer_file.exists() and not inner_file.exists()
    assert (
        existing_file.exists()
        and create_spool_file().exists()
        and not outer_file.exists()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_select_columns_by_header_avoids_partition_skew_on_large_sheet(
    spark, scattered
):
    sheet_df = spark.range(900, numPartitions=4).select(
        lit("file").alias("source"),
        lit("Data").alias("sheet"),
        col("id").alias("row_idx"),
        array(col("id").cast("string")).alias("cells"),
    )
    partition_sizes = (
        select_columns_by_header(sheet_df, ["0"]).rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 899 and max(partition_sizes) < 450
