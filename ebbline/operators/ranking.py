"""Top-N, row numbering and running sums that avoid sorting a whole group in a single task.

``order`` must be unique within each group; otherwise tied rows get nondeterministic positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    max_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from ebbline.functions.arrays import prefix_sums
from ebbline.session import materialize

SortOrder = Sequence[Column | str]


def limit_per_group(
    df: DataFrame, order: SortOrder, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows of each group. Each task applies the limit before the shuffle."""
    if by:
        return rank_top_rows(df, order, limit, by).drop("position")
    return df.orderBy(*order).limit(limit)


def rank_top_rows(
    df: DataFrame, order: SortOrder, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `limit_per_group` with their 1-based ``position``."""
    if by:
        position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn("position", position).filter(col("position") <= limit)
    top_rows = (
        limit_per_group(df, order, limit).coalesce(1).sortWithinPartitions(*order)
    )
    return top_rows.withColumn(
        "position", monotonically_increasing_id().cast("int") + 1
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key. Partial aggregation reduces hot keys map-side."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def with_row_number(
    df: DataFrame,
    order: SortOrder,
    by: Sequence[str] = (),
    name: str = "position",
    few_groups: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size.

    Rows are range-partitioned and sorted. A row's number is its position within its partition plus
    the group's row count in the preceding partitions. If ``by`` is empty or ``few_groups`` is set,
    these offsets are broadcast and the rows are returned in sorted order.
    """
    partitioned = _range_partition_and_sort(df, order, by)
    return _number_partitioned_rows(
        partitioned, by, name, few_groups=few_groups
    ).select(*df.columns, name)


def with_running_sum(
    df: DataFrame, order: SortOrder, value_col: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` as in `with_row_number`, and the running sum of ``value_col`` as ``name``."""
    partition_window = Window.partitionBy(*by, "_range").orderBy("_place")
    local_sum = F.sum(value_col).over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = _number_partitioned_rows(
        _range_partition_and_sort(df, order, by), by, "position", value_col
    )
    running_sum = col("_earlier_value") + local_sum
    return numbered.select(*df.columns, "position", running_sum.alias(name))


def _range_partition_and_sort(
    df: DataFrame, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    partitioned = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_cols = {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    # Range boundaries are sampled, so materialize to keep them stable when the rows are read twice.
    return materialize(partitioned.withColumns(id_cols))


def _number_partitioned_rows(
    partitioned: DataFrame,
    by: Sequence[str],
    name: str,
    value_col: str = "",
    few_groups: bool = False,
) -> DataFrame:
    """Add row numbers. ``_earlier_value`` is the sum of ``value_col`` over preceding partitions."""
    totals = {"rows": count("*")} | ({"value": F.sum(value_col)} if value_col else {})
    partition_stats = partitioned.groupBy(*by, "_range").agg(
        F.min("_place").alias("_start"),
        *[total.alias(key) for key, total in totals.items()],
    )
    # Each group's array has at most one entry per shuffle partition.
    stats_array = sort_array(collect_list(struct("_range", "_start", *totals))).alias(
        "ranges"
    )
    offset_cols = [
        prefix_sums(f"ranges.{key}", partition_stats.schema[key].dataType).alias(
            f"_earlier_{key}"
        )
        for key in totals
    ]
    group_stats = partition_stats.groupBy(*by).agg(stats_array)
    group_stats = group_stats.select(
        *by, "ranges._range", "ranges._start", *offset_cols
    )
    offsets = group_stats.select(
        *by, inline(arrays_zip(*group_stats.drop(*by).columns))
    )
    if few_groups or not by:
        offsets = broadcast(offsets)
    row_number = col("_earlier_rows") + col("_place") - col("_start") + 1
    return partitioned.join(offsets, [*by, "_range"], "left").withColumn(
        name, row_number
    )
