"""Yearly point-in-time customer features, labelled with the following year's outcomes.

Snapshots are taken whole years before the last month of data. Year 0 is used for current
predictions, year 1 is held out for evaluation, and all earlier years are used for training. The
training outcomes end where the held-out year begins, which prevents data leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_max,
    avg,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    lit,
    transform,
    when,
    zeroifnull,
)

from ebbline.functions.money import sum_if
from ebbline.functions.months import month_diff
from ebbline.operators.activity import purchase_months
from ebbline.session import materialize, estimate_partitions

MONTHS_PER_YEAR = 12
CURRENT, HELD_OUT = 0, 1


def build_customer_snapshots(revenue_df: DataFrame) -> DataFrame:
    """Return one row per ``years_back`` and customer with a purchase on or before ``as_of``.

    Snapshots cover the full history. A year with no data at all has no outcomes, so it is not used
    for training. Each task holds the snapshots of all its customers, which need far more memory
    than the shuffle size suggests, so the partition count scales with the size of ``revenue_df``.
    """
    dates_df = revenue_df.select(collect_set("date").alias("dates"))
    max_date = array_max("dates")
    distinct_years = array_distinct(
        transform("dates", lambda date: _snapshot_years_back(date, max_date))
    )
    data_end, outcome_years = dates_df.select(max_date, distinct_years).first()
    data_end = lit(data_end).cast("date")
    snapshot_years = lit(sorted({CURRENT, HELD_OUT, *outcome_years}))
    months_ago = col("months_ago")
    in_history = months_ago >= 0
    in_next_year = months_ago.between(-MONTHS_PER_YEAR, -1)

    def in_lookback(months: int) -> Column:
        return months_ago.between(0, months - 1)

    return materialize(
        purchase_months(
            revenue_df.filter(col("revenue") != 0),
            tasks=estimate_partitions(revenue_df),
        )
        .withColumn("years_back", explode(snapshot_years))
        .filter(col("years_back") <= _snapshot_years_back(col("date"), data_end))
        .withColumn(
            "months_ago",
            month_diff("date", data_end) - col("years_back") * MONTHS_PER_YEAR,
        )
        .groupBy("customer", "years_back")
        .agg(
            F.min(when(in_history, months_ago)).alias("months_since"),
            (F.max(months_ago) + 1).alias("age"),
            count_if(in_history).alias("purchases"),
            count_if(in_lookback(3)).alias("purchases_3m"),
            count_if(in_lookback(MONTHS_PER_YEAR)).alias("purchases_12m"),
            zeroifnull(avg(when(in_history, col("gap")))).alias("avg_gap"),
            zeroifnull(F.max(when(in_history, col("gap")))).alias("max_gap"),
            *[
                sum_if(in_lookback(months), "revenue").alias(f"revenue_{months}m")
                for months in (3, 6, MONTHS_PER_YEAR)
            ],
            sum_if(in_history, "revenue").alias("revenue_so_far"),
            sum_if(in_next_year, "revenue").alias("next_revenue"),
            (count_if(in_next_year) == 0).alias("lapsed"),
        )
        .filter(col("purchases") > 0)
        .withColumns(
            {
                "as_of": add_months(data_end, col("years_back") * -MONTHS_PER_YEAR),
                "activity_ratio": col("purchases") / (col("age") - col("months_since")),
                "overdue": col("months_since") / (col("avg_gap") + 1),
            }
        )
    )


def _snapshot_years_back(date: Column, data_end: Column) -> Column:
    """Return the ``years_back`` of the snapshot whose outcome year contains ``date``."""
    return floor(month_diff(date, data_end) / MONTHS_PER_YEAR) + 1


def select_snapshot_year(snapshots_df: DataFrame, years_back: int) -> DataFrame:
    """Return the snapshots for one year, such as `CURRENT` or `HELD_OUT`."""
    return snapshots_df.filter(col("years_back") == years_back)


def select_training_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the snapshots whose outcomes were known at the start of the held-out year."""
    return snapshots_df.filter(col("years_back") > HELD_OUT)
