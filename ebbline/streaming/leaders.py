"""Incremental monthly ranking of the top customers by trailing twelve month (TTM) revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, explode, lit, sequence

from ebbline.functions.money import share
from ebbline.functions.months import to_month_index, month_index_to_date
from ebbline.operators.book import TTM
from ebbline.operators.ranking import rank_top_rows
from ebbline.operators.transactions import get_valid_postings
from ebbline.schemas import (
    DATE,
    DOUBLE,
    INT,
    MONEY_SUM,
    REVENUE_POSTINGS,
    STRING,
    table,
)
from ebbline.session import materialize
from ebbline.sources.increments import KeyedTable
from ebbline.sources.versions import Version
from ebbline.streaming.job import StreamJob

TOP_N = 10


class TtmLeaders(StreamJob):
    """Maintains the top ten customers for every full window of twelve calendar months.

    The stream aggregates revenue by customer and month. Each batch ranks only the windows that
    contain a changed month or have just become complete, so a late posting updates only the
    windows that include it.
    """

    feed_schema = REVENUE_POSTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        monthly_schema = table(customer=STRING, month=INT, revenue=MONEY_SUM)
        ranking_schema = table(
            date=DATE,
            position=INT,
            customer=STRING,
            ttm_revenue=MONEY_SUM,
            share=DOUBLE,
        )
        key_columns = ["customer", "month"]
        self.monthly = KeyedTable(
            self.versions, "monthly", monthly_schema, key_columns, sorted_by="month"
        )
        self.leaders = KeyedTable(
            self.versions, "leaders", ranking_schema, ["date", "position"]
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        grouped = get_valid_postings(stream_df).groupBy(
            "customer", to_month_index("date").alias("month")
        )
        return grouped.agg(F.sum("revenue").alias("revenue"))

    def publish(self, batch_df: DataFrame, version: Version) -> None:
        self.monthly.upsert(version, batch_df)
        changed_months_df = materialize(
            self.monthly.changes_in(version).select("month").distinct()
        )
        previous_version = self.versions.latest()
        previous_range = previous_version.notes["span"] if previous_version else []
        months = [*previous_range, *_get_min_max(changed_months_df, "month")]
        month_range = version.notes["span"] = (
            [min(months), max(months)] if months else []
        )

        rankings_df = self.leaders.read()
        # A window completed by extending the range contains a changed month, an old bound or no data.
        old_bounds = [
            old
            for old, new in zip(previous_range, month_range, strict=False)
            if old != new
        ]
        windows_df = materialize(
            _find_affected_windows(changed_months_df, old_bounds, month_range)
        )
        if end_bounds := _get_min_max(windows_df, "end"):
            # Safe to broadcast: there is at most one window per calendar month.
            windows_df = broadcast(windows_df)
            month_filter = col("month").between(end_bounds[0] - TTM + 1, end_bounds[1])
            reranked_df = _rank_customers_by_window(
                self.monthly.read(version).filter(month_filter), windows_df
            )
            rankings_df = rankings_df.join(
                windows_df, to_month_index("date") == windows_df.end, "left_anti"
            ).union(reranked_df)
        self.leaders.replace(version, rankings_df.hint("rebalance"))

    def result(self) -> DataFrame:
        return self.leaders.read()


def _get_min_max(df: DataFrame, column: str) -> list[int]:
    """Return ``[min, max]`` of ``column``, or an empty list if it has no values."""
    min_value, max_value = df.select(F.min(column), F.max(column)).first()
    return [] if min_value is None else [min_value, max_value]


def _find_affected_windows(
    months_df: DataFrame, extra_months: list[int], month_range: list[int]
) -> DataFrame:
    """Return the ``end`` of each window within ``month_range`` that contains any given month."""
    first_month, last_month = month_range or (0, 0)
    month = explode(array("month", *map(lit, extra_months))).alias("month")
    windows_df = months_df.select(month).select(_explode_window_ends())
    return windows_df.filter(
        col("end").between(first_month + TTM - 1, last_month)
    ).distinct()


def _explode_window_ends() -> Column:
    return explode(sequence("month", col("month") + TTM - 1)).alias("end")


def _rank_customers_by_window(
    monthly_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Return the top customers for each given window. Only positive TTM revenue is ranked."""

    def sum_by_window(df: DataFrame, output_column: str, *keys: str) -> DataFrame:
        exploded_df = df.select("*", _explode_window_ends()).join(
            windows_df, "end", "left_semi"
        )
        return exploded_df.groupBy("end", *keys).agg(
            F.sum("revenue").alias(output_column)
        )

    totals_df = sum_by_window(
        monthly_df.groupBy("month").agg(F.sum("revenue").alias("revenue")), "total"
    )
    # Repartition by customer before the 12x explode so the exploded rows are aggregated locally.
    ttm_df = sum_by_window(
        monthly_df.repartition("customer"), "ttm_revenue", "customer"
    )
    positive_df = ttm_df.filter(col("ttm_revenue") > 0)
    return (
        rank_top_rows(positive_df, [desc("ttm_revenue"), "customer"], TOP_N, ["end"])
        .join(totals_df, "end")
        .select(
            month_index_to_date(col("end")).alias("date"),
            "position",
            "customer",
            "ttm_revenue",
            share(col("ttm_revenue"), col("total")).alias("share"),
        )
    )
