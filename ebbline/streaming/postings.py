"""Streaming aggregations over invoice postings that may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    greatest,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ebbline.functions.classes import status
from ebbline.functions.months import to_month_index
from ebbline.operators.mapping import NAME, apply_mapping
from ebbline.operators.transactions import validate_postings, get_valid_postings
from ebbline.schemas import DATE, LONG, MONEY_SUM, REVENUE_POSTINGS, STRING, table
from ebbline.session import run_concurrently, materialize
from ebbline.sources.increments import AppendOnlyTable, KeyedTable
from ebbline.sources.versions import Version
from ebbline.streaming.job import StreamJob
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds


class MonthlyRevenue(StreamJob):
    """Aggregates posting counts and revenue by reporting name and month; quarantines invalid rows.

    Each posting uses the ``mapping`` in effect when it arrives.
    """

    feed_schema = REVENUE_POSTINGS

    def __init__(
        self, spark: SparkSession, folder: str, mapping: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.mapping = mapping
        schema = table(customer=STRING, date=DATE, postings=LONG, revenue=MONEY_SUM)
        self.monthly = KeyedTable(
            self.versions, "monthly", schema, ["customer", "date"]
        )
        quarantine_schema = StructType([*REVENUE_POSTINGS, *table(reason=STRING)])
        self.quarantine = AppendOnlyTable(
            self.versions, "quarantine", quarantine_schema
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate postings, grouping each invalid one separately so one pass feeds both tables."""
        postings_df = apply_mapping(validate_postings(stream_df), self.mapping)
        grouped = postings_df.groupBy("customer", "date", "invalid")
        return grouped.agg(
            count("*").alias("postings"), F.sum("revenue").alias("revenue")
        )

    def publish(self, batch_df: DataFrame, version: Version) -> None:
        batch_df, is_valid = materialize(batch_df), isnull("invalid")
        write_tasks = [
            lambda: self.monthly.upsert(version, batch_df.filter(is_valid)),
            lambda: self.quarantine.append(
                version, batch_df.filter(~is_valid).select("invalid.*")
            ),
        ]
        run_concurrently(self.spark, write_tasks)

    def result(self) -> DataFrame:
        return self.monthly.read()


class CustomerActivity(StreamJob):
    """Tracks each customer's lifetime revenue, first and last purchase, reactivations and status.

    The state stores each customer's set of purchase months, so a late posting can fill a gap.
    """

    feed_schema = REVENUE_POSTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        schema = table(
            customer=STRING,
            lifetime_revenue=MONEY_SUM,
            first_purchase_month=DATE,
            last_purchase_month=DATE,
            active_months=LONG,
            reactivations=LONG,
            status=STRING,
        )
        self.customers = KeyedTable(self.versions, "customers", schema, ["customer"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        totals_df = (
            get_valid_postings(stream_df)
            .groupBy("customer")
            .agg(
                F.sum("revenue").alias("lifetime_revenue"),
                collect_set(when(col("revenue") != 0, col("date"))).alias("months"),
                F.max("date").alias("last_invoice_month"),
            )
        )
        next_months = transform("months", lambda month: add_months(month, 1))
        streak_count = size(array_except("months", next_months))
        return totals_df.withColumns(
            {
                "first_purchase_month": array_min("months"),
                "last_purchase_month": array_max("months"),
                "active_months": size("months"),
                "reactivations": greatest(streak_count - 1, lit(0)),
            }
        )

    def publish(self, batch_df: DataFrame, version: Version) -> None:
        """Upsert the batch, recomputing every status if the latest month or thresholds changed."""
        batch_df = materialize(batch_df)
        previous_version = self.versions.latest()
        previous_basis = (
            previous_version.notes.get("basis") if previous_version else None
        )
        batch_max_month = F.max(to_month_index("last_invoice_month"))
        as_of_month = batch_df.select(
            greatest(batch_max_month, lit(previous_basis and previous_basis[0]))
        ).first()[0]
        status_thresholds = [self.thresholds.active_max, self.thresholds.inactive_max]
        version.notes["basis"] = [as_of_month, *status_thresholds]

        current_status = status(
            lit(as_of_month) - to_month_index("last_purchase_month"), self.thresholds
        )
        if version.notes["basis"] == previous_basis:
            self.customers.upsert(
                version, batch_df.withColumn("status", current_status)
            )
        else:
            other_customers_df = self.customers.read().join(
                batch_df, "customer", "left_anti"
            )
            all_customers_df = other_customers_df.unionByName(
                batch_df, allowMissingColumns=True
            )
            self.customers.replace(
                version, all_customers_df.withColumn("status", current_status)
            )

    def result(self) -> DataFrame:
        return self.customers.read()


class NewNames(StreamJob):
    """Queues names missing from ``mapping`` for review, with their first spelling and revenue."""

    feed_schema = REVENUE_POSTINGS

    def __init__(
        self, spark: SparkSession, folder: str, mapping: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.mapping = mapping
        schema = table(
            customer=STRING,
            first_posting_id=LONG,
            first_spelling=STRING,
            postings=LONG,
            revenue=MONEY_SUM,
        )
        self.queue = KeyedTable(self.versions, "queue", schema, ["customer"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        first_posting = F.min(struct("received_at", "posting_id", "customer_raw"))
        return (
            get_valid_postings(stream_df)
            .groupBy("customer")
            .agg(
                first_posting.posting_id.alias("first_posting_id"),
                first_posting.customer_raw.alias("first_spelling"),
                count("*").alias("postings"),
                F.sum("revenue").alias("revenue"),
            )
        )

    def publish(self, batch_df: DataFrame, version: Version) -> None:
        self.queue.upsert(version, self._unknown(batch_df))

    def result(self) -> DataFrame:
        """Return the review queue, excluding names since added to the master mapping."""
        return self._unknown(self.queue.read())

    def _unknown(self, names_df: DataFrame) -> DataFrame:
        if self.mapping is None:
            return names_df
        mapped_df = self.mapping.select(col(NAME).alias("customer"))
        return names_df.join(mapped_df, "customer", "left_anti")
