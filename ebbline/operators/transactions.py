"""Derive monthly revenue from transactions (invoice postings or orders) instead of sheets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lead,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from ebbline.functions.classes import status
from ebbline.functions.money import sum_if
from ebbline.functions.months import month_diff
from ebbline.functions.names import normalize_name, trim_whitespace
from ebbline.operators.book import TTM
from ebbline.operators.joins import join_ledger_attributes
from ebbline.operators.mapping import apply_mapping
from ebbline.operators.revenue import monthly_revenue
from ebbline.schemas import MONEY
from ebbline.session import materialize
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds


def _posting_error_reason() -> Column:
    has_no_name = coalesce(trim_whitespace("customer_raw"), lit("")) == ""
    return when(isnull("invoice_date"), "no_invoice_date").when(
        has_no_name, "no_customer"
    )


def _deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Drop redelivered postings, mostly before the shuffle, since one posting can be a hot key.

    Streaming deduplication state is kept indefinitely: postings are accepted however late they
    arrive, so no watermark can rule out a later duplicate.
    """
    if not postings.isStreaming:
        return postings.distinct()

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["posting_id"], return_index=True)[1])

    return postings.mapInArrow(deduplicate_batches, postings.schema).dropDuplicates(
        ["posting_id"]
    )


def get_invalid_postings(postings: DataFrame) -> DataFrame:
    """Return deduplicated invalid postings with their ``reason``. Supports streaming input."""
    return _deduplicate_postings(
        postings.withColumn("reason", _posting_error_reason()).dropna(subset="reason")
    )


def get_valid_postings(postings: DataFrame) -> DataFrame:
    """Return deduplicated valid postings with a normalized ``customer`` and the month as ``date``.

    Null amounts become 0. Supports streaming input.
    """
    return _normalize_postings(
        _deduplicate_postings(postings.filter(_posting_error_reason().isNull()))
    )


def validate_postings(postings: DataFrame) -> DataFrame:
    """Like `get_valid_postings`, but retain invalid rows, copying each into an ``invalid`` struct."""
    error_record = struct(*postings.columns, _posting_error_reason().alias("reason"))
    invalid = when(_posting_error_reason().isNotNull(), error_record)
    return _normalize_postings(
        _deduplicate_postings(postings).withColumn("invalid", invalid)
    )


def _normalize_postings(postings: DataFrame) -> DataFrame:
    return postings.withColumns(
        {
            "customer": normalize_name("customer_raw"),
            "date": trunc("invoice_date", "month"),
            "revenue": zeroifnull("revenue"),
        }
    )


def build_detail_from_postings(
    postings: DataFrame, mapping: DataFrame | None = None
) -> DataFrame:
    """Build one revenue row per customer and month, from the first invoice to the end of the data.

    Months without invoices are zero-filled, as on a sheet, so trailing windows span calendar months.
    """
    revenue_sum = F.sum("revenue").alias("revenue")
    monthly_by_name = (
        get_valid_postings(postings).groupBy("customer", "date").agg(revenue_sum)
    )
    monthly = materialize(
        apply_mapping(monthly_by_name, mapping)
        .groupBy("customer", "date")
        .agg(revenue_sum)
    )
    next_invoice_month = lead("date").over(
        Window.partitionBy("customer").orderBy("date")
    )
    gap_months = coalesce(
        month_diff("date", next_invoice_month) - 1, month_diff("date", "data_end")
    )
    date = add_months("date", col("offset"))
    revenue = when(col("offset") == 0, col("revenue")).otherwise(0)
    return (
        join_ledger_attributes(monthly, monthly.agg(F.max("date").alias("data_end")))
        .withColumn("idle", gap_months.cast("int"))
        .withColumn("offset", explode(sequence(lit(0), "idle")))
        .select(
            date.alias("date"),
            year(date).alias("year"),
            month(date).alias("month"),
            "customer",
            revenue.cast(MONEY).alias("revenue"),
        )
    )


def order_customer_status(
    orders: DataFrame, customers: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute revenue, activity and status for customers with orders, grouped by normalized name."""
    order_lines = orders.dropna(subset="o_orderdate").select(
        col("o_custkey").alias("customer"),
        trunc(col("o_orderdate").cast("date"), "month").alias("date"),
        zeroifnull(col("o_totalprice").try_cast(MONEY)).alias("revenue"),
    )
    names = customers.select("c_custkey", normalize_name("c_name").alias("customer"))
    monthly = materialize(
        monthly_revenue(order_lines)
        .withColumnRenamed("customer", "c_custkey")
        .join(names.filter(col("customer") != ""), "c_custkey")
        .groupBy("customer", "date")
        .agg(F.sum("revenue").alias("revenue"), bool_or("is_active").alias("is_active"))
    )
    date_range = monthly.agg(
        F.max("date").alias("data_end"),
        (month_diff(F.min("date"), F.max("date")) + 1 >= TTM).alias("spans_a_year"),
    )
    ttm_revenue = sum_if(month_diff("date", "data_end") < TTM, "revenue")
    last_purchase = F.max(when(col("is_active"), col("date")))
    return (
        join_ledger_attributes(monthly, date_range)
        .groupBy("customer")
        .agg(
            F.sum("revenue").alias("lifetime_revenue"),
            when(bool_or("spans_a_year"), ttm_revenue).alias("ttm_revenue_last"),
            count_if("is_active").alias("active_months"),
            last_purchase.alias("last_purchase_month"),
            month_diff(last_purchase, F.max("data_end")).alias("months_since"),
        )
        .withColumn("status", status(col("months_since"), thresholds))
    )
