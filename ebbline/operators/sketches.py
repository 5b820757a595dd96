"""Sketch-based estimates whose shuffle and output stay small regardless of customer count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ebbline.functions.arrays import prefix_sums
from ebbline.functions.money import safe_divide
from ebbline.operators.book import WINDOWS
from ebbline.operators.joins import join_ledger_attributes
from ebbline.schemas import LONG, MONEY_SUM
from ebbline.session import materialize

# 2**14 registers give a standard error of 0.8% and exact counts for small sets.
HLL_LG_CONFIG_K = 14
# The relative rank error of a cutoff is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_active_customers(
    revenue: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Estimate the number of distinct active customers in each complete window.

    A single scan builds one HyperLogLog sketch per month; each window unions its monthly sketches.
    """
    # Hash the name first, because the sketch ignores empty strings.
    customer_hash = when(col("revenue") != 0, xxhash64("customer"))
    sketch = hll_sketch_agg(customer_hash, HLL_LG_CONFIG_K).alias("buyers")
    monthly_sketches = materialize(
        revenue.groupBy(col("date").alias("month")).agg(sketch)
    )
    dates = monthly_sketches.agg(sort_array(collect_list("month")).alias("dates"))

    month_idx = array_position("dates", col("month")).cast("int")
    length = col("window_months")
    window_end_dates = F.slice(
        "dates", greatest(month_idx, length), least(month_idx, length)
    )
    return (
        join_ledger_attributes(monthly_sketches, dates)
        .withColumn("window_months", explode(lit(list(windows))))
        .withColumn("date", explode(window_end_dates))
        .groupBy("window_months", "date")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"))
    )


def estimate_pareto_curve(customers: DataFrame) -> DataFrame:
    """Estimate the Pareto curve at each integer ``customer_pct`` without a global sort.

    A quantile sketch picks a cutoff near each target rank. Exact counts and sums per bucket between
    cutoffs then give the cumulative revenue at the nearest rank whose value equals the cutoff.
    """
    revenues = materialize(customers.select("lifetime_revenue"))
    revenue = col("lifetime_revenue").cast("double")
    cutoff = col("cutoff_revenue")
    quantiles = percentile_approx(
        -revenue, [pct / 100 for pct in range(1, 101)], QUANTILE_ACCURACY
    )
    cutoffs = materialize(
        revenues.agg(transform(quantiles, lambda x: 0.0 - x).alias("cutoffs"))
    )

    bucket = struct(cutoff, "customers", "tied", "revenue")
    buckets = (
        join_ledger_attributes(revenues, cutoffs)
        .withColumn(
            "cutoff_revenue", array_max(F.filter("cutoffs", lambda x: x <= revenue))
        )
        .groupBy("cutoff_revenue")
        .agg(
            count("*").alias("customers"),
            count_if(revenue == cutoff).alias("tied"),
            F.sum("lifetime_revenue").alias("revenue"),
        )
        .agg(sort_array(collect_list(bucket), asc=False).alias("bands"))
        .withColumn("ranks", prefix_sums("bands.customers", LONG))
        .withColumn("sums", prefix_sums("bands.revenue", MONEY_SUM))
    )

    customer_pct = col("offset") + 1
    bucket_idx = array_position("bands.cutoff_revenue", cutoff).cast("int")
    target_rank = ceil(element_at("ranks", -1) * customer_pct / 100)
    excess_count = greatest(get("ranks", bucket_idx) - target_rank, lit(0))
    excluded_ties = least(excess_count, element_at("bands.tied", bucket_idx) - 1)
    cumulative_revenue = get("sums", bucket_idx) - excluded_ties * cutoff
    return (
        join_ledger_attributes(buckets, cutoffs)
        .select("*", posexplode("cutoffs").alias("offset", "cutoff_revenue"))
        .select(
            customer_pct.alias("customer_pct"),
            "cutoff_revenue",
            (safe_divide(cumulative_revenue, element_at("sums", -1)) * 100).alias(
                "revenue_pct"
            ),
        )
    )
