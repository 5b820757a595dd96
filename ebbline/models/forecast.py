"""Forecast each customer's revenue for the next twelve months.

A trailing-revenue baseline overestimates one-off purchases and steady buyers who have stopped. The
model learns how much of its recent and sustained run rate a customer retains, separately for steady
and irregular buyers who are still on schedule, and predicts zero for the rest. Forecasts for key
accounts stay near the baseline, since a single error there could outweigh all others.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    col,
    count,
    greatest,
    least,
    lit,
    signum,
    sqrt,
    when,
)

from ebbline.models import fitting
from ebbline.models.snapshots import (
    CURRENT,
    HELD_OUT,
    MONTHS_PER_YEAR,
    build_customer_snapshots,
    select_training_snapshots,
    select_snapshot_year,
)
from ebbline.plans.outputs import Outputs
from ebbline.session import materialize
from ebbline.sources.versions import Version

HELD_OUT_FORECASTS = "held_out"
CURRENT_FORECASTS = "current"

STEADY_ACTIVITY_RATIO = 0.7
STEADY_MIN_PURCHASES = 3
# Maximum inactivity that still counts as on schedule: in months for steady buyers, but in
# multiples of the average purchase interval for irregular buyers.
STEADY_MAX_INACTIVE_MONTHS = 1
IRREGULAR_MAX_INACTIVE_MONTHS = 2

IRLS_ITERATIONS = 5
# Residuals below this fraction of a customer's size all get the same weight.
RESIDUAL_FLOOR = 0.01
# Cap on one customer's adjustment to the baseline, as a share of the total absolute adjustment.
MAX_ADJUSTMENT_SHARE = 0.02


def _features() -> dict[str, Column]:
    """Build annualized revenue rates per buyer segment. Taking the lower of two ignores spikes."""
    purchases = col("purchases")
    age = col("age")
    months_inactive = col("months_since")
    is_steady = (col("activity_ratio") >= STEADY_ACTIVITY_RATIO) & (
        purchases >= STEADY_MIN_PURCHASES
    )
    is_active_steady = is_steady & (months_inactive <= STEADY_MAX_INACTIVE_MONTHS)
    is_on_schedule = (col("overdue") <= IRREGULAR_MAX_INACTIVE_MONTHS) | (
        months_inactive <= col("max_gap")
    )
    is_active_irregular = ~is_steady & (purchases > 1) & is_on_schedule

    def annualize_revenue(months: int) -> Column:
        return (
            col(f"revenue_{months}m").cast("double")
            * MONTHS_PER_YEAR
            / least(age, lit(months))
        )

    lifetime_rate = (
        col("revenue_so_far").cast("double")
        * MONTHS_PER_YEAR
        / greatest(age, lit(MONTHS_PER_YEAR))
    )
    segment_rates = {
        "steady_last_quarter": (is_active_steady, annualize_revenue(3)),
        "steady_sustained": (
            is_active_steady,
            least(annualize_revenue(6), annualize_revenue(MONTHS_PER_YEAR)),
        ),
        "irregular_sustained": (
            is_active_irregular,
            least(col("revenue_12m").cast("double"), lifetime_rate),
        ),
    }
    return {
        name: when(in_segment, rate).otherwise(0.0)
        for name, (in_segment, rate) in segment_rates.items()
    }


def _fit_lad_regression(
    snapshots_df: DataFrame, num_features: int
) -> LinearRegressionModel:
    """Fit a least absolute deviations regression by iteratively reweighted least squares.

    Squared error would be too sensitive to rare large orders. Residuals are weighted by the inverse
    square root of the customer's size, so key accounts don't dominate the fit.
    """
    examples_df = materialize(
        snapshots_df.select(
            "features", "size", col("next_revenue").cast("double").alias("label")
        )
    )
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    size = col("size")
    weighted_df = examples_df.withColumn("weight", 1 / (size * sqrt(size)))
    for _ in range(IRLS_ITERATIONS):
        model = estimator.fit(
            fitting.add_prior_examples(weighted_df, num_features, [0.0])
        )
        residual = greatest(
            F.abs(col("label") - col("prediction")), size * RESIDUAL_FLOOR
        )
        weighted_df = model.transform(examples_df).withColumn(
            "weight", 1 / (residual * sqrt(size))
        )
    return model


def _with_capped_prediction(predictions_df: DataFrame) -> DataFrame:
    """Add ``predicted_revenue``, capping adjustments at `MAX_ADJUSTMENT_SHARE` of the year's total."""
    baseline = col("revenue_12m").cast("double")
    adjustment = col("prediction") - baseline
    cap = (MAX_ADJUSTMENT_SHARE * F.sum(F.abs(adjustment))).alias("stake")
    caps_df = predictions_df.groupBy("years_back").agg(cap)
    capped_adjustment = signum(adjustment) * least(F.abs(adjustment), "stake")
    # The caps have one row per year, so they are small enough to broadcast.
    joined_df = predictions_df.join(broadcast(caps_df), "years_back")
    return joined_df.withColumn(
        "predicted_revenue", bround(baseline + capped_adjustment, 2)
    )


def publish_forecast(revenue: DataFrame, outputs: Outputs) -> Version:
    """Train on past years; publish the model, held-out forecasts and errors, and current forecasts."""
    features = _features()
    snapshots_df = build_customer_snapshots(revenue).withColumns(
        {
            "features": fitting.feature_vector(features.values()),
            "size": greatest(*map(F.abs, features.values())) + 1,
        }
    )
    model = _fit_lad_regression(select_training_snapshots(snapshots_df), len(features))
    forecasts_df = _with_capped_prediction(
        model.transform(snapshots_df.filter(col("years_back") <= HELD_OUT))
    )
    forecasts_df = forecasts_df.withColumnsRenamed(
        {"revenue_12m": "baseline_revenue", "next_revenue": "actual_revenue"}
    )
    output_cols = ["customer", "predicted_revenue", "baseline_revenue"]
    mae_aggregates = [
        avg(
            F.abs(col(f"{source}_revenue").cast("double") - col("actual_revenue"))
        ).alias(f"{source}_mean_absolute_error")
        for source in ("predicted", "baseline")
    ]
    with outputs.forecast.publishing(features=list(features)) as version:
        model.save(version.path_of(fitting.MODEL))
        version.write_all(
            {
                HELD_OUT_FORECASTS: select_snapshot_year(forecasts_df, HELD_OUT).select(
                    *output_cols, "actual_revenue"
                ),
                CURRENT_FORECASTS: select_snapshot_year(forecasts_df, CURRENT).select(
                    *output_cols, "as_of"
                ),
            }
        )
        metrics_df = version.read(HELD_OUT_FORECASTS).agg(
            count("*").alias("cases"), *mae_aggregates
        )
        version.write(fitting.QUALITY, metrics_df)
    return version
