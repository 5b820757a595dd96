"""Predict which customers will make no purchase in the next twelve months.

A fixed churn threshold treats yearly and monthly buyers alike. The model instead compares each
customer's inactivity with its own typical gaps between purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, when

from ebbline.models import fitting
from ebbline.models.snapshots import (
    CURRENT,
    HELD_OUT,
    build_customer_snapshots,
    select_training_snapshots,
    select_snapshot_year,
)
from ebbline.plans.outputs import Outputs
from ebbline.sources.versions import Version
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

HELD_OUT_RISKS = "held_out"
CURRENT_RISKS = "current"
PROBABILITY = "lapse_probability"


def _features() -> dict[str, Column]:
    months_inactive = col("months_since")
    purchases = col("purchases")
    return {
        "silence": months_inactive,
        "log_silence": log1p(months_inactive),
        "silence_per_usual_gap": log1p("overdue"),
        "silence_per_longest_gap": log1p(months_inactive / (col("max_gap") + 1)),
        "bought_once": purchases == 1,
        "silence_after_only_purchase": when(
            purchases == 1, log1p(months_inactive)
        ).otherwise(0),
        "purchases": log1p(purchases),
        "purchases_3m": col("purchases_3m"),
        "purchases_12m": col("purchases_12m"),
        "usual_gap": log1p("avg_gap"),
        "activity_ratio": col("activity_ratio"),
        "age": log1p("age"),
        "purchase_size": log1p(greatest("revenue_so_far", lit(0)) / purchases),
    }


def publish_lapse_risk(
    revenue: DataFrame, outputs: Outputs, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Version:
    """Train on past years; publish the model, held-out scores and metrics, and current risk scores.

    Customers already classified as churned are excluded.
    """
    features = _features()
    snapshots_df = (
        build_customer_snapshots(revenue)
        .filter(col("months_since") <= thresholds.inactive_max)
        .withColumn("features", fitting.feature_vector(features.values()))
    )
    model = fitting.fit_classifier(
        select_training_snapshots(snapshots_df), "lapsed", len(features)
    )
    risks_df = fitting.with_probability(model, snapshots_df, PROBABILITY)
    with outputs.lapse_risk.publishing(features=list(features)) as version:
        model.save(version.path_of(fitting.MODEL))
        version.write_all(
            {
                HELD_OUT_RISKS: select_snapshot_year(risks_df, HELD_OUT).select(
                    "customer", PROBABILITY, "lapsed"
                ),
                CURRENT_RISKS: select_snapshot_year(risks_df, CURRENT).select(
                    "customer", "as_of", PROBABILITY
                ),
            }
        )
        metrics_df = fitting.evaluate_classifier(
            version.read(HELD_OUT_RISKS), PROBABILITY, "lapsed"
        )
        version.write(fitting.QUALITY, metrics_df)
    return version
