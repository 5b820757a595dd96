"""Cluster customers by buying style (e.g. steady, irregular, one-off) without fixed thresholds."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from ebbline.models.fitting import feature_vector
from ebbline.operators.activity import (
    activity_aggregates,
    gap_aggregates,
    purchase_months,
)
from ebbline.plans.outputs import Outputs
from ebbline.session import run_concurrently, materialize
from ebbline.sources.versions import Version

MEMBERS = "customers"
GROUPS = "groups"
MEASURES = ["activity_ratio", "tenure_months", "avg_gap_months", "lifetime_revenue"]

GROUP_COUNT = 5
# K-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4


def _features() -> list[Column]:
    return [
        col("activity_ratio"),
        log("tenure_months"),
        log1p("avg_gap_months"),
        log1p(greatest("lifetime_revenue", lit(0))),
    ]


def cluster_by_buying_style(
    revenue_df: DataFrame, num_clusters: int = GROUP_COUNT
) -> DataFrame:
    """Return the cluster (``pattern_group``) and `MEASURES` of each customer with a purchase."""
    customers_df = materialize(
        purchase_months(revenue_df.filter(col("revenue") != 0))
        .groupBy("customer")
        .agg(
            F.sum("revenue").alias("lifetime_revenue"),
            *activity_aggregates(),
            *gap_aggregates(),
        )
        .select("customer", *MEASURES)
    )
    features = _features()
    moments = [
        array(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features
    ]
    num_customers, *feature_stats = customers_df.select(count("*"), *moments).first()
    if num_customers == 0:
        return customers_df.select("customer", lit(0).alias("pattern_group"), *MEASURES)
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    features_df = customers_df.withColumn("features", feature_vector(scaled_features))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = partial(
        KMeans, k=num_clusters, tol=1e-2, solver="row", predictionCol="pattern_group"
    )
    fit_jobs = [
        partial(k_means(seed=seed).fit, features_df) for seed in range(NUM_RESTARTS)
    ]
    models = run_concurrently(revenue_df.sparkSession, fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        "customer", "pattern_group", *MEASURES
    )


def publish_buying_styles(revenue_df: DataFrame, outputs: Outputs) -> Version:
    """Publish the cluster assignments, and each cluster's size and mean `MEASURES`."""
    means = [avg(col(name).cast("double")).alias(f"mean_{name}") for name in MEASURES]
    with outputs.buying_styles.publishing() as version:
        version.write(MEMBERS, cluster_by_buying_style(revenue_df))
        by_cluster = version.read(MEMBERS).groupBy("pattern_group")
        version.write(GROUPS, by_cluster.agg(count("*").alias("customers"), *means))
    return version
