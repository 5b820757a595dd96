"""Queries that train and publish a model, then return its scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.models import forecast, lapse, match_review, styles
from ebbline.queries.common import create_scratch_outputs, cast_decimals_to_double
from ebbline.sources.tables import read_table


def lapse_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted lapse risk and actual outcome for the final (holdout) year."""
    detail = read_table(spark, data_dir, "revenue_detail")
    return lapse.publish_lapse_risk(detail, create_scratch_outputs(spark)).read(
        lapse.HELD_OUT_RISKS
    )


def revenue_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's forecast, trailing baseline and actual revenue for the final (holdout) year."""
    detail = read_table(spark, data_dir, "revenue_detail")
    version = forecast.publish_forecast(detail, create_scratch_outputs(spark))
    return cast_decimals_to_double(version.read(forecast.HELD_OUT_FORECASTS))


def buying_style_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with purchases to one of five buying-style clusters."""
    detail = read_table(spark, data_dir, "revenue_detail")
    version = styles.publish_buying_styles(detail, create_scratch_outputs(spark))
    return cast_decimals_to_double(version.read(styles.MEMBERS))


def match_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the names in each flagged link refer to the same customer."""
    links = read_table(spark, data_dir, "name_links")
    version = match_review.publish_match_model(links, create_scratch_outputs(spark))
    return version.read(match_review.SCORED_LINKS).drop("same_customer")
