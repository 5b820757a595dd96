"""Tests for model accuracy on holdout data and for the absence of data leakage."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when, zeroifnull

from ebbline.models import forecast, lapse, match_review, styles
from ebbline.models.fitting import MODEL, QUALITY
from ebbline.models.snapshots import build_customer_snapshots, select_training_snapshots
from ebbline.queries import predictions, predictions_sql
from ebbline.queries.common import cast_decimals_to_double
from ebbline.schemas import REVENUE_DETAIL
from ebbline.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    make_detail_row,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
)

SAMPLE_DATASETS = ["sample", "large_sample"]


def area_under_roc(scores, labels) -> float:
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return rank_sum / num_positives / (~labels).sum()


def assert_scores_close(left_df, right_df) -> None:
    """Assert that two (key, score) DataFrames match, tolerating rounding due to summation order."""
    assert dict(collect_sorted_rows(left_df)) == pytest.approx(
        dict(collect_sorted_rows(right_df)), rel=1e-7, abs=1e-9
    )


@pytest.mark.parametrize("folder", SAMPLE_DATASETS)
def test_lapse_risk_meets_auc_threshold_and_is_calibrated(
    spark, request, outputs, folder
):
    data_dir = request.getfixturevalue(folder)
    version = lapse.publish_lapse_risk(
        read_table(spark, data_dir, "revenue_detail"), outputs
    )
    risks = version.read(lapse.HELD_OUT_RISKS).toPandas()
    auc = area_under_roc(risks.lapse_probability, risks.lapsed)
    assert auc >= 0.78
    assert risks.lapse_probability.mean() == pytest.approx(
        risks.lapsed.mean(), abs=0.08
    )
    assert version.read(QUALITY).first().area_under_roc == pytest.approx(auc, abs=0.005)
    assert version.read(lapse.CURRENT_RISKS).count() > 0
    saved_model = LogisticRegressionModel.load(version.path_of(MODEL))
    assert saved_model.numFeatures == len(version.notes["features"])


@pytest.mark.parametrize("folder", SAMPLE_DATASETS)
def test_forecast_outperforms_trailing_revenue_baseline(
    spark, request, outputs, folder
):
    data_dir = request.getfixturevalue(folder)
    version = forecast.publish_forecast(
        read_table(spark, data_dir, "revenue_detail"), outputs
    )
    holdout = cast_decimals_to_double(
        version.read(forecast.HELD_OUT_FORECASTS)
    ).toPandas()
    errors = (
        holdout[["predicted_revenue", "baseline_revenue"]]
        .sub(holdout.actual_revenue, axis=0)
        .abs()
    )
    model_mae, baseline_mae = errors.mean()
    assert model_mae < baseline_mae
    assert tuple(version.read(QUALITY).first()) == pytest.approx(
        (len(holdout), model_mae, baseline_mae)
    )
    assert version.read(forecast.CURRENT_FORECASTS).count() >= len(holdout)
    saved_model = LinearRegressionModel.load(version.path_of(MODEL))
    assert saved_model.numFeatures == len(version.notes["features"])


def test_training_set_includes_every_labeled_year_before_holdout(spark):
    months = [offset for offset in range(108) if not 36 <= offset < 48]
    detail_df = create_df(
        spark, [make_detail_row("A", offset, 1) for offset in months], REVENUE_DETAIL
    )
    training_df = select_training_snapshots(build_customer_snapshots(detail_df)).select(
        "years_back", "purchases", "lapsed"
    )
    expected = {2: 72, 3: 60, 4: 48, 5: 36, 7: 24, 8: 12}
    assert collect_sorted_rows(training_df) == [
        (*snapshot, False) for snapshot in expected.items()
    ]


def test_forecast_is_robust_to_one_mispredicted_key_account(spark, outputs):
    """Small customers lapse permanently, while the key account only pauses for two months."""
    rows = [
        make_detail_row(f"S{n}", offset, 10)
        for n in range(60)
        for offset in range(20, 34)
    ]
    rows += [
        make_detail_row("KEY", offset, 1000)
        for offset in range(48)
        if offset not in (34, 35)
    ]
    version = forecast.publish_forecast(create_df(spark, rows, REVENUE_DETAIL), outputs)
    _, model_mae, baseline_mae = version.read(QUALITY).first()
    assert model_mae < baseline_mae


@pytest.mark.parametrize(
    "publish", [lapse.publish_lapse_risk, forecast.publish_forecast]
)
def test_holdout_year_does_not_leak_into_predictions(spark, sample, outputs, publish):
    detail_df = read_table(spark, sample, "revenue_detail")
    cutoff = detail_df.select(add_months(F.max("date"), -12)).first()[0]
    inverted_revenue = when(col("date") <= cutoff, col("revenue")).when(
        col("revenue") == 0, 5
    )
    altered_df = detail_df.withColumn("revenue", zeroifnull(inverted_revenue))
    results = [publish(df, outputs).read("held_out") for df in (detail_df, altered_df)]
    assert_scores_close(*[result.select(result.columns[:2]) for result in results])


@pytest.mark.parametrize("folder", ["small_sample", *SAMPLE_DATASETS])
def test_buying_style_clusters_explain_most_variance(spark, request, outputs, folder):
    data_dir = request.getfixturevalue(folder)
    version = styles.publish_buying_styles(
        read_table(spark, data_dir, "revenue_detail"), outputs
    )
    members = cast_decimals_to_double(version.read(styles.MEMBERS)).toPandas()
    features = members[["activity_ratio"]].assign(
        tenure=np.log(members.tenure_months),
        gap=np.log1p(members.avg_gap_months),
        revenue=np.log1p(members.lifetime_revenue.clip(lower=0)),
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(members.pattern_group).transform("mean")
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()
    cluster_sizes = dict(
        collect_sorted_rows(
            version.read(styles.GROUPS).select("pattern_group", "customers")
        )
    )
    assert cluster_sizes == members.pattern_group.value_counts().to_dict()
    assert list(cluster_sizes) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("folder", SAMPLE_DATASETS)
def test_match_model_meets_auc_threshold_on_test_set(spark, request, outputs, folder):
    links_df = read_table(spark, request.getfixturevalue(folder), "name_links")
    version = match_review.publish_match_model(links_df, outputs)
    test_set = version.read(match_review.SCORED_LINKS).where("role = 'test'").toPandas()
    auc = area_under_roc(test_set.match_probability, test_set.same_customer)
    assert auc >= 0.75
    assert version.read(QUALITY).first().area_under_roc == pytest.approx(auc, abs=0.005)


def test_match_model_ignores_name_order_grades_and_test_labels(spark, sample, outputs):
    links_df = read_table(spark, sample, "name_links")
    altered_df = links_df.withColumns(
        {
            "customer1": col("customer2"),
            "customer2": col("customer1"),
            "grade": lit("LOW"),
            "same_customer": col("same_customer") != (col("link_id") % 5 == 0),
        }
    )
    versions = [
        match_review.publish_match_model(df, outputs) for df in (links_df, altered_df)
    ]
    scored_dfs = [version.read(match_review.SCORED_LINKS) for version in versions]
    assert_scores_close(
        *[df.select("link_id", "match_probability") for df in scored_dfs]
    )


@pytest.mark.parametrize("folder", ["sample", "awkward", "brief", "empty"])
@pytest.mark.parametrize(
    ("query", "learned", "sql"),
    [
        (
            predictions.lapse_risk_model,
            "lapse_probability",
            predictions_sql.LAPSE_OUTCOMES,
        ),
        (
            predictions.revenue_forecast_model,
            "predicted_revenue",
            predictions_sql.YEAR_ON_YEAR,
        ),
        (
            predictions.buying_style_groups,
            "pattern_group",
            predictions_sql.STYLE_MEASURES,
        ),
        (
            predictions.match_review_model,
            "match_probability",
            predictions_sql.LINK_ROLES,
        ),
    ],
    ids=["lapse", "forecast", "styles", "match"],
)
def test_all_rows_are_scored_even_with_limited_history(
    spark, request, folder, query, learned, sql
):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir).toArrow()
    assert np.isfinite(result[learned].to_numpy()).all()
    assert_tables_equal(result.drop(learned), run_duckdb_sql(sql, data_dir))
