"""Shared model helpers: feature vectors, and training and evaluating binary classifiers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, bround, col, count, explode, lit

from ebbline.session import materialize

MODEL = "model"
QUALITY = "quality"
CLASSIFIER_PARAMS = {"regParam": 1e-3, "maxIter": 25, "tol": 1e-4}
PRIOR_WEIGHT = 1e-3
# Further digits vary between runs because floating-point summation order is nondeterministic.
PROBABILITY_DECIMALS = 7


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric or boolean ``features`` into an ML vector."""
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def add_prior_examples(
    examples_df: DataFrame, num_features: int, labels: list[float]
) -> DataFrame:
    """Append a low-weight, all-zero (features, label, weight) example for each of ``labels``.

    A new business may have no past outcomes, or only one class. The model then falls back on these
    examples instead of failing; their weight is negligible next to real data.
    """
    prior_df = examples_df.sparkSession.range(1, numPartitions=1).select(
        feature_vector([lit(0)] * num_features).alias("features"),
        explode(lit(labels)).alias("label"),
        lit(PRIOR_WEIGHT).alias("weight"),
    )
    return examples_df.select(*prior_df.columns).union(prior_df)


def fit_classifier(
    df: DataFrame, label_col: str, num_features: int
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean ``label_col`` from ``features``."""
    examples_df = df.withColumns(
        {"label": col(label_col).cast("double"), "weight": lit(1.0)}
    )
    estimator = LogisticRegression(weightCol="weight", **CLASSIFIER_PARAMS)
    return estimator.fit(
        materialize(add_prior_examples(examples_df, num_features, [0.0, 1.0]))
    )


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    positive_probability = bround(
        vector_to_array("probability")[1], PROBABILITY_DECIMALS
    )
    return model.transform(df).select(
        *df.columns, positive_probability.alias(output_col)
    )


def evaluate_classifier(
    df: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row with the case count, predicted and observed rates, and ROC AUC if defined."""
    labelled_df = df.withColumn("label", col(label_col).cast("double"))
    metrics_df = materialize(
        labelled_df.agg(
            count("*").alias("cases"),
            avg(probability_col).alias("predicted_rate"),
            avg("label").alias("observed_rate"),
        )
    )
    auc = None
    if metrics_df.first().observed_rate not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
            labelled_df
        )
    return metrics_df.withColumn("area_under_roc", lit(auc).cast("double"))
