import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32

from ebbline.llm import queries
from ebbline.llm.corpus import read_corpus_table
from ebbline.llm.quality import (
    BUCKET_BITS,
    QualityModel,
    assess_quality,
    drop_low_quality,
    fit_logistic,
    ngram_features,
    platt_scaling,
    train_quality_model,
)
from ebbline.llm.words import TokenizedBatch
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    split_words,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id long, quality int"


def make_constant_model(probability):
    return QualityModel(
        np.zeros(2**BUCKET_BITS), math.log(probability / (1 - probability))
    )


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [n for n, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len({start + offset for start in starts for offset in range(8)})
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    repeated_passage = " ".join(f"w{n}" for n in range(15))
    texts = [
        generate_text(0, 19),
        generate_text(0, 20),
        f"{repeated_passage} {generate_text(5, 70)} {repeated_passage}",
        f"{repeated_passage} {generate_text(5, 69)} {repeated_passage}",
        "x " * 8,
        "x " * 9,
        "a\n\n \na\na\r\n a\n \n#*$%&|<>!",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    assert [compute_reference_metrics(text)[-1] for text in texts[:4]] == [
        True,
        False,
        False,
        True,
    ]
    assessed = assess_quality(create_texts_df(spark, rows), make_constant_model(0.7))
    expected = [
        (
            i,
            *compute_reference_metrics(text),
            not compute_reference_metrics(text)[-1],
            "mine",
        )
        for i, text in rows
    ]
    assert collect_sorted_rows(
        assessed.select("doc_id", *METRIC_COLUMNS, "kept", "size")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "probability, tier", [(0.49, "low"), (0.5, "medium"), (0.95, "high")]
)
def test_thresholds_assign_tiers_and_filtering_preserves_columns(
    spark, probability, tier
):
    docs = create_texts_df(spark, [(1, generate_text(0, 50)), (2, None)])
    model = make_constant_model(probability)
    assert {row.tier for row in assess_quality(docs, model).collect()} == {tier}
    assert (
        collect_sorted_rows(drop_low_quality(docs, model))
        == collect_sorted_rows(docs)[: tier != "low"]
    )


def test_features_have_unit_norm_and_are_batch_independent():
    texts = pa.array(["", generate_text(0, 30), "x", generate_text(1, 3000)])
    batch_features = list(ngram_features(texts, TokenizedBatch(texts)))
    for row in (1, 2, 3):
        [(buckets, values)] = ngram_features(
            texts[row : row + 1], TokenizedBatch(texts[row : row + 1])
        )
        assert buckets.tolist() == batch_features[row][0].tolist()
        assert values @ batch_features[row][1] == pytest.approx(1)


def test_regularized_loss_has_zero_gradient_at_fitted_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5)) / 3
    labels = (features[:, 0] + rng.normal(size=200) / 5 > 0).astype(float)
    weights = fit_logistic(
        [(np.arange(5), row) for row in features], labels, penalty=1.0
    )[:5]
    residuals = labels - 1 / (1 + np.exp(-features @ weights))
    assert features.T @ residuals == pytest.approx(weights, abs=1e-3)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * margins))).astype(float)
    assert platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.1)
    assert platt_scaling(-margins, labels)[0] == 0
    assert np.isfinite(platt_scaling(labels, labels)).all()


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_sample):
    docs, labels = (
        read_corpus_table(spark, large_sample, t) for t in ("documents", "labels")
    )
    labeled_docs = docs.join(labels, "doc_id").withColumn(
        "held_out", crc32("text") % 2 == 0
    )
    model = train_quality_model(
        docs, labeled_docs.where("NOT held_out"), 600, bag_bytes=10**6
    )
    predictions = (
        assess_quality(labeled_docs.where("held_out"), model).drop("text").toPandas()
    )
    passed_rules = predictions[~predictions.base_failed]
    assert passed_rules.kept[passed_rules.quality == 1].mean() > 0.995
    assert passed_rules.kept[passed_rules.quality == 0].mean() < 0.03
    assert ((predictions.probability - predictions.quality) ** 2).mean() < 0.02
    assert predictions.probability.mean() == pytest.approx(
        predictions.quality.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(n, 1) for n in range(9)],
        [(1, 1), (2, 0), (2, 1), (3, None), (None, 0), (99, 0)],
    ],
)
def test_falls_back_to_rules_without_examples_of_both_classes(spark, labels):
    docs = create_texts_df(spark, [(n % 9, generate_text(n, 30)) for n in range(12)])
    with pytest.warns(UserWarning, match="No quality model was fitted"):
        model = train_quality_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    predictions = assess_quality(docs, model).select("probability", "tier").distinct()
    assert not model.is_fitted and collect_sorted_rows(predictions) == [(None, None)]
    assert drop_low_quality(docs, model).count() == 12
    assert assess_quality(create_texts_df(spark, []), model).count() == 0


def test_quality_query_learns_from_small_training_set(spark, small_sample):
    predictions = queries.quality_verdicts(spark, small_sample)
    assert predictions.columns[:8] == ["doc_id", *METRIC_COLUMNS, "kept"]
    labeled_predictions = predictions.join(
        read_corpus_table(spark, small_sample, "labels"), "doc_id"
    )
    assert (
        labeled_predictions.where("NOT base_failed AND kept != (quality = 1)").count()
        == 0
    )
