import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, size, transform

from ebbline.errors import InvalidInputError
from ebbline.llm import queries
from ebbline.llm.scatter import cross_products
from ebbline.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpora import write_corpus, add_conflicting_columns
from tests.support import create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("rows", [1, 63, 64, 65, 300])
@pytest.mark.parametrize(
    ("low", "high"), [(5, 6), (-40, 40), (0, 2**17), (-(2**63), 2**63 - 1)]
)
def test_cross_products_are_exact(rows, low, high):
    vectors = np.random.default_rng(rows).integers(low, high, (rows, 5))
    exact_vectors = vectors.astype(object)
    assert (
        cross_products(vectors).tolist() == (exact_vectors.T @ exact_vectors).tolist()
    )


def test_query_matches_numpy_svd(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(int) + 1_000_000
    )
    count = len(points)
    centered = points - points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
    expected = centered @ axes[:32].T / singular_values[:32] * math.sqrt(count)

    result = queries.whitened_embeddings(spark, sample).toArrow()
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: result[name].to_numpy().reshape(count, 32) for name in result.column_names
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] - signs * expected).max() < 1e-8
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == count
    ).all()
    assert (
        actual["deviation"].T == np.square(count * points - points.sum(axis=0)).sum(1)
    ).all()
    assert actual["explained"][0] == pytest.approx(
        singular_values[:32] ** 2 / np.square(singular_values).sum()
    )
    assert 0 < actual["identity_error"].max() < 1e-12


def test_fit_is_invariant_to_large_mean_and_partitioning(spark):
    points = np.random.default_rng(1).integers(0, 9, (200, 4)) * [1, 2, 3, 4]
    base_df, shifted_df = (
        create_df(
            spark,
            list(enumerate((points + shift).astype(float).tolist())),
            VECTORS_SCHEMA,
        )
        for shift in (0, -(2**50))
    )
    models = [
        fit_whitening(df, grid=QuantizationGrid(1))
        for df in (base_df, shifted_df.repartition(7))
    ]
    assert models[0].variances.tolist() == models[1].variances.tolist()
    assert models[0].axes.tolist() == models[1].axes.tolist()
    assert identity_error(shifted_df, models[1]) < 1e-12
    doubled_df = base_df.withColumn(
        "embedding", transform("embedding", lambda x: 2 * x)
    )
    assert identity_error(doubled_df, models[0]) == pytest.approx(3)


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    valid_rows = [
        (1, [0, 0, 5]),
        (1, [0, 0, 5]),
        (None, [3, 0, 5]),
        (2, [0, 6, 5]),
        (3, [2, 4, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [1, None, 2],
        [math.nan, 0, 0],
        [0, -math.inf, 0],
        [1e30, 0, 0],
        [1, 2],
    ]
    df = add_conflicting_columns(
        create_df(
            spark,
            valid_rows + [(9, vector) for vector in invalid_vectors],
            VECTORS_SCHEMA,
        )
    )
    model = fit_whitening(df.withColumn("length", lit(0)), grid=QuantizationGrid(1))
    assert (model.count, model.sums.tolist(), len(model.variances)) == (
        5,
        [5, 10, 25],
        2,
    )

    whitened_df = whiten(df.withColumn("deviation", lit("mine")), model)
    actual_df = whitened_df.select("vec_id", size("whitened"), "deviation", "size")
    expected = [(None, 200), (1, 125), (1, 125), (2, 425), (3, 125)]
    assert collect_sorted_rows(actual_df) == [
        (vec_id, 2, deviation, "mine") for vec_id, deviation in expected
    ]


def test_deviation_is_exact_or_null_on_long_overflow(spark):
    values = [0, 1_518_500_249, 1_518_500_250, 2**40, 2**60]
    model = fit_whitening(
        create_df(spark, [(1, [-1.0]), (2, [1.0])], VECTORS_SCHEMA),
        grid=QuantizationGrid(1),
    )
    df = create_df(
        spark, [(n, [float(value)]) for n, value in enumerate(values)], VECTORS_SCHEMA
    )
    exact_deviations = [(2 * value) ** 2 for value in values]
    expected = [
        (n, deviation if deviation < 2**63 else None)
        for n, deviation in enumerate(exact_deviations)
    ]
    assert (
        collect_sorted_rows(whiten(df, model).select("vec_id", "deviation")) == expected
    )


@pytest.mark.parametrize("vectors", [[], [None, []], [[0.5, 0.25]] * 3])
def test_zero_variance_input_produces_no_components(spark, tmp_path, vectors):
    data_dir = write_corpus(
        tmp_path, [], vectors=[(n, v, None) for n, v in enumerate(vectors)]
    )
    result_df = queries.whitened_embeddings(spark, data_dir)
    assert dict(result_df.dtypes)["explained"] == "double" and result_df.collect() == []


def test_quantization_grid_requires_positive_scale():
    with pytest.raises(InvalidInputError):
        QuantizationGrid(0)
