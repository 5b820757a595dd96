import math

import numpy as np
import pytest

from ebbline.errors import InvalidInputError
from ebbline.llm.embedding_duplicates import find_embedding_duplicates
from ebbline.llm.lattice import ROOTS, LatticeHash, is_home_cell_in, nearest_e8
from ebbline.llm.signs import max_hamming_distance, compute_sign_bits
from tests.llm.corpora import brute_force_component_ids, add_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_embedding_duplicates(spark, rows, **options):
    return collect_sorted_rows(
        find_embedding_duplicates(
            add_conflicting_columns(create_df(spark, rows, SCHEMA)), **options
        )
    )


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(size=(500, 8)) * 3
    nearest = nearest_e8(points)
    assert len(ROOTS) == 240 and not (nearest.sum(axis=1) % 2).any()
    assert (
        set(np.unique(nearest % 1)) == {0, 0.5}
        and not np.ptp(nearest % 1, axis=1).any()
    )
    neighbor_distances = np.linalg.norm((points - nearest)[:, None] - ROOTS, axis=2)
    assert (
        np.linalg.norm(points - nearest, axis=1) <= neighbor_distances.min(axis=1)
    ).all()


@pytest.mark.parametrize(
    "cosine, vectors, dimensions",
    [(0.93, 10**4, 64), (0.93, 10**9, 300), (0.8, 10**4, 32)],
)
def test_collision_rate_is_high_at_threshold_and_low_for_random_pairs(
    cosine, vectors, dimensions
):
    rng = np.random.default_rng(1)
    lsh = LatticeHash.tuned(cosine, vectors, 0.999)
    base_vectors = normalize_vectors(rng.normal(size=(1000, dimensions)))

    def collision_rate(other_vectors):
        cells = [
            (lsh.cells(base_vectors, t), lsh.cells(other_vectors, t))
            for t in range(lsh.tables)
        ]
        return np.any(
            [is_home_cell_in(a, b) | is_home_cell_in(b, a) for a, b in cells], axis=0
        ).mean()

    assert collision_rate(rotate_to_cosine(base_vectors, cosine, rng)) >= 0.99
    assert collision_rate(base_vectors[::-1]) < (0.01 if cosine > 0.9 else 0.3)


def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(spark, scattered):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.normal(size=(60, 24)))
    vectors = [
        *centroids,
        *rotate_to_cosine(centroids, 0.94, rng),
        *rotate_to_cosine(centroids, 0.92, rng),
    ]
    vectors += [centroids[3]] * 40
    for centroid_index, cosine, count in [
        (0, 0.995, 150),
        (0, 0.96, 40),
        (1, 0.97, 70),
    ]:
        vectors += list(
            rotate_to_cosine(
                np.tile(centroids[centroid_index], (count, 1)), cosine, rng
            )
        )
    for _ in range(40):
        vectors.append(rotate_to_cosine(vectors[-1], 0.95, rng))
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.choice([0, 0, 0, 1], len(vectors))

    adjacency = (np.array(vectors) @ np.array(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = brute_force_component_ids(ids, lambda i, j: adjacency[i, j])
    degrees = adjacency.sum(axis=1) - 1
    expected = [
        (i, n, component_id, i == component_id)
        for i, n, component_id in zip(ids, degrees, component_ids, strict=True)
    ]
    rows = list(zip(ids, vectors, labels, strict=True))
    assert run_embedding_duplicates(
        spark, rows, recall=1 - 1e-7, block_rows=16
    ) == sort_rows(expected)


def test_sign_bit_filter_meets_target_recall_and_rejects_random_pairs():
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(20_000, 64)))

    def pass_rate(other_vectors, miss_rate):
        distances = np.bitwise_count(
            (compute_sign_bits(base_vectors) ^ compute_sign_bits(other_vectors)).view(
                np.uint64
            )
        ).sum(axis=1)
        return (distances <= max_hamming_distance(0.93, miss_rate)).mean()

    assert 0.99 <= pass_rate(rotate_to_cosine(base_vectors, 0.93, rng), 0.01) < 1
    assert pass_rate(rotate_to_cosine(base_vectors, 0.93, rng), 1e-7) == 1
    assert pass_rate(base_vectors[::-1], 1e-5) < 0.001
    assert (
        compute_sign_bits(np.pad(base_vectors, [(0, 0), (0, 9)]))
        == compute_sign_bits(base_vectors)
    ).all()


def test_one_pass_per_hash_table_matches_single_pass(spark):
    rng = np.random.default_rng(4)
    centroids = normalize_vectors(rng.normal(size=(200, 16)))
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            [*centroids, *rotate_to_cosine(centroids, 0.99, rng)]
        )
    ]
    single_pass_rows = run_embedding_duplicates(
        spark, rows, hashing=LatticeHash(tables=3)
    )
    assert sum(row[1] for row in single_pass_rows) > 380
    assert (
        run_embedding_duplicates(
            spark, rows, hashing=LatticeHash(tables=3), pass_bytes=1
        )
        == single_pass_rows
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(14, [1.0, 2.0], None), (15, [1.0, 2.0], None)]
    rows += [(16, [1.0, 2.0], 1), (17, [1.0, 2.0, 0.0], 0)]
    expected = [(n, 0, n, True) for n in range(18)]

    rows += [(20, [1.0, 2.0], 0)] * 2 + [
        (21, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
    ]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    rows += [
        (30, [100.0, 0, 0, 0, 0, 0], 0),
        (31, [93.0, 36, 7, 2, 1, 1], 0),
        (None, [5.0], 0),
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False), (None, 0, None, True)]
    assert run_embedding_duplicates(spark, rows) == sort_rows(expected)


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert run_embedding_duplicates(spark, []) == []
    with pytest.raises(InvalidInputError):
        run_embedding_duplicates(spark, [], recall=1)
