"""PCA whitening of embeddings: project onto the principal components and scale to unit variance.

Raw embeddings cluster around a common mean and a few dominant directions, which inflates their
cosine similarity. Vectors are quantized to an integer `QuantizationGrid`, so their covariance is
exact (see `scatter`) and independent of partitioning. Floating-point arithmetic starts only after
centring, at the eigendecomposition. Fitting and transforming are scans; no vectors are shuffled.

A vector is invalid if it is null or empty, contains a null, non-finite or out-of-range entry, or
has a different dimension from the fitted vectors. Invalid vectors are excluded from every step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, forall, max_by, struct

from ebbline.errors import InvalidInputError
from ebbline.llm.arrays import to_list_array
from ebbline.llm.batches import Columns, apply_arrow_udf, map_partitions
from ebbline.llm.columns import with_struct_fields
from ebbline.llm.scatter import compute_exact_scatter

_QUANTIZATION_LIMIT = 2**61
_LONG_LIMIT = 2**63
_ENTRIES_PER_BATCH = 2**18


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantize an entry ``c`` to ``floor(scale * c) + offset``. Both terms must stay within ±2^61."""

    scale: float = 4096.0
    offset: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.scale < np.inf and abs(self.offset) < _QUANTIZATION_LIMIT):
            raise InvalidInputError(
                "A grid needs a positive scale, and an offset within ±2^61"
            )

    def holds(self, vector: Column) -> Column:
        """Return whether every entry of ``vector`` is within the quantization range."""
        return forall(
            vector, lambda entry: F.abs(entry) < _QUANTIZATION_LIMIT / self.scale
        )

    def integers(self, vectors: pa.Array) -> np.ndarray:
        """Quantize a non-empty batch of equal-length, in-range ``vectors``, one row per vector."""
        entries = (
            vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
        )
        return np.floor(entries * self.scale).astype(np.int64) + self.offset


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors, with their exact ``sums`` on the ``grid``.

    The columns of ``axes`` are unit eigenvectors of the covariance matrix, sorted by descending
    eigenvalue (``variances``), each with its largest-magnitude entry positive. ``explained`` holds
    their explained variance ratios.
    """

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose ``embedding`` is valid for this model."""
        return _filter_valid_embeddings(df, self.grid, len(self.sums))

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of the quantized ``points``."""
        offsets, remainders = self._from_mean(points)
        return (offsets - remainders / self.count) @ (
            self.axes / np.sqrt(self.variances)
        )

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return each point's exact sum of ``(count * x - sum) ** 2``, or null on int64 overflow."""
        offsets, remainders = self._from_mean(points)
        approx = np.square(offsets * float(self.count) - remainders).sum(axis=1)
        # The float estimate catches large overflows; smaller ones wrap around to a negative value.
        exact = np.square(offsets * self.count - remainders).sum(axis=1)
        return pa.array(exact, mask=(approx > 1.5 * _LONG_LIMIT) | (exact < 0))

    def _from_mean(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the points minus the floored mean, and ``count`` times the mean's fractional part."""
        mean_floor = self.sums // self.count
        remainders = self.sums % self.count
        return points - mean_floor.astype(np.int64), remainders.astype(np.int64)


def fit_whitening(
    df: DataFrame,
    max_components: int = 32,
    grid: QuantizationGrid = QuantizationGrid(),
    dimensions: int | None = None,
) -> Whitening:
    """Fit up to ``max_components`` components on every valid ``embedding``, including duplicates.

    If ``dimensions`` is omitted, an extra scan infers it as the most common vector length, with
    ties going to the larger. Zero-variance directions cannot be scaled and are dropped, so a single
    vector or an empty table yields no components. Components with equal variance are ordered
    deterministically.
    """
    if max_components < 1:
        raise InvalidInputError("Whitening needs at least one component")
    dimensions = dimensions or _infer_dimensions(df, grid)
    vectors_df = _filter_valid_embeddings(df, grid, dimensions).select("embedding")
    scatter = compute_exact_scatter(
        vectors_df, lambda batch: grid.integers(batch[0]), dimensions
    )
    if scatter.count == 0:
        return Whitening(
            grid, 0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), np.zeros(0)
        )

    covariance = (scatter.centred() / scatter.count**2).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances[-1] * dimensions * np.finfo(np.float64).eps * 16
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:max_components]
    variances = variances[top_indices]
    axes = axes[:, top_indices]
    axes = axes * np.sign(
        axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))]
    )
    explained_ratios = variances / np.trace(covariance)
    return Whitening(
        grid, scatter.count, scatter.sums, axes, variances, explained_ratios
    )


def whiten(df: DataFrame, model: Whitening) -> DataFrame:
    """Return the rows with a valid ``embedding``, adding ``whitened`` and ``deviation`` columns.

    ``deviation`` is an outlier score from `Whitening.deviations`. Rows are processed independently,
    so duplicates and null ids pass through. Existing columns with either name are overwritten; all
    others are preserved.
    """

    def whiten_batch(vectors: pa.Array) -> Columns:
        points = model.grid.integers(vectors)
        offsets = np.arange(len(points) + 1) * len(model.variances)
        return [
            to_list_array(model.project(points).ravel(), offsets),
            model.deviations(points),
        ]

    schema = "whitened array<double>, deviation long"
    result_struct = apply_arrow_udf(
        whiten_batch, col("embedding"), schema, _ENTRIES_PER_BATCH
    )
    return with_struct_fields(model.usable(df), result_struct)


def identity_error(df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training data this checks numerical accuracy; on new data it measures drift. Returns 0
    if there are no valid rows or no components.
    """
    size = len(model.variances) + 1

    def accumulate_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        moments = np.zeros((size, size))
        for batch in filter(len, batches):
            whitened = model.project(model.grid.integers(batch[0]))
            whitened = np.column_stack([whitened, np.ones(len(batch))])
            moments += whitened.T @ whitened
        yield [np.arange(moments.size), moments.ravel()]

    partial_sums_df = map_partitions(
        model.usable(df).select("embedding"),
        accumulate_moments,
        "cell long, value double",
    )
    sums, moments = partial_sums_df.groupBy("cell").agg(
        F.sum("value")
    ).toArrow(), np.zeros((size, size))
    moments.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    if not moments[-1, -1]:
        return 0.0
    moments /= moments[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))


def _filter_valid_embeddings(
    df: DataFrame, grid: QuantizationGrid, dimensions: int
) -> DataFrame:
    vector = col("embedding")
    return df.filter((array_size(vector) == (dimensions or None)) & grid.holds(vector))


def _infer_dimensions(df: DataFrame, grid: QuantizationGrid) -> int:
    vector = col("embedding")
    length_counts_df = (
        df.filter(grid.holds(vector))
        .groupBy(array_size(vector).alias("length"))
        .count()
    )
    most_common_length = max_by("length", struct("count", "length"))
    return (
        length_counts_df.filter("length > 0").select(most_common_length).first()[0] or 0
    )
