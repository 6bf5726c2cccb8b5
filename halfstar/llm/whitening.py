"""PCA whitening of embeddings using the shifted CholeskyQR algorithm of Fukaya et al. (2020).

Eigendecomposition of the covariance squares the condition number, which loses the low-variance components. Instead,
the centred matrix ``A`` is factored as ``QR``. Each pass applies the inverses of the triangular factors found so far,
aggregates the Gram matrix across the cluster, and computes its Cholesky factor; a small diagonal shift prevents
breakdown. Once the result is orthonormal, ``R`` is the product of the factors, and its singular vectors are the
principal components.

``Q`` is never materialized, and each task emits only one matrix of size quadratic in the embedding dimension.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import list_array, with_arrow_columns
from halfstar.llm.vectors import as_matrix
from halfstar.sources.filesystem import escape_glob
from halfstar.sources.tables import small_table

log = logging.getLogger(__name__)

EPSILON = np.finfo(float).eps
# Each shifted pass resolves about five more orders of magnitude, so this many passes exhaust double precision.
MAX_PASSES = 5
# Once the Gram matrix's ratio of smallest to largest eigenvalue reaches this value, a final unshifted factor suffices.
ORTHONORMALITY_TOLERANCE = 0.25

SAVED_SCHEMA = (
    "n bigint, unit double, origin array<double>, offset array<double>, "
    "components array<double>, spreads array<double>, explained array<double>"
)


@dataclass(frozen=True)
class Centre:
    """A mean stored as a data point plus an ``offset``, preserving precision for low-variance data far from zero.

    ``unit`` is a power of two near the largest absolute value. Dividing by it prevents overflow when squaring.
    """

    origin: np.ndarray
    offset: np.ndarray | float
    unit: float

    def subtract_from(self, embeddings: pa.Array) -> np.ndarray:
        return (
            as_matrix(embeddings, len(self.origin)) / self.unit
            - self.origin / self.unit
        ) - self.offset


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n`` vectors, with principal ``components`` (unit columns) by descending variance.

    ``spreads`` holds the population standard deviations in multiples of ``centre.unit``, and ``explained`` the
    explained variance ratios. Each component's largest-magnitude entry is positive. Components of equal variance are
    only defined up to rotation.
    """

    n: int
    centre: Centre
    components: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by :meth:`save`. The round trip is bit-exact."""
        n, unit, *arrays = spark.read.parquet(escape_glob(path)).first()
        origin, offset, components, spreads, explained = (
            np.array(values, float) for values in arrays
        )
        return cls(
            n,
            Centre(origin, offset, unit),
            components.reshape(len(origin), len(spreads)),
            spreads,
            explained,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, so that later batches and queries get the same projection."""
        arrays = (
            self.centre.origin,
            self.centre.offset,
            self.components,
            self.spreads,
            self.explained,
        )
        row = (
            self.n,
            self.centre.unit,
            *(np.ravel(values).tolist() for values in arrays),
        )
        small_table(spark, [row], SAVED_SCHEMA).write.parquet(path)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add or overwrite ``whitened``: each ``embedding`` projected onto the components and scaled to unit variance.

        The result is null if the embedding is null, contains a null or non-finite value, or exceeds the fitted dimension.
        """
        is_valid = has_finite_embedding() & (
            F.size("embedding") <= len(self.centre.origin)
        )
        embedding = (
            F.when(is_valid, F.col("embedding"))
            .otherwise(F.array())
            .cast("array<double>")
        )

        def whiten_batch(embeddings: pa.Array) -> list[pa.Array]:
            return [
                list_array(
                    self._whiten(embeddings).ravel(),
                    np.arange(len(embeddings) + 1) * len(self.spreads),
                )
            ]

        whitened = with_arrow_columns(
            rows, whiten_batch, [embedding], "whitened array<double>"
        )
        return whitened.withColumn("whitened", F.when(is_valid, F.col("whitened")))

    def identity_error(self, rows: DataFrame) -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity, or 0 if no row is valid."""
        vectors = rows.filter(
            has_finite_embedding() & (F.size("embedding") <= len(self.centre.origin))
        )
        n, mean, gram = _compute_moments(vectors, self._whiten, len(self.spreads))
        return (
            float(
                np.abs(gram / n - np.outer(mean, mean) - np.eye(len(mean))).max(
                    initial=0
                )
            )
            if n
            else 0.0
        )

    def _whiten(self, embeddings: pa.Array) -> np.ndarray:
        return self.centre.subtract_from(embeddings) @ self.components / self.spreads


def has_finite_embedding() -> Column:
    """Return whether a row has an ``embedding`` that contains only finite values. Never null."""
    return F.expr(
        "forall(embedding, x -> (abs(double(x)) < double('inf')) IS TRUE) IS TRUE"
    )


def fit_whitening(rows: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit the leading principal components of the ``embedding`` column. Other columns are ignored.

    Embeddings that are null or contain a null or non-finite value are skipped. Shorter ones are zero-padded, and zero
    vectors and duplicate rows are included. Directions whose variance is within rounding error can't be scaled to unit
    variance and are dropped, so empty input or a single vector yields no components.
    """
    vectors = rows.filter(has_finite_embedding()).select(
        F.col("embedding").cast("array<double>")
    )
    max_abs = F.max(F.greatest(F.array_max("embedding"), -F.array_min("embedding")))
    origin, dimension, max_abs = vectors.agg(
        F.min("embedding"), F.max(F.size("embedding")), max_abs
    ).first()
    dimension = dimension or 1
    unit = 2.0 ** (int(np.frexp(max_abs or 1.0)[1]) - 1)
    origin = np.pad(np.array(origin or [], float), (0, dimension - len(origin or [])))
    n, offset, _ = _compute_moments(
        vectors, Centre(origin, 0.0, unit).subtract_from, dimension
    )
    centre = Centre(origin, offset, unit)

    _, singular_values, axes = np.linalg.svd(_triangular_factor(vectors, centre))
    rank = np.count_nonzero(
        singular_values > 16 * dimension * EPSILON * singular_values[0]
    )
    top_values = singular_values[:rank][:n_components]
    axes = axes[:rank][:n_components]
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return Whitening(
        n,
        centre,
        axes.T * signs,
        top_values / np.sqrt(n),
        top_values**2 / (singular_values**2).sum(),
    )


def solve_by(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Compute ``rows @ inv(factor)`` for an upper triangular factor, using recursive block substitution."""
    if len(factor) == 1:
        return rows / factor
    half = len(factor) // 2
    left = solve_by(rows[:, :half], factor[:half, :half])
    return np.hstack(
        [
            left,
            solve_by(
                rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
            ),
        ]
    )


def _triangular_factor(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """Compute the ``R`` factor of the centred rows. Each pass shrinks it towards zero in zero-variance directions."""
    dimension, factors = len(centre.origin), []
    for pass_index in range(MAX_PASSES):
        _, _, gram = _compute_moments(
            vectors, partial(_orthogonalise, centre, tuple(factors)), dimension
        )
        min_eigval, max_eigval = np.linalg.eigvalsh(gram)[[0, -1]]
        log.info(
            "Gram pass %d has eigenvalues from %.3g to %.3g",
            pass_index + 1,
            min_eigval,
            max_eigval,
        )
        if max_eigval <= 0:
            return np.zeros_like(gram)
        converged = (
            pass_index > 0 and min_eigval >= ORTHONORMALITY_TOLERANCE * max_eigval
        )
        # Rounding error in the sums shows up as a negative eigenvalue, so the shift needn't grow with the row count.
        shift = (
            0
            if converged
            else 11 * dimension * (dimension + 1) * EPSILON * max_eigval
            + 2 * max(-min_eigval, 0)
        )
        factors.append(np.linalg.cholesky(gram + shift * np.eye(dimension), upper=True))
        if converged:
            break
    return reduce(np.matmul, reversed(factors))


def _orthogonalise(
    centre: Centre, factors: Sequence[np.ndarray], embeddings: pa.Array
) -> np.ndarray:
    return reduce(solve_by, factors, centre.subtract_from(embeddings))


def _compute_moments(
    vectors: DataFrame, preprocess: Callable[[pa.Array], np.ndarray], dimension: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the count, mean and Gram matrix of the preprocessed rows in a single pass."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimension + 1, dimension + 1))
        for batch in batches:
            augmented = np.column_stack(
                [preprocess(batch["embedding"]), np.ones(len(batch))]
            )
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": flat_indices, "value": gram.flat[flat_indices]})

    sums = vectors.select("embedding").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    sums = sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((dimension + 1, dimension + 1))
    upper.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    gram = upper + np.triu(upper, 1).T
    return int(gram[-1, -1]), gram[-1, :-1] / max(gram[-1, -1], 1), gram[:-1, :-1]
