"""Shared helpers for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.batches import value_lengths


def has_valid_embedding() -> Column:
    """Return whether a row has a ``vec_id`` and a finite, nonzero ``embedding``. Never null."""
    is_finite = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)"
    return F.expr(
        f"(vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)) IS TRUE"
    )


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    values = pc.list_flatten(embeddings).to_numpy()
    if len(values) == len(embeddings) * dimension:
        return values.astype(float).reshape(len(embeddings), dimension)
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < value_lengths(embeddings)[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by its largest absolute value to avoid overflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
