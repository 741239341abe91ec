"""Embeddings as columns and as matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import flat_values


def is_valid_vector(vector: Column) -> Column:
    """False for a vector that is null, empty or zero, or has a component that is null or not finite."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return (is_finite & F.exists(vector, lambda value: value != 0)).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """A row in double precision for each vector. Shorter ones are filled up with zeros."""
    values, offsets = flat_values(vectors)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows at length 1, even if their squares would overflow."""
    scaled = matrix / np.abs(matrix).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner product of each pair of rows. Unlike in a matrix product, equal rows give equal results to the bit."""
    return (left * right).sum(1)


def sample_vectors(
    rows: DataFrame, size: int, dimensions: int, seed: int
) -> np.ndarray:
    """The ``vector`` of up to ``size`` rows, chosen by a hash of all their columns."""
    drawn = (
        rows.orderBy(F.xxhash64(F.lit(seed), *rows.columns))
        .limit(size)
        .select("vector")
    )
    return as_matrix(drawn.toArrow()["vector"], dimensions)
