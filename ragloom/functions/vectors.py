"""Column expressions for embeddings, and helpers that convert them to and from matrices within a task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

USABLE = "usable"

# Normalize in batches to avoid temporary copies of the whole matrix.
_ROWS_PER_BATCH = 1024


def verdict(vector: Column, dimensions: int) -> Column:
    """Return a vector's first validation failure (missing, wrong_length, not_finite or zero), or ``usable``."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # Spark sorts NaN above infinity, and array_contains returns null if the value is absent and the array has a null.
    has_null = F.array_contains(vector, F.lit(math.inf).cast("float")).isNull()
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != dimensions, "wrong_length")
        .when(
            has_null | (max_value >= math.inf) | (min_value == -math.inf), "not_finite"
        )
        .when((max_value == 0) & (min_value == 0), "zero")
        .otherwise(USABLE)
    )


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector has exactly ``dimensions`` values, all finite and not all zero."""
    return verdict(vector, dimensions) == USABLE


def norm(vector: Column) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def scale_vector(vector: Column, divisor: Column) -> Column:
    """Divide each element of the vector by ``divisor``."""
    return F.transform(vector, lambda x: (x / divisor).cast("float"))


def to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of valid vectors to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    for start in range(0, len(matrix), _ROWS_PER_BATCH):
        batch = matrix[start : start + _ROWS_PER_BATCH]
        batch /= np.linalg.norm(batch, axis=1, keepdims=True)
    return matrix


def to_arrow_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, dimensions = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dimensions, matrix.ravel()
    )
