"""Helpers for embedding columns: validation, quantisation and conversion to NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite elements. Never returns null."""
    # `array_contains` returns null rather than false when there is no match and the array contains a null.
    values = vector.cast("array<double>")
    return (
        ~F.array_contains(values, math.nan) & (max_abs(values) < math.inf)
    ).eqNullSafe(True)


def max_abs(vector: Column) -> Column:
    """Return the largest absolute value, or 0 if there is none. Unlike a higher-order function, this supports codegen."""
    return F.greatest(
        F.array_max(vector).cast("double"),
        -F.array_min(vector).cast("double"),
        F.lit(0.0),
    )


def quantise(vector: Column, scale: float, shift: int = 0) -> Column:
    """Quantise each element to `floor(scale * x) + shift`. Return null if any result could exceed 62 bits."""
    quantised = F.transform(
        vector.cast("array<double>"), lambda x: F.floor(x * float(scale)) + shift
    )
    return F.when(max_abs(vector) * abs(scale) + abs(shift) < 2.0**62, quantised)


def matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: np.dtype | None = None
) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to `dim` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == dim).all():
        return np.asarray(pc.list_flatten(vectors), dtype).reshape(len(lengths), dim)
    values = np.asarray(pc.list_flatten(pc.list_slice(vectors, 0, dim)), dtype)
    padded = np.zeros((len(lengths), dim), values.dtype)
    padded[np.arange(dim) < lengths[:, None]] = values
    return padded
