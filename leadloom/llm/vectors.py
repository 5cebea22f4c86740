"""Embedding vectors: which rows count, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, x)``: every vector with its components as whole numbers, ``floor(scale * component)``.

    Vectors that are null, or hold a null or a component that is not finite,
    are left out. Other columns are dropped; repeated rows stay.
    """
    component = F.col("embedding").cast("array<double>")
    finite = F.forall(component, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    scaled = F.transform(component, lambda c: F.floor(c * scale).cast("bigint"))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", scaled.alias("x"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers with ``width`` columns; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out
