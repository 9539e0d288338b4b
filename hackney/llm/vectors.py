"""Reading vector columns as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sound_vectors(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    whole = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(whole, F.lit(False)))


def longest(vectors: DataFrame, vector_column: str) -> int:
    """The number of components of the longest vector; 0 for an empty table."""
    return vectors.agg(F.max(F.size(vector_column))).first()[0] or 0


def scaled(column: pa.Array, width: int, scale: int, most: int) -> np.ndarray:
    """``floor(scale * x)`` for every component, one vector a row.

    Shorter vectors count as if zeros followed. Values are held within ``most`` of zero,
    which keeps sums of products exact.
    """
    column = column.cast(pa.list_(column.type.value_type)) if pa.types.is_large_list(column.type) else column
    flat = np.asarray(column.flatten().cast(pa.float64()))
    if len(flat) == len(column) * width:
        rows = flat.reshape(len(column), width)
    else:
        sizes = np.diff(np.asarray(column.offsets))
        rows = np.zeros((len(column), width))
        rows[np.arange(width) < sizes[:, None]] = flat
    with np.errstate(over="ignore"):
        return np.clip(np.floor(rows * scale), -most, most)
