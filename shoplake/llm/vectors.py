"""Vectors as exact whole numbers, for results that don't depend on the order of sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per Arrow batch of vectors.
BATCH_ROWS = 4096
# Squared distances of whole numbers below this stay exact in 64 bits.
LARGEST = 1 << 22


def complete(vectors: DataFrame, dims: int, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """``id``, ``vector`` and ``more`` of the rows whose vector has ``dims`` finite components.

    Rows without id, and vectors that are NULL, of another length, or hold
    NULL or non-finite components are left out.
    """
    vectors.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    vector = vectors[vector_col].cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where(vectors[id_col].isNotNull() & (F.size(vector) == dims) & finite)
            .select(vectors[id_col].cast("long").alias("id"), vector.alias("vector"),
                    *[vectors[c] for c in more]))


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Every component x as floor(scale * x)."""
    scaled = np.floor(vectors * float(scale))
    if scaled.size and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components of {LARGEST // scale} or more are too large for exact distances")
    return scaled.astype(np.int64)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """An Arrow column of lists with ``dims`` values each as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def totals(groups: DataFrame, keys: list[str], dims: int) -> list[tuple]:
    """For each group its keys, rows and component sums, from partial sums ``n`` and ``total``."""
    sums = [F.sum(F.col("total")[i]) for i in range(dims)]
    return [tuple(r) for r in groups.groupBy(*keys).agg(F.sum("n"), *sums).collect()]
