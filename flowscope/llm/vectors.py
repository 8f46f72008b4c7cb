"""Embeddings as arrays: which vectors can be compared, and unit vectors in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 16
"""Leading bits of a hash by which rows are counted to choose a sample."""


def comparable(vector: str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Equally long lists as rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components do not overflow.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def sampled_vectors(vectors: DataFrame, column: str, count: int) -> dict[int, np.ndarray]:
    """Unit vectors of up to ``count`` rows with the smallest hashes, by their number of components.

    Rows are first counted by the leading bits of their hashes. Only vectors below the limit found so leave their tasks, each once.
    """
    hashed = vectors.select(column, F.xxhash64(column).alias("hash")).withColumn("leading", F.shiftright("hash", 64 - HASH_BITS))
    held = hashed.groupBy("leading").count().orderBy("leading").toArrow()
    if not held.num_rows:
        return {}
    enough = np.searchsorted(np.cumsum(held.column("count").to_numpy()), count)
    limit = held.column("leading")[min(int(enough), held.num_rows - 1)].as_py()
    near = hashed.where(F.col("leading") <= limit).groupBy("hash", column).agg(F.count("*").alias("copies"))
    found = near.orderBy("hash", column).toArrow().combine_chunks()
    ends = np.cumsum(found.column("copies").to_numpy())
    rows = found.column(column).combine_chunks().take(pa.array(np.searchsorted(ends, np.arange(min(count, ends[-1])), side="right")))
    widths = pc.list_value_length(rows).to_numpy()
    return {width: unit_rows(matrix(rows.take(pa.array(np.flatnonzero(widths == width))), width)) for width in np.unique(widths).tolist()}
