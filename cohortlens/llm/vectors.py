"""Embedding vectors as matrices of whole numbers, whose sums do not depend on their order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components are held within these sizes: squares then add up exactly in 64 bits,
#: products in doubles, for vectors of up to 256 and 64 components.
LARGEST_TO_SQUARE, LARGEST_TO_MULTIPLY = 1 << 26, 1 << 23


def usable_vectors(rows: DataFrame, key: str, label: str, vector: str) -> tuple[DataFrame, int]:
    """Rows (key, label, vector) that can be computed with, and the length of their vectors.

    A vector that is null or empty, or holds a null, NaN or infinite component takes no
    part; nor does one of another length than that of the smallest key.
    """
    named = rows.select(
        F.col(key).cast("long").alias("key"), F.col(label).alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    usable = named.where(F.coalesce((F.size("vector") > 0) & finite, F.lit(False)))
    first = usable.select("key", F.size("vector").alias("n")).orderBy(F.asc_nulls_last("key"), "n").first()
    length = first.n if first else 0
    return usable.where(F.size("vector") == length), length


def scaled_matrix(vectors: pa.Array, length: int, scale: int, largest: int) -> np.ndarray:
    """floor(scale * x) of every component, at most ``largest`` in size; a row for each vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(values * scale), -largest, largest).reshape(len(vectors), length)
