"""Vectors as whole numbers, for exact distances and means."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vector: str, scale: int, limit: int) -> Column:
    """Each component x as floor(scale * x); an error beyond ``limit``, where sums of squares would overflow."""
    def whole(x: Column) -> Column:
        number = scale * x.cast("double")
        return F.when(F.abs(number) <= limit, F.floor(number).cast("int")).otherwise(
            F.raise_error(F.lit(f"a vector component is beyond {limit / scale:g}")).cast("int"))
    return F.transform(vector, whole)


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length, as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)
