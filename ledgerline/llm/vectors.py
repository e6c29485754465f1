"""Shared handling of embedding tables: which vectors count, and exact copies folded into one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, not zero, and has only finite components, as doubles."""
    return vectors.withColumn(column, F.col(column).cast("array<double>")).where(
        F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(column, lambda x: x != 0))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The :func:`finite` vectors of the table's usual length."""
    rows = finite(vectors, column)
    length = rows.agg(F.mode(F.size(column), deterministic=True)).first()[0]
    return rows.where(F.size(column) == (length or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
