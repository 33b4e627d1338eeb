"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for vectors that are not null and hold no null, NaN or infinite component."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, all of one dimension, as rows."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
