"""Shared pieces for tables of vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and has no null, NaN or infinite component."""
    # NaN is above infinity in Spark's order, and a null makes the whole answer null.
    finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(finite, F.lit(False))


def comparable(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows with finite vectors of the table's commonest length (the
    shorter of two equally common ones), and that length; 0 without such rows."""
    finite = rows.where(is_finite(vector) & (F.size(vector) > 0))
    sizes = finite.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = sizes["n"] if sizes else 0
    return finite.where(F.size(vector) == dims), dims


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return np.stack([np.asarray(v, np.float64) for v in vectors])
