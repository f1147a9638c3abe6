"""Whiten a table of vectors along its principal components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import prepare_workers
from framewise.llm.vectors import comparable, matrix


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """Columns whose products with themselves add up to the scatter ``v``.

    Each step takes the dimension with most variance left, and stops when
    nothing but rounding is left, so a matrix of rank r gives r columns.
    """
    left = v.diagonal().astype(np.float64)
    least = len(v) * np.finfo(np.float64).eps * left.max(initial=0)
    factor = np.zeros((len(v), 0))
    while factor.shape[1] < len(v) and left.max() > least:
        pivot = int(left.argmax())
        column = (v[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        factor = np.column_stack([factor, column])
        left = left - column ** 2
        left[pivot] = 0
    return factor


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``n`` columns once, in rounds of pairs that share no column (a round-robin tournament)."""
    seats = np.arange(n + n % 2)
    for _ in range(len(seats) - 1):
        a, b = seats[:len(seats) // 2], seats[:len(seats) // 2 - 1:-1]
        real = np.maximum(a, b) < n
        yield a[real], b[real]
        seats = np.r_[seats[0], seats[-1], seats[1:-1]]


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are at right angles.

    Rotations leave the sum of the columns' products as it is, so the columns
    become the principal directions, each as long as its standard deviation.
    """
    a = factor.copy()
    for _ in range(sweeps):
        turned = False
        for p, q in _rounds(a.shape[1]):
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            if not skew.any():
                continue
            turned = True
            p, q, x, y = p[skew], q[skew], x[:, skew], y[:, skew]
            slope = (yy - xx)[skew] / (2 * xy[skew])
            tan = np.where(slope >= 0, 1.0, -1.0) / (np.abs(slope) + np.hypot(1, slope))
            cos = 1 / np.hypot(1, tan)
            a[:, p], a[:, q] = cos * (x - tan * y), cos * (y + tan * x)
        if not turned:
            break
    return a


@dataclass
class Whitener:
    """Mean and principal components of ``n`` vectors.

    The mean is ``sums / n``.  ``components`` has a unit vector per row, by
    falling ``variances``; ``total`` is the variance over all dimensions.
    """

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less the mean.  A whole number near the mean goes first: that
        difference is exact, so a mean far from zero costs no digits."""
        near = [round(s / self.n) for s in self.sums]
        rest = np.array([(s - self.n * k) / self.n for s, k in zip(self.sums, near, strict=True)])
        return (x - np.array(near, np.float64)) - rest

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances)[:, None]).T


def covariance(rows: DataFrame, vector: str, dims: int, n: int, change) -> np.ndarray:
    """Mean product of every two values of ``change(vectors)``, which gives ``dims`` values a row.

    Every task adds up its own products; the driver receives one number per pair.
    """
    upper = np.triu_indices(dims)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if len(batch):
                y = change(matrix(batch["v"]))
                total += y.T @ y
        yield pd.DataFrame({"slot": np.arange(len(upper[0])), "sum": total[upper]})

    summed = (rows.select(F.col(vector).alias("v")).mapInPandas(products, "slot int, sum double")
              .groupBy("slot").agg(F.sum("sum").alias("sum")).toPandas())
    out = np.zeros((dims, dims))
    at = summed["slot"].to_numpy()
    out[upper[0][at], upper[1][at]] = summed["sum"]
    return (out + np.triu(out, 1).T) / n


def fit_whitener(rows: DataFrame, vector: str, dims: int, components: int = 32) -> Whitener:
    """Sum up, centre and factorise all vectors of ``rows``, which have ``dims`` numbers each.

    Sums of whole numbers are exact.  Directions without variance are no
    components, so there may be fewer than asked for.
    """
    sums = (rows.select(F.posexplode(vector)).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n"))
            .orderBy("pos").collect())
    model = Whitener(sums[0]["n"], [r["s"] for r in sums], np.zeros((0, dims)), np.zeros(0), 0.0)
    v = covariance(rows, vector, dims, model.n, model.centred)
    axes = orthogonal_columns(pivoted_cholesky(v))
    variances = (axes ** 2).sum(axis=0)
    first = np.argsort(-variances, kind="stable")[:components]
    model.components = (axes[:, first] / np.sqrt(variances[first])).T
    model.variances, model.total = variances[first], float(v.trace())
    return model


def identity_error(rows: DataFrame, vector: str, model: Whitener) -> float:
    """Largest entry of the whitened vectors' covariance, less the identity, over all rows."""
    k = len(model.variances)
    return float(np.abs(covariance(rows, vector, k, model.n, model.whiten) - np.eye(k)).max(initial=0))


def whitened(vector: str, model: Whitener) -> Column:
    """The whitened vector: uncorrelated values of variance 1, by falling share of the whole."""

    @F.pandas_udf("array<double>")
    def apply(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.whiten(matrix(vectors))) if len(vectors) else [], dtype=object)

    return apply(F.col(vector))


def whiten_table(table: DataFrame, vector_col: str = "embedding", components: int = 32,
                 out_col: str = "whitened") -> tuple[DataFrame, Whitener | None]:
    """The table's rows with their whitened vectors, and the model behind them.

    Rows whose vector is null, empty, of another length than most, or holds a
    null or non-finite component are left out.  Repeated rows count as often
    as they occur.  Without any usable row the result is empty and the model
    is None.
    """
    prepare_workers(table.sparkSession, 5000)
    rows, dims = comparable(table, vector_col)
    if not dims:
        return rows.withColumn(out_col, F.array().cast("array<double>")), None
    model = fit_whitener(rows, vector_col, dims, components)
    return rows.withColumn(out_col, whitened(vector_col, model)), model
