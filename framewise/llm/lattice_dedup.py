"""Near-duplicate vectors by hashing random projections to cells of the E8 lattice."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import prepare_workers, written
from framewise.llm.components import connected_components


def lattice_roots() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a cell to its neighbours."""
    pairs = [[(i, a), (j, b)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, entries in enumerate(pairs):
        for i, v in entries:
            whole[row, i] = v
    half = np.array([s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0])
    return np.vstack([whole, half])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer point with an even sum: round, then mend the worst coordinate if the sum is odd."""
    near = np.rint(x)
    gap = x - near
    worst = np.abs(gap).argmax(axis=1)
    rows = np.flatnonzero(near.sum(axis=1) % 2)
    near[rows, worst[rows]] += np.where(gap[rows, worst[rows]] >= 0, 1, -1)
    return near


def nearest_cell(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: the better of the even integers and the same shifted by a half."""
    a, b = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1)
    return np.where(closer[:, None], a, b)


class LatticeHash:
    """Cell keys of unit vectors in ``tables`` independent tables.

    A table projects a vector to ``blocks`` groups of eight random directions
    and names the lattice cell of each group, cells being ``width`` wide; the
    key covers all groups.  ``probes`` further keys name the neighbouring
    cells closest to the vector.  More blocks make cells rarer, as larger
    tables need.
    """

    def __init__(self, dims: int, tables: int = 8, blocks: int = 2, width: float = 1.2, probes: int = 4,
                 seed: int = 7):
        rng = np.random.default_rng(seed)
        self.tables, self.blocks, self.probes = tables, blocks, probes
        self.directions = rng.normal(size=(tables, blocks, dims, 8)) / width
        self.shift = rng.uniform(size=(tables, blocks, 8))
        self.roots = lattice_roots()
        self.odd = rng.integers(1 << 62, size=(blocks, 8)) * 2 + 1

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """Rows x tables x (1 + probes) keys; the first of each table is the vector's own cell."""
        out = np.empty((len(unit), self.tables, 1 + self.probes), np.int64)
        for t in range(self.tables):
            own, gains, steps = np.zeros(len(unit), np.int64), [], []
            for b in range(self.blocks):
                x = unit @ self.directions[t, b] + self.shift[t, b]
                cell = nearest_cell(x)
                own += (2 * cell).astype(np.int64) @ self.odd[b]
                gains.append((x - cell) @ self.roots.T)
                steps.append((2 * self.roots).astype(np.int64) @ self.odd[b])
            near = np.argpartition(-np.hstack(gains), self.probes, axis=1)[:, :self.probes]
            out[:, t, 0] = own
            out[:, t, 1:] = own[:, None] + np.concatenate(steps)[near]
        return out


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1)[:, None]  # squares of very large or small components stay finite
    return x / np.linalg.norm(x, axis=1)[:, None]


def linkable(vector: str):
    """Whether a vector can have a cosine: no null, NaN or infinite component, and not all zero."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def close_vectors(vectors: DataFrame, threshold: float, hashing: dict | None = None) -> DataFrame:
    """Pairs ``a < b`` of ids whose vectors share a label and a cosine of at least ``threshold``.

    Takes ``id``, ``label`` and ``vector``, all linkable.  Pairs that meet in
    a cell of any table are candidates; each is verified once, in double precision.
    """
    options = hashing or {}

    @F.pandas_udf("array<struct<table:int,own:boolean,key:long>>")
    def cells(column: pd.Series) -> pd.Series:
        out = np.empty(len(column), object)
        sizes = column.map(len)
        for dims, part in column.groupby(sizes):
            keys = LatticeHash(int(dims), **options).keys(_unit(part))
            rows = np.flatnonzero(sizes == dims)
            for row, of_row in zip(rows, keys.tolist(), strict=True):
                out[row] = [{"table": t, "own": p == 0, "key": k}
                            for t, of_table in enumerate(of_row) for p, k in enumerate(of_table)]
        return pd.Series(out)

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([float(x @ y) if len(x) == len(y) else -1.0
                          for x, y in zip(map(_one, a), map(_one, b), strict=True)], dtype="float64")

    keyed = written(vectors.select("id", "label", F.explode(cells("vector")).alias("c")).select("id", "label", "c.*"),
                    "cells")
    stored = keyed.where("own").select("label", "table", "key", F.col("id").alias("x"))
    asked = keyed.select("label", "table", "key", F.col("id").alias("y"))
    pairs = (stored.join(asked, ["label", "table", "key"]).where("x != y")
             .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    left = vectors.select(F.col("id").alias("a"), F.col("vector").alias("va"))
    right = vectors.select(F.col("id").alias("b"), F.col("vector").alias("vb"))
    return pairs.join(left, "a").join(right, "b").where(cosine("va", "vb") >= threshold).select("a", "b")


def _one(vector: np.ndarray) -> np.ndarray:
    x = np.asarray(vector, np.float64)
    x = x / np.abs(x).max()
    return x / np.sqrt(x @ x)


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.98,
                           hashing: dict | None = None) -> DataFrame:
    """Links and groups of near-equal vectors among rows of one label.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable, its own included) and
    ``kept`` (whether it is that smallest id).  Rows with equal label and
    vector form one class, so copies are counted but never paired.  Rows
    without a label, or whose vector is null, zero or holds a null or
    non-finite component, link with nothing.
    """
    prepare_workers(table.sparkSession, 5000)
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = linkable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull()
    classes = written(rows.where(usable).groupBy("label", "vector")
                      .agg(F.min("id").alias("id"), F.count("*").alias("size")), "vectors")
    links = written(close_vectors(classes, threshold, hashing), "links")
    sizes = classes.select("id", "size")
    both = links.union(links.select("b", "a"))
    others = (both.join(sizes.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.sum("size").alias("others")))
    roots = connected_components(links, "a", "b")
    of_class = (classes.join(others, classes.id == others.a, "left").join(roots, classes.id == roots.node, "left")
                .select("label", "vector", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    linked = rows.where(usable).join(of_class, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
