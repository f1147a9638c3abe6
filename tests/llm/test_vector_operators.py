"""Whitening and hard negatives against plain numpy, with odd rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from framewise.llm import hard_negatives
from framewise.llm.hard_negatives import mine_hard_negatives, scores_above
from framewise.llm.vectors import is_finite
from framewise.llm.whitening import identity_error, orthogonal_columns, pivoted_cholesky, whiten_table

# Rows that take no part: no vector, a null, a NaN, an infinite component, nothing in it, another length.
ODD = [None, [None, 1.0, 2.0, 3.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [], [1.0, 2.0]]


def test_cholesky_then_jacobi_gives_the_eigenvectors():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 9)) @ rng.normal(size=(9, 12))  # rank 9 in 12 dimensions
    v = x.T @ x
    factor = pivoted_cholesky(v)
    assert factor.shape == (12, 9) and np.allclose(factor @ factor.T, v)
    axes = orthogonal_columns(factor)
    lengths = np.sort((axes ** 2).sum(axis=0))[::-1]
    assert np.allclose(lengths, np.linalg.eigvalsh(v)[::-1][:9], rtol=1e-11)
    unit = axes / np.linalg.norm(axes, axis=0)
    assert np.allclose(unit.T @ unit, np.eye(9), atol=1e-13)
    assert np.allclose(v @ unit, unit * (axes ** 2).sum(axis=0), rtol=1e-9, atol=1e-9 * lengths[0])


def test_whitening_far_from_zero_with_odd_rows_and_clashing_columns(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) * 100) + 5_000_000
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(x)] + [(i, x[7].tolist(), 1, 2) for i in (300, 300)]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(ODD)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, pos int, v int").repartition(5)
    got, model = whiten_table(table, components=3)
    assert got.columns == ["vec_id", "embedding", "pos", "v", "whitened"]
    out = got.orderBy("vec_id").toPandas()
    all_x = np.vstack([x, x[7], x[7]])
    y = all_x - 5_000_000 - (all_x - 5_000_000).mean(axis=0)
    e, u = np.linalg.eigh(y.T @ y / len(y))
    want = y @ u[:, ::-1][:, :3] / np.sqrt(e[::-1][:3])
    white = np.stack(out["whitened"])
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-11)
    assert (model.n, model.total) == (302, pytest.approx(e.sum()))
    assert identity_error(got, "embedding", model) < 1e-12


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    got, model = whiten_table(same)
    assert [r.whitened for r in got.collect()] == [[], []] and model.total == 0
    got, model = whiten_table(same.limit(0))
    assert got.count() == 0 and model is None


def _negatives(rows, every, positives=5, negatives=3):
    """Hard negatives by comparing every anchor with every row."""
    rows = [(i, label, np.array(v)) for i, label, v in rows
            if label is not None and v is not None and len(v) == 4 and all(c is not None and np.isfinite(c) for c in v)]
    out = []
    for a, own, x in rows:
        if a % every == 0:
            scored = sorted((-float(x @ v), i, label) for i, label, v in rows if i != a)
            for p, pid, _ in [s for s in scored if s[2] == own][:positives]:
                hard = [(n, nid) for n, nid, label in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p]
                out += [(a, pid, r, nid, -p, -n) for r, (n, nid) in enumerate(hard[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 4)) * 20
    rows = [(i, int(rng.integers(4)), np.round(centres[rng.integers(6)] + rng.normal(size=4) * 4).tolist())
            for i in range(400)]
    rows += [(400 + i, i % 3, rows[5][2]) for i in range(60)]  # copies tie and go by id
    rows += [(500, 9, rows[0][2]), (510, None, rows[0][2])]     # one of a kind; no label
    rows += [(600 + 10 * i, 1, v) for i, v in enumerate(ODD)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    table = table.withColumns({"id": F.lit(1), "rank": F.lit("x"), "query": F.lit(0)})
    for block in (4096, 15):
        got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block=block)
        assert sorted(map(tuple, got.collect())) == _negatives(rows, 10)
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_threshold_search_misses_no_score():
    rng = np.random.default_rng(4)
    queries, rows = rng.normal(size=(20, 30)), rng.normal(size=(500, 30)) * rng.uniform(0, 1, (500, 1))
    true = queries @ rows.T
    for share in (0.1, 0.5, 0.9):
        least = np.quantile(true, 1 - share * 0.02, axis=1)
        kept, scores = scores_above(queries, rows, least)
        assert np.allclose(scores, true[:, kept])
        assert set(np.flatnonzero((true >= least[:, None]).any(axis=0))) <= set(kept) and len(kept) < len(rows)


def test_a_row_meets_only_queries_of_its_label_when_labels_must_agree(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, size=(3000, 8)).astype(float)  # many equal scores, which go by smaller id
    rows = pd.DataFrame({"id": rng.permutation(3000), "label": rng.integers(0, 30, 3000).astype(str), "vector": list(vectors)})
    queries, compared = rows[rows["id"] % 10 == 0].reset_index(drop=True), []

    def counted(q, x, least):
        compared.append(len(q) * len(x))
        return scores_above(q, x, least)

    monkeypatch.setattr(hard_negatives, "scores_above", counted)
    low, high = np.full((len(queries), 1), -1e300), np.full((len(queries), 1), np.inf)
    search = hard_negatives.Search(queries, low, high, 4, True)
    got = search.best((rows.iloc[i:i + 1500] for i in (0, 1500)), cells=len(queries) * 50)
    assert sum(compared) < len(queries) * len(rows) / 5
    for q, row in queries.iterrows():
        kin = rows[(rows["label"] == row["label"]) & (rows["id"] != row["id"])]
        want = sorted(zip(-(np.stack(kin["vector"]) @ row["vector"]), kin["id"]))[:4]
        mine = got[got["query"] == q]
        assert sorted(zip(-mine["score"], mine["id"])) == want


def test_only_vectors_of_finite_numbers_are_finite(spark):
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*ODD, [None, float("inf")], [-float("inf")], [1e308, -0.0]])],
                                  "id int, v array<double>")
    finite = table.select("id", is_finite("v").alias("finite"))
    assert [r.finite for r in finite.orderBy("id").collect()] == [False, False, False, False, True, True, False, False, True]
