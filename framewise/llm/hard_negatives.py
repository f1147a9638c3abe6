"""Mine hard negatives: vectors of another label almost as close to an anchor as its own kind."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.common import prepare_workers
from framewise.llm.vectors import comparable, matrix
from framewise.session import scratch_path

GROUP = 8  # dimensions that are added up at a time


def _rest_norms(x: np.ndarray) -> np.ndarray:
    """Length of each row's part from every group of dimensions on; 0 beyond the last."""
    squares = np.add.reduceat(x ** 2, np.arange(0, x.shape[1], GROUP), axis=1)
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))


def scores_above(queries: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of all queries with those rows that can reach ``least[q]`` with any query ``q``.

    Returns the rows' numbers and a score per query and such row.  A row stands in the
    index only for its leading groups of dimensions: the rest is left out as soon
    as its length, times that of the queries' rest, cannot reach a threshold by
    itself.  Partial scores are added up group by group, and a row goes when
    what is left of it cannot lift any query's partial score to its threshold.
    The rows that stay get their omitted groups added, so all scores are whole.
    """
    starts = range(0, rows.shape[1], GROUP)
    rest_q, rest_x = _rest_norms(queries), _rest_norms(rows)
    slack = 1e-9 * (1 + rest_q[:, 0] * rest_x[:, 0].max(initial=0))  # rounding must not lose a row
    bar = least - slack
    if (bar <= 0).any():
        indexed = np.full(len(rows), len(starts))
    else:
        indexed = (rest_x * (rest_q / bar[:, None]).max(axis=0) >= 1).sum(axis=1)
    alive = np.flatnonzero(indexed)
    partial = np.zeros((len(alive), len(queries)))  # rows first, so that rows are dropped in whole pieces
    for g, start in enumerate(starts):
        dims, listed = slice(start, start + GROUP), np.flatnonzero(indexed[alive] > g)
        scores = rows[alive[listed], dims] @ queries[:, dims].T
        scores += partial[listed] if len(listed) < len(alive) else partial
        reach = np.multiply.outer(rest_x[alive[listed], g + 1], rest_q[:, g + 1])
        reach += scores
        reaches = (reach >= bar).any(axis=1)
        if len(listed) < len(alive):
            partial[listed] = scores
        else:
            partial = scores
        if not reaches.all():
            stays = np.ones(len(alive), bool)
            stays[listed] = reaches
            alive, partial = alive[stays], partial[stays]
    for g, start in enumerate(starts):
        dims, omitted = slice(start, start + GROUP), np.flatnonzero(indexed[alive] <= g)
        if len(omitted):
            partial[omitted] += rows[alive[omitted], dims] @ queries[:, dims].T
    return alive, partial.T


@dataclass
class Search:
    """Windows of scores, each to be filled with its ``keep`` best rows.

    ``low`` and ``high`` (query x window) bound a hundred times the score; a
    window whose ``low`` is above its ``high`` stays empty.  ``same`` tells whether
    rows must have the query's own label or another one.
    """

    queries: pd.DataFrame
    low: np.ndarray
    high: np.ndarray
    keep: int
    same: bool

    def best(self, batches: Iterator[pd.DataFrame], cells: int = 250_000) -> pd.DataFrame:
        """The best of all rows: ``query``, ``window``, ``id`` and ``score``.

        Where rows must have a query's label, they are read label by label, and a block of them
        meets only the queries of its labels.  A window that is full takes no row below its last one.
        Blocks have about ``cells`` scores, few enough for a processor's cache.
        """
        asked = np.flatnonzero((self.low <= self.high).any(axis=1))
        low, high = self.low[asked], self.high[asked]
        own_id, own_label = (self.queries[c].iloc[asked] for c in ("id", "label"))
        vectors = matrix(self.queries["vector"])[asked]
        order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")  # telling dimensions first
        vectors = vectors[:, order]
        least = np.where(low <= high, low / 100, np.inf)
        score, found = np.full((*low.shape, self.keep), -np.inf), np.zeros((*low.shape, self.keep), np.int64)
        block = max(1, cells // max(1, len(asked)))
        for batch in batches:
            batch = batch.sort_values(["label", "id"] if self.same else "id")
            for start in range(0, len(batch), block):
                part = batch.iloc[start:start + block]
                met = np.flatnonzero(own_label.isin(part["label"])) if self.same else np.arange(len(asked))
                if not len(met):
                    continue
                bar = np.maximum(least[met], score[met, :, -1]).min(axis=1)
                at, s = scores_above(vectors[met], matrix(part["vector"])[:, order], bar)
                ids, labels = part["id"].to_numpy()[at], part["label"].to_numpy()[at]
                fits = (((own_label.to_numpy()[met, None] == labels) == self.same)
                        & (own_id.to_numpy()[met, None] != ids))
                percent = 100 * s
                for w in range(low.shape[1]):
                    inside = (fits & (percent >= low[met, w, None]) & (percent <= high[met, w, None])
                              & (s >= score[met, w, -1:]))
                    hit = np.flatnonzero(inside.any(axis=1))
                    q = met[hit]
                    score[q, w], found[q, w] = _best_of(score[q, w], found[q, w],
                                                        np.where(inside[hit], s[hit], -np.inf), ids)
        q, w, k = np.nonzero(np.isfinite(score))
        return pd.DataFrame({"query": asked[q], "window": w, "id": found[q, w, k], "score": score[q, w, k]})

    def over(self, rows: DataFrame) -> DataFrame:
        """As ``best``, for a whole table, with each row's ``rank`` in its window and
        the window's ``size``.  A task sends no more than its own best."""

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield self.best(batches)

        window = Window.partitionBy("query", "window")
        return (rows.mapInPandas(search, "query int, window int, id long, score double")
                .withColumn("rank", F.row_number().over(window.orderBy(F.desc("score"), "id")))
                .where(F.col("rank") <= self.keep).withColumn("size", F.count("*").over(window)))


def _best_of(score: np.ndarray, found: np.ndarray, new: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists of the best so far with new scores (query x row, equal ones by rising id) merged in."""
    scores, names, rows = [score], [found], np.arange(len(new))
    for _ in range(min(score.shape[1], len(ids))):
        top = new.argmax(axis=1)  # the first of equal ones
        scores.append(new[rows, top][:, None])
        names.append(ids[top][:, None])
        new[rows, top] = -np.inf
    all_scores, all_names = np.hstack(scores), np.hstack(names)
    order = np.lexsort((all_names, -all_scores), axis=1)[:, :score.shape[1]]
    return np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_names, order, 1)


def nearest_of_own_label(rows: DataFrame, queries: pd.DataFrame, longest: float, keep: int,
                         levels: tuple = (0.8, 0.5, None)) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores (query x place) of the best rows of each query's own label;
    the score is -inf where there is no further row.

    Thresholds start near the highest possible score and fall until a query has
    all its rows.  The last level has none, so nothing is missed.
    """
    ids, scores = np.zeros((len(queries), keep), np.int64), np.full((len(queries), keep), -np.inf)
    high = np.full((len(queries), 1), np.inf)
    for level in levels:
        last = level is None
        low = (np.full_like(high, -1e300) if last else
               100 * level * longest * np.linalg.norm(matrix(queries["vector"]), axis=1)[:, None])
        found = Search(queries, low, high, keep, True).over(rows)
        got = (found if last else found.where(F.col("size") == keep)).toPandas()
        ids[got["query"], got["rank"] - 1] = got["id"]
        scores[got["query"], got["rank"] - 1] = got["score"]
        high[got["query"]] = -np.inf
        if (high < 0).all():
            break
    return ids, scores


def write_negatives(rows: DataFrame, queries: pd.DataFrame, ids: np.ndarray, scores: np.ndarray, keep: int,
                    low: int, high: int, out: str, levels: int = 3) -> None:
    """Write the best negatives for every query and positive.

    The search starts at the top of each window and lowers the threshold, down
    to the window's end, for the windows that aren't full yet.
    """
    spark, shape = rows.sparkSession, scores.shape
    known = np.isfinite(scores)
    bottom, top = (np.where(known, p * np.where(known, scores, 0), -s * np.inf) for p, s in ((low, -1), (high, 1)))
    windows = spark.createDataFrame(pd.DataFrame({
        "query": np.repeat(np.arange(shape[0]), shape[1]), "window": np.tile(np.arange(shape[1]), shape[0]),
        "anchor_id": np.repeat(queries["id"].to_numpy(), shape[1]), "positive_id": ids.ravel(),
        "positive_score": scores.ravel()}))
    for level in range(1, levels + 1):
        open_ = bottom <= top
        if not open_.any():
            break
        reach = np.where(open_, top, 0) - np.where(open_, top - bottom, 0) * (level / levels)
        threshold = bottom if level == levels else np.where(open_, reach, np.inf)
        found = Search(queries, threshold, top, keep, False).over(rows)
        if level < levels:
            found = found.where(F.col("size") == keep)
        path = f"{out}/level={level}"
        (found.join(windows, ["query", "window"])
         .withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).write.parquet(path))
        full = spark.read.parquet(path).select("query", "window").distinct().toPandas()
        top[full["query"], full["window"]] = -np.inf


def mine_hard_negatives(table: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95, block: int = 4096) -> DataFrame:
    """The best negatives of each anchor and positive: rows of another label
    whose score lies between ``low`` and ``high`` percent of the positive's.

    ``anchors`` is a condition on the table's columns.  A score is the inner
    product with the anchor, exact for whole numbers.  An anchor's positives are
    the ``positives`` best other rows of its label, or all if there are fewer.  Equal
    scores go by smaller id; ids are whole numbers that name one row each.

    Every row is searched, for about ``block`` anchors at a time: those travel to
    the tasks, while the rows aren't shuffled.  Rows without id or label
    take no part, nor do those whose vector is null, holds a null or non-finite
    component, or is of another length than most.  No anchors give no rows.
    """
    spark = table.sparkSession
    prepare_workers(spark, 5000)
    given = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                         F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows, _ = comparable(given.where("id IS NOT NULL AND label IS NOT NULL"), "vector")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest, asked = rows.agg(F.max(F.sqrt(squares)), F.count_if("anchor")).first()
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    out, blocks = scratch_path(spark, "hard-negatives"), -(-asked // block)
    spark.createDataFrame([], schema).write.parquet(f"{out}/block=-1/level=0")
    for b in range(blocks):
        chosen = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == b))
        queries = chosen.toPandas().sort_values("id", ignore_index=True)
        if len(queries):
            ids, scores = nearest_of_own_label(rows, queries, longest, positives)
            write_negatives(rows, queries, ids, scores, negatives, low, high, f"{out}/block={b}")
    return spark.read.schema(schema).parquet(out).select(columns)
