"""Choose training texts by importance weights of hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import WordCodes, prepare_workers, written

_CODES = WordCodes()


def features(text: bytes | None, size: int) -> np.ndarray:
    """Hash bins of a text's lower-cased words and word pairs."""
    words = text.lower().split() if text else []
    codes = np.fromiter(map(_CODES.__getitem__, words), np.int64, len(words))
    return np.concatenate([codes, codes[:-1] * 1_000_003 + codes[1:] + 1]) % size


def count_features(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature counts of all texts and of the target texts, over every row.

    Takes ``text`` (binary) and ``target`` (boolean).  Each task sums its rows
    and Spark adds up the bins, so the driver receives ``size`` rows at most.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, size), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"], strict=True):
                found = np.bincount(features(text, size), minlength=size)
                sums[0] += found
                if target:
                    sums[1] += found
        bins = np.flatnonzero(sums[0])
        yield pd.DataFrame({"bin": bins, "raw": sums[0, bins], "target": sums[1, bins]})

    found = (docs.mapInPandas(count, "bin long, raw long, target long")
             .groupBy("bin").agg(F.sum("raw"), F.sum("target")).collect())
    raw, target = np.zeros(size), np.zeros(size)
    for b, r, t in found:
        raw[b], target[b] = r, t
    return raw, target


def log_weight(text: str, ratio: np.ndarray) -> Column:
    """Sum of the log ratios of a text's features: how much likelier the target model finds it."""
    size = len(ratio)

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratio[features(t, size)].sum()) for t in texts], dtype="float64")

    return weight(F.col(text).cast("binary"))


def largest_from(table: DataFrame, column: str, count: int, bins: int = 4096, few: int = 20_000) -> float:
    """The value of rank ``count`` from the top, found without sorting the table.

    Counts the values in even bins, then in the bin that holds the rank, until
    few enough are left to look at.
    """
    low, high = table.agg(F.min(column), F.max(column)).first()
    rank = count
    while True:
        inside = table.where(F.col(column).between(low, high))
        step = (high - low) / bins
        if step <= 0 or low + step == low:
            return high
        bin_of = F.least(F.floor((F.col(column) - low) / step), F.lit(bins - 1))
        sizes = dict(map(tuple, inside.groupBy(bin_of.alias("b")).count().collect()))
        for b in sorted(sizes, reverse=True):
            if rank <= sizes[b]:
                break
            rank -= sizes[b]
        part = inside.where(bin_of == b)
        if sizes[b] <= few:
            return sorted((r[0] for r in part.select(column).collect()), reverse=True)[rank - 1]
        low, high = part.agg(F.min(column), F.max(column)).first()


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", fraction: float | None = None, size: int = 1 << 14,
             sample: int = 10_000, seed: int = 1) -> DataFrame:
    """Draw texts without replacement, in proportion to target over raw likelihood.

    The raw model counts every text.  The target model counts the good ones
    (``label_col`` = 1) among at most ``sample`` labelled rows, those of
    smallest hash.  Adding Gumbel noise to the log weights and taking the top
    draws the sample; the noise is a hash of the id, so a rerun draws the same.

    ``fraction`` of the rows is drawn; by default the share of good rows among
    the labelled.  Returns the id, ``log_weight``, ``sample_key`` and ``kept``
    for every row.  Equal keys are drawn together; null and empty texts have
    weight 0; without good labels all weights are 0.
    """
    prepare_workers(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("label_id"), (F.col(label_col) == 1).alias("good"))
              .orderBy(F.xxhash64("label_id"), "label_id", "good").limit(sample))
    known = written(chosen, "target-labels")
    good, total = known.agg(F.count_if("good"), F.count("*")).first()
    wanted = fraction if fraction is not None else (good / total if good else 1.0)
    target = known.where("good").select("label_id").distinct()
    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    flagged = text.join(F.broadcast(target), F.col("id") == F.col("label_id"), "left")
    raw, aim = count_features(flagged.select("text", F.col("label_id").isNotNull().alias("target")), size)
    ratio = np.log((aim + 1) / (aim.sum() + size)) - np.log((raw + 1) / (raw.sum() + size)) if aim.any() else (
        np.zeros(size))
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = written(text.select("id", log_weight("text", ratio).alias("log_weight"), uniform.alias("u"))
                     .select("id", "log_weight", (F.col("log_weight") - F.log(-F.log("u"))).alias("sample_key")),
                     "weights")
    count = round(wanted * scored.count())
    least = largest_from(scored, "sample_key", count) if count else float("inf")
    return scored.select(F.col("id").alias(id_col), "log_weight", "sample_key",
                         (F.col("sample_key") >= least).alias("kept"))
