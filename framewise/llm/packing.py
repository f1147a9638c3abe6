"""Pack texts into padded batches through optimal length buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.common import written


def best_boundaries(lengths: list[int], counts: list[int], totals: list[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding overall.

    Takes a histogram by rising length: each bin's largest length, number of
    texts and sum of lengths.  ``best[j]`` is the least padding of the first
    ``j`` bins, for one bucket more in each pass.
    """
    size = np.array(lengths, np.float64)
    n, total = np.cumsum([0, *counts], dtype=np.float64), np.cumsum([0, *totals], dtype=np.float64)
    bins = len(lengths)
    best = np.concatenate([[0.0], np.full(bins, np.inf)])
    came = []
    for _ in range(min(buckets, bins)):
        now, back = best.copy(), np.arange(bins + 1)
        for j in range(1, bins + 1):
            padding = best[:j] + size[j - 1] * (n[j] - n[:j]) - (total[j] - total[:j])
            i = int(padding.argmin())
            if padding[i] < now[j]:
                now[j], back[j] = padding[i], i
        came.append(back)
        best = now
    out, j = [], bins
    for back in reversed(came):
        if back[j] < j:
            out.append(int(lengths[j - 1]))
            j = int(back[j])
    return out[::-1]


def length_histogram(lengths: DataFrame, column: str, fine: int = 7) -> list[tuple[int, int, int]]:
    """Largest length, number and sum of lengths per bin, by rising length.

    Lengths below ``2 ** (fine + 1)`` have a bin each, longer ones ``2 **
    fine`` bins per doubling, so the histogram stays near a thousand bins for
    any corpus.
    """
    x = F.col(column)
    coarse = F.greatest(F.floor(F.log2(F.greatest(x, F.lit(1)))).cast("int") - fine, F.lit(0))
    rows = lengths.select(x.alias("x"), coarse.alias("s")).groupBy("s", F.expr("shiftright(x, s)").alias("bin")).agg(
        F.max("x").alias("length"), F.count("*").alias("n"), F.sum("x").alias("total"))
    return sorted((r.length, r.n, r.total) for r in rows.collect())


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = 16,
         budget: int = 65_536, chunk: int = 10_000) -> DataFrame:
    """Assign every row to a bucket of similar lengths and to a batch inside it.

    A batch holds texts of one bucket, padded to the bucket's upper length;
    rows times that length stay within ``budget`` tokens, except that a text
    longer than the budget is a batch of its own.  All batches of a bucket
    but the last are full.  Returns the id, ``n_tokens`` (null lengths count
    as 0), ``bucket``, ``padded_length``, ``batch`` (numbered per bucket) and
    ``slot`` (place in the batch).

    Rows are numbered in chunks of about ``chunk`` rows, each counted on from
    the sizes of those before, so no task sees a whole bucket.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")),
                   "lengths")
    histogram = length_histogram(rows, "n_tokens")
    bounds = best_boundaries(*map(list, zip(*histogram, strict=True)), buckets) if histogram else [0]
    bucket = F.lit(len(bounds) - 1)
    for i in reversed(range(len(bounds) - 1)):
        bucket = F.when(F.col("n_tokens") <= bounds[i], F.lit(i)).otherwise(bucket)
    chunks = max(1, sum(n for _, n, _ in histogram) // chunk)
    dealt = rows.select("id", "n_tokens", bucket.alias("bucket"),
                        F.pmod(F.xxhash64("id", "n_tokens"), F.lit(chunks)).alias("chunk"))
    sizes = dealt.groupBy("bucket", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("bucket").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("bucket", "chunk").orderBy("id", "n_tokens")) - 1
    numbered = dealt.withColumn("place", place).join(offsets, ["bucket", "chunk"])
    padded = F.array(*map(F.lit, bounds))[F.col("bucket")].cast("long")
    fit = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    at = F.col("place") + F.col("offset")
    return (numbered.withColumn("padded_length", padded).withColumn("fit", fit)
            .select(F.col("id").alias(id_col), "n_tokens", "bucket", "padded_length",
                    F.floor(at / F.col("fit")).alias("batch"), (at % F.col("fit")).cast("int").alias("slot")))
