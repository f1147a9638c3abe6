"""Near-duplicate documents by SimHash fingerprints joined on shared bit blocks."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import discard, prepare_workers, written
from framewise.llm.components import connected_components


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased.  A text of fewer words than ``shingle`` has one
    shingle, all its words; a text without words (or null) has fingerprint 0.
    A bit is set when more than half of the shingles' XXH64 values have it.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    spans = list(zip(starts, starts[shingle:], strict=False)) or [(0, starts[-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b - 1], seed) for a, b in spans), np.uint64, len(spans))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def simhash(text: str, shingle: int = 3) -> Column:
    """Fingerprint column of the text column named ``text``."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(F.col(text).cast("binary"))


def block_masks(blocks: int, distance: int) -> list[int]:
    """Bit masks that keep ``blocks - distance`` of ``blocks`` even pieces of 64 bits.

    Two fingerprints that differ in at most ``distance`` bits differ in at
    most that many pieces, so they agree under one mask at least.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    pieces = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [reduce(int.__or__, kept) for kept in combinations(pieces, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(prints: DataFrame, distance: int = 2, blocks: int = 6) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints (column ``fp``) at most ``distance`` bits apart.

    With six blocks a join key holds about 43 bits, so chance meetings stay
    rare for trillions of texts, and a crowd of near copies is spread over the
    few bits in which its members differ.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(block_masks(blocks, distance))])
    cells = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.mask", "k.key")
    a, b = cells.withColumnRenamed("fp", "a"), cells.withColumnRenamed("fp", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return a.join(b, ["mask", "key"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def _groups(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """``prints`` (id, fp and more) with ``component_id``, the smallest id in each row's group."""
    classes = prints.groupBy("fp").agg(F.min("id").alias("least"))
    roots = connected_components(close_fingerprints(classes.select("fp"), distance, blocks), "a", "b")
    named = classes.join(roots, classes.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root"))
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(groups, "root").select("fp", "component_id"), "fp")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 2, blocks: int = 6) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` (long) and
    ``component_id``, the smallest id in the group.  Equal fingerprints count
    as one node, so a crowd of copies costs one row in the search.  A row
    without an id joins a group but never names one; an empty table gives an
    empty result.
    """
    prepare_workers(docs.sparkSession)
    prints = written(docs.select(F.col(id_col).alias("id"), simhash(text_col, shingle).alias("fp")), "prints")
    return _groups(prints, distance, blocks).select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"),
                                                    "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 2, blocks: int = 6) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Repeated rows of one id and text count as one document; rows that share
    an id but not the text are judged one by one.  Rows without an id stay,
    once per text.
    """
    prepare_workers(docs.sparkSession)
    same = F.xxhash64(docs[text_col]).alias("same")
    prints = written(docs.select(docs[id_col].alias("id"), same, simhash(text_col, shingle).alias("fp")), "prints")
    extra = written(_groups(prints, distance, blocks).where("id <> component_id").select("id", "same").distinct(),
                    "near-copies")
    discard(prints)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), same)
    return rows.join(extra, ["id", "same"], "left_anti").dropDuplicates(["id", "same"]).select("row.*")
