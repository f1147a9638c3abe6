"""Column expressions over whole texts, without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from framewise.llm.common import SPACE


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null or blank texts."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), rf"\A{SPACE}|{SPACE}\z", "")
    return let(bare, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE)))


def count_chars(text: Column, kind: str) -> Column:
    """Number of characters of a text (code points) that belong to the regex class ``kind``."""
    return F.length(F.regexp_replace(text, f"[^{kind}]+", ""))
