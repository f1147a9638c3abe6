"""Ad-hoc SQL over the trace tables, and table previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.model import TABLE_KEYS, TRACE_TABLES, TraceSet
from framewise.operators.ranking import top_k


def register_views(t: TraceSet, prefix: str = "") -> list[str]:
    """Register the ten tables (repeated rows removed) as temporary views
    under their usual names, optionally prefixed; returns the view names."""
    names = []
    for name in TRACE_TABLES:
        view = prefix + name
        t.distinct_table(name).createOrReplaceTempView(view)
        names.append(view)
    return names


def trace_sql(t: TraceSet, sql: str, args: dict | None = None) -> DataFrame:
    """Run the user's Spark SQL over the ten tables by their usual names.

    Values are passed as bound parameters (``:name`` markers), never pasted
    into the text.  Ids are local to a trace, so statements join on
    ``trace_id`` or select one trace first.
    """
    register_views(t)
    return t.spark.sql(sql, args=args or None)


def preview_table(t: TraceSet, table: str = "process", limit: int = 10) -> DataFrame:
    """The first ``limit`` rows of one table per trace in key order, with
    their ``rank``."""
    if table not in TRACE_TABLES:
        raise ValueError(f"unknown trace table {table!r}")
    key = TABLE_KEYS[table]
    df = t.table(table)
    top = top_k(df, ["trace_id"], [F.col(key).asc()], limit, [key])
    return top.select(*df.columns, "rank")
