"""Open exported trace tables for any number of traces.

Each table is read with its declared schema.  A missing table or a missing
column fails the job at once instead of yielding NULL columns, since a
silently empty column would turn into silently wrong reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.model import (OPTIONAL_SCHEMAS, TABLE_KEYS, TRACE_SCHEMAS, TRACE_TABLES,
                             TraceSet)

FORMAT_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json"}


class TraceTableError(ValueError):
    """A trace table or one of its declared columns is missing."""


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{FORMAT_EXTENSIONS[fmt]}"


def _reader(spark: SparkSession, fmt: str, schema=None):
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        # Names may hold line feeds; the string 'None' is a jank type, not NULL.
        reader = (reader.option("header", "true").option("multiLine", "true")
                  .option("escape", '"').option("nullValue", "\\N")
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    elif fmt == "json":
        reader = reader.option("multiLine", "false")
    return reader.format(fmt)


def _writer(df: DataFrame, fmt: str):
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        # Keep leading and trailing spaces of names exactly as exported.
        writer = (writer.option("header", "true").option("escape", '"')
                  .option("quoteAll", "true").option("nullValue", "\\N")
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    return writer


def export_traces(t: TraceSet, root: str, fmt: str = "parquet") -> None:
    """Write the ten tables as ``<root>/<table>.<ext>`` folders in a format
    that ``load_traces`` reads back unchanged."""
    if fmt not in FORMAT_EXTENSIONS:
        raise ValueError(f"unsupported format {fmt!r}")
    for name in TRACE_TABLES:
        _writer(t.table(name), fmt).save(table_path(root, name, fmt))


def _check_columns(spark: SparkSession, name: str, path: str, fmt: str) -> None:
    declared = (TRACE_SCHEMAS | OPTIONAL_SCHEMAS)[name].fieldNames()
    try:
        found = _reader(spark, fmt).load(path).columns if fmt != "csv" else \
            _reader(spark, fmt).option("inferSchema", "false").load(path).columns
    except Exception as exc:  # the path does not exist or cannot be read
        raise TraceTableError(f"trace table {name!r} cannot be read at {path}") from exc
    missing = [c for c in declared if c not in found]
    if missing:
        raise TraceTableError(f"trace table {name!r} lacks columns {missing}")


def load_traces(spark: SparkSession, root: str, fmt: str = "parquet",
                validate: bool = True, extra: tuple[str, ...] = ()) -> TraceSet:
    """Open the ten trace tables stored as ``<root>/<table>.<ext>``.

    ``fmt`` is ``parquet``, ``csv`` or ``json``.  Tables are returned as read
    (lazily), with the declared column types.  ``extra`` names further tables
    to open: ``flow`` (links between slices) and ``sched`` (CPU runs).
    """
    if fmt not in FORMAT_EXTENSIONS:
        raise ValueError(f"unsupported format {fmt!r}")
    tables = {}
    schemas = TRACE_SCHEMAS | {name: OPTIONAL_SCHEMAS[name] for name in extra}
    for name, schema in schemas.items():
        path = table_path(root, name, fmt)
        if validate:
            _check_columns(spark, name, path, fmt)
        tables[name] = _reader(spark, fmt, schema).load(path)
    return TraceSet(tables, source=root)


# Reference columns of each table: (column, referenced table, its key).
REFERENCES = {
    "slice": [("track_id", "thread_track", "id")],
    "actual_frame_timeline_slice": [("track_id", "process_track", "id"),
                                    ("upid", "process", "upid")],
    "expected_frame_timeline_slice": [("upid", "process", "upid")],
    "thread_state": [("utid", "thread", "utid")],
    "counter": [("track_id", "cpu_counter_track", "id")],
    "process_track": [("upid", "process", "upid")],
    "thread": [("upid", "process", "upid")],
    "thread_track": [("utid", "thread", "utid")],
    "process": [],
    "cpu_counter_track": [],
}


def table_health(t: TraceSet) -> DataFrame:
    """Per table and trace: distinct rows and rows whose reference does not
    resolve within the same trace (a NULL reference is not an orphan)."""
    out = None
    for name in TRACE_TABLES:
        key = TABLE_KEYS[name]
        refs = REFERENCES[name]
        cols = ["trace_id", key] + [c for c, _, _ in refs if c != key]
        rows = t.dedupe(t.table(name).select(*cols), "trace_id", key)
        orphan = F.lit(False)
        for i, (col, target, target_key) in enumerate(refs):
            flag = f"_ok{i}"
            known = (t.table(target).select("trace_id", F.col(target_key).alias(col))
                     .distinct().withColumn(flag, F.lit(True)))
            rows = rows.join(known, ["trace_id", col], "left")
            orphan = orphan | (F.col(col).isNotNull() & F.col(flag).isNull())
        counts = (rows.groupBy("trace_id")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_if(orphan).alias("orphans"))
                  .select(F.lit(name).alias("table_name"), "trace_id", "rows", "orphans"))
        out = counts if out is None else out.unionByName(counts)
    return out
