"""Data model: the ten trace tables, their declared schemas and keys.

Identifiers (``upid``, ``utid``, track and row ids) are local to one trace and
repeat across traces, so every key below starts with ``trace_id`` and every
join, group, lookup and ranking in the library is scoped by it.

Times and durations are integer nanoseconds (``LongType``); a timestamp type
would lose the nanoseconds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField("trace_id", StringType())]
                      + [StructField(n, t) for n, t in cols])


L, I, S, D = LongType(), IntegerType(), StringType(), DoubleType()

# Declared schemas of the exported trace tables, keyed by their usual names.
TRACE_SCHEMAS: dict[str, StructType] = {
    "process": _schema(("upid", L), ("pid", L), ("name", S)),
    "thread": _schema(("utid", L), ("tid", L), ("upid", L), ("name", S),
                      ("is_main_thread", I)),
    "process_track": _schema(("id", L), ("upid", L)),
    "thread_track": _schema(("id", L), ("utid", L)),
    "cpu_counter_track": _schema(("id", L), ("cpu", I), ("name", S)),
    "slice": _schema(("id", L), ("track_id", L), ("ts", L), ("dur", L),
                     ("name", S), ("depth", I)),
    "actual_frame_timeline_slice": _schema(
        ("id", L), ("ts", L), ("track_id", L), ("upid", L), ("dur", L),
        ("name", S), ("jank_type", S), ("jank_tag", S), ("present_type", S),
        ("on_time_finish", I)),
    "expected_frame_timeline_slice": _schema(
        ("id", L), ("upid", L), ("ts", L), ("dur", L), ("name", S)),
    "thread_state": _schema(("id", L), ("utid", L), ("ts", L), ("dur", L),
                            ("state", S), ("blocked_function", S),
                            ("io_wait", I)),
    "counter": _schema(("id", L), ("ts", L), ("track_id", L), ("value", D)),
}

TRACE_TABLES: tuple[str, ...] = tuple(TRACE_SCHEMAS)

# Tables that only some recordings have: links between slices, and the CPU on
# which each thread ran.  They are opened only for the questions that need them.
OPTIONAL_SCHEMAS: dict[str, StructType] = {
    "flow": _schema(("slice_out", L), ("slice_in", L)),
    "sched": _schema(("id", L), ("ts", L), ("dur", L), ("cpu", I), ("utid", L)),
}

# Row key of each table within a trace (the table's first column).
TABLE_KEYS: dict[str, str] = {
    name: schema.fields[1].name for name, schema in TRACE_SCHEMAS.items()
}

# Tables whose exports may carry a chunk twice (exact repeated rows).  The
# three track tables are delivered once, so they need no de-duplication.
MAY_REPEAT: frozenset[str] = frozenset(TRACE_TABLES) - {
    "process_track", "thread_track", "cpu_counter_track"}

SNAPSHOT_FILE_SCHEMA = StructType([
    StructField("path", S), StructField("received_at", TimestampType()),
    StructField("text", S)])


def dedupe(df: DataFrame, *key: str) -> DataFrame:
    """Drop exact repeated rows; ``key`` names the columns that identify a
    row and must be among the selected columns.

    Rows that share a key in the exports are whole-row copies, so one row per
    key equals ``distinct()``.  ``distinct`` is used because it groups on the
    columns themselves and runs as a hash aggregation, while keeping the
    first row per key needs a sort-based aggregation for string columns.
    Filters and joins may run before this, since copies agree on every
    column.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not selected")
    return df.distinct()


@dataclass
class TraceSet:
    """The ten trace tables of any number of traces, as raw DataFrames.

    Tables are kept as read: operators filter and prune first and drop
    repeated rows by key afterwards, so a selective filter reaches the
    Parquet scan instead of waiting behind a de-duplication shuffle.
    """

    tables: dict[str, DataFrame]
    source: str | None = None
    # True when the tables are known to hold no repeated rows (for example
    # when read back from the fleet store), so no de-duplication is planned.
    distinct: bool = False
    _dims: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    def dedupe(self, df: DataFrame, *key: str) -> DataFrame:
        """Drop exact repeated rows of a result derived from these tables,
        unless the tables are known to be distinct already."""
        return df if self.distinct else dedupe(df, *key)

    def distinct_table(self, name: str, *columns: str) -> DataFrame:
        """One row per key of a table, repeated rows removed; only the key and
        ``columns``, if any are named, so that nothing else is shuffled."""
        df = self.tables[name]
        if columns:
            df = df.select("trace_id", TABLE_KEYS[name], *columns)
        if name in MAY_REPEAT:
            return self.dedupe(df, "trace_id", TABLE_KEYS[name])
        return df

    @property
    def spark(self):
        return next(iter(self.tables.values())).sparkSession
