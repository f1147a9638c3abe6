"""The technical analysis report and the readable diagnosis report.

A report is an ordered list of titled sections, each the result of one
query.  Saving a report writes every section as its own Parquet output, the
combined rows ``(section_no, section, trace_id, rank, line)``, and one text
report with headings and notes, ordered by section, trace and rank.  The
text is written by Spark in order across part files; nothing is collected to
the driver.  A failing section fails the whole report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from framewise.functions.text import single_line
from framewise.model import TraceSet
from framewise.plans import frames as FR
from framewise.plans import slices as SL
from framewise.plans import system as SY

Section = tuple[str, str, Callable[[TraceSet, str | None], DataFrame]]

# (query name, heading, builder taking the trace set and the package filter)
ANALYSIS_SECTIONS: list[Section] = [
    ("janky_frames", "Longest strictly janky frames",
     lambda t, pkg: FR.janky_frames(t, pkg)),
    ("jank_by_type", "Janky frames per jank type",
     lambda t, pkg: FR.jank_by_type(t)),
    ("jank_by_process", "Strict jank per process",
     lambda t, pkg: FR.jank_by_process(t)),
    ("long_main_thread_ops", "Long top-level main-thread operations",
     lambda t, pkg: SL.long_main_thread_ops(t, pkg)),
    ("slow_binder_transactions", "Slow binder calls from main threads",
     lambda t, pkg: SL.slow_binder_transactions(t, pkg)),
    ("render_buffer_waits", "Render-thread buffer and GPU waits",
     lambda t, pkg: SL.render_buffer_waits(t, pkg)),
    ("gc_by_process", "Garbage collection per process",
     lambda t, pkg: SL.gc_by_process(t)),
]

DIAGNOSIS_SECTIONS: list[Section] = [
    ("jank_overview", "Which apps drop frames",
     lambda t, pkg: FR.jank_overview(t, pkg)),
    ("jank_root_causes", "Why frames were late",
     lambda t, pkg: FR.jank_root_causes(t, pkg)),
    ("main_thread_blockers", "What blocked the main thread",
     lambda t, pkg: SL.main_thread_blockers(t, pkg)),
    ("binder_call_severity", "Slow binder calls by severity",
     lambda t, pkg: SL.binder_call_severity(t, pkg)),
    ("server_reply_work", "What system_server was doing",
     lambda t, pkg: SY.server_reply_work(t)),
    ("render_bottlenecks", "Render-thread bottlenecks",
     lambda t, pkg: SL.render_bottlenecks(t, pkg)),
    ("gc_pauses", "Garbage-collection pauses",
     lambda t, pkg: SL.gc_pauses(t, pkg)),
    ("cpu_frequency_summary", "CPU frequency over the whole trace",
     lambda t, pkg: SY.cpu_frequency_summary(t)),
]

# Fixed notes printed under a diagnosis heading, in this library's words.
DIAGNOSIS_NOTES = {
    "jank_root_causes": [
        "App Deadline Missed: the app's UI or render thread finished the frame too late.",
        "Buffer Stuffing: the app queued frames faster than they could be shown, so a "
        "frame waited in the queue.",
        "SurfaceFlinger ... : the compositor, not the app, missed its deadline.",
        "Display HAL: the display hardware layer delayed presenting the frame.",
        "Prediction Error: the vsync prediction was wrong, so the deadline moved.",
        "Compound types list every cause that applied to one frame.",
    ],
    "main_thread_blockers": [
        "Slices of over 5 ms at depth 0 or 1; a parent and its child can both appear.",
    ],
    "binder_call_severity": [
        "Over 15 ms is critical, over 8 ms high, over 3 ms moderate.",
    ],
    "server_reply_work": [
        "A reply with no traced child usually means system_server held a lock or was "
        "starting an activity.",
    ],
    "gc_pauses": [
        "Covers the whole trace, not only the janky frames.",
    ],
    "cpu_frequency_summary": [
        "Covers the whole trace; the mean is per sample, not weighted by time. A low "
        "maximum on the big cores points at thermal throttling.",
    ],
}

ROW_SCHEMA = StructType([
    StructField("section_no", IntegerType()), StructField("section", StringType()),
    StructField("trace_id", StringType()), StructField("rank", IntegerType()),
    StructField("line", StringType())])


def _line(df: DataFrame) -> DataFrame:
    """Render a section's rows as ``(trace_id, rank, line)``."""
    values = [c for c in df.columns if c not in ("trace_id", "rank")]
    text = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
                                for c in values])
    return df.select("trace_id", F.col("rank").cast("int").alias("rank"), single_line(text).alias("line"))


def report_sections(t: TraceSet, sections: list[Section],
                    package: str | None = None) -> list[tuple[int, str, str, DataFrame]]:
    """The sections of a report as (number, name, heading, DataFrame)."""
    return [(i + 1, name, heading, build(t, package))
            for i, (name, heading, build) in enumerate(sections)]


def combined_rows(sections) -> DataFrame:
    """One row per section row: section_no, section, trace_id, rank, line."""
    out = None
    for no, name, _, df in sections:
        rows = _line(df).select(F.lit(no).cast("int").alias("section_no"),
                                F.lit(name).alias("section"), "trace_id", "rank", "line")
        out = rows if out is None else out.unionByName(rows)
    return out


def _headings(spark: SparkSession, sections, notes: dict[str, list[str]]) -> DataFrame:
    rows = []
    for no, name, heading, _ in sections:
        lines = [f"== {no}. {heading} ({name}) ==", *(f"   {note}" for note in notes.get(name, []))]
        rows += [(no, name, None, i - len(lines), line) for i, line in enumerate(lines)]
    schema = StructType(list(ROW_SCHEMA.fields))
    return spark.createDataFrame(rows, schema).select(
        "section_no", "section", "trace_id", "rank", "line")


def save_report(t: TraceSet, sections, out: str,
                notes: dict[str, list[str]] | None = None) -> DataFrame:
    """Save each section, the combined rows and the text report under
    ``out``; returns the combined rows as saved."""
    spark = t.spark
    root = out.rstrip("/")
    saved = []
    for no, name, heading, df in sections:
        path = f"{root}/sections/{no:02d}_{name}"
        df.write.mode("overwrite").parquet(path)
        saved.append((no, name, heading, spark.read.parquet(path)))
    rows = combined_rows(saved)
    rows.write.mode("overwrite").parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    text = rows.unionByName(_headings(spark, saved, notes or {}))
    (text.orderBy(F.col("section_no"), F.col("trace_id").asc_nulls_first(), F.col("rank"))
     .select(F.when(F.col("trace_id").isNull(), F.col("line"))
             .otherwise(F.concat(F.col("trace_id"), F.lit(" #"), F.col("rank").cast("string"),
                                 F.lit(" "), F.col("line"))).alias("value"))
     .write.mode("overwrite").text(f"{root}/report"))
    return rows


def analysis_report(t: TraceSet, out: str, package: str | None = None) -> DataFrame:
    """The seven-section technical report, saved under ``out``."""
    return save_report(t, report_sections(t, ANALYSIS_SECTIONS, package), out)


def diagnosis_report(t: TraceSet, out: str, package: str | None = None) -> DataFrame:
    """The eight-section readable diagnosis with notes, saved under ``out``."""
    return save_report(t, report_sections(t, DIAGNOSIS_SECTIONS, package), out,
                       DIAGNOSIS_NOTES)
