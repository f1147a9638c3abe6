"""The fleet's daily jank report, kept up to date as traces are delivered.

Deliveries bring their traces' frame totals along, so a refresh adds up a few
rows per trace and reads no frames.  Each refresh saves the whole report as a
new version in one file: readers see the last complete one, and earlier versions
stay for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.model import TraceSet
from framewise.plans.frames import fleet_totals
from framewise.sources.store import FRAME_TOTALS, exists, publish, read_store, write_delivery

REPORT_SCHEMA = ("capture_date date, process string, traces long, total_frames long, janky_frames long, "
                 "janky_pct double, total_jank_ms long, worst_frame_ms long")


def _versions(spark: SparkSession, store: str) -> DataFrame | None:
    path = f"{store.rstrip('/')}/fleet_report"
    if not exists(spark, path):
        return None
    return spark.read.schema(f"{REPORT_SCHEMA}, version long").parquet(path)


def _last_version(versions: DataFrame | None) -> int:
    return (versions.agg(F.max("version")).first()[0] or 0) if versions is not None else 0


def read_fleet_report(spark: SparkSession, store: str) -> DataFrame:
    """The last saved report: how each app did on each capture day."""
    versions = _versions(spark, store)
    if versions is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return versions.where(F.col("version") == _last_version(versions)).drop("version")


def save_fleet_report(spark: SparkSession, store: str) -> None:
    """Add up the stored traces' frame totals per capture day and app, and publish the result."""
    version = _last_version(_versions(spark, store)) + 1
    report = fleet_totals(read_store(spark, store, FRAME_TOTALS), "capture_date", "process")
    publish(report, f"{store.rstrip('/')}/fleet_report/version={version}")


def refresh_fleet_report(t: TraceSet, store: str) -> DataFrame:
    """Take in a delivery, replacing earlier copies of its traces, and bring the report up to date.

    A run stopped on the way leaves the last report in place; the next refresh
    covers whatever was delivered.  Traces without a valid capture stamp form one
    NULL day.
    """
    write_delivery(t, store)
    save_fleet_report(t.spark, store)
    return read_fleet_report(t.spark, store)
