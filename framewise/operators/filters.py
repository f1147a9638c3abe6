"""Row filters shared by the reports and drill-down queries.

Each filter returns the input rows it keeps, columns unchanged.  They are
plain ``filter`` calls, so Catalyst pushes the comparisons on numeric columns
down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.text import any_contains_ci, matches_package, starts_ci

NO_JANK = "None"
BUFFER_STUFFING = "Buffer Stuffing"


def package_condition(package: str | None, col: str = "name"):
    """Condition for the optional app filter; ``None`` when no filter."""
    if not package:
        return None
    return matches_package(col, package)


def filter_package(df: DataFrame, package: str | None = None,
                   col: str = "name") -> DataFrame:
    """Rows whose process name contains the package pattern, ignoring case.

    ``_`` and ``%`` in the package are wildcards.  An empty or missing
    package applies no filter, so rows with NULL names survive too.
    """
    cond = package_condition(package, col)
    return df if cond is None else df.filter(cond)


def janky_condition(include_stuffing: bool = False, col: str = "jank_type"):
    """Strict jank (default): type set, not ``None``, not ``Buffer Stuffing``.
    Any jank: type set and not ``None``.  Exact, case-sensitive; compound
    types such as ``App Deadline Missed, Buffer Stuffing`` pass both."""
    c = F.col(col)
    cond = c.isNotNull() & (c != F.lit(NO_JANK))
    if not include_stuffing:
        cond = cond & (c != F.lit(BUFFER_STUFFING))
    return cond


def filter_janky(df: DataFrame, include_stuffing: bool = False,
                 col: str = "jank_type") -> DataFrame:
    """Janky frames under the strict or the any-jank definition."""
    return df.filter(janky_condition(include_stuffing, col))


def thread_condition(role: str | None = None, tid: int | None = None,
                     name_col: str = "name", main_col: str = "is_main_thread",
                     tid_col: str = "tid"):
    conds = []
    if role == "main":
        conds.append(F.col(main_col) == F.lit(1))
    elif role == "render":
        conds.append(starts_ci(name_col, "RenderThread"))
    elif role is not None:
        raise ValueError(f"unknown thread role {role!r}")
    if tid is not None:
        conds.append(F.col(tid_col) == F.lit(tid))
    cond = None
    for c in conds:
        cond = c if cond is None else cond & c
    return cond


def filter_threads(df: DataFrame, role: str | None = None, tid: int | None = None,
                   name_col: str = "name") -> DataFrame:
    """Main threads (``is_main_thread = 1``), render threads (name starts
    with ``RenderThread``, ignoring case), or every thread with one ``tid``."""
    cond = thread_condition(role, tid, name_col=name_col)
    return df if cond is None else df.filter(cond)


def slice_condition(longer_than_ns: int | None = None, max_depth: int | None = None,
                    names=None, patterns=None, exclude=None,
                    name_col: str = "name", dur_col: str = "dur",
                    depth_col: str = "depth"):
    conds = []
    if longer_than_ns is not None:
        conds.append(F.col(dur_col) > F.lit(longer_than_ns))
    if max_depth is not None:
        conds.append(F.col(depth_col) <= F.lit(max_depth))
    if names:
        conds.append(F.col(name_col).isin(list(names)))
    if patterns:
        conds.append(any_contains_ci(name_col, patterns))
    if exclude:
        conds.append(F.col(name_col).isNotNull()
                     & ~F.col(name_col).isin(list(exclude)))
    cond = None
    for c in conds:
        cond = c if cond is None else cond & c
    return cond


def filter_slices(df: DataFrame, longer_than_ns: int | None = None,
                  max_depth: int | None = None, names=None, patterns=None,
                  exclude=None) -> DataFrame:
    """Slices by optional duration floor (strict), depth cap, exact names,
    any-of substring patterns (ignoring case) and exact exclusions."""
    cond = slice_condition(longer_than_ns, max_depth, names, patterns, exclude)
    return df if cond is None else df.filter(cond)


def time_range_condition(start_ns: int | None, end_ns: int | None, col: str = "ts"):
    conds = []
    if start_ns is not None:
        conds.append(F.col(col) >= F.lit(start_ns))
    if end_ns is not None:
        conds.append(F.col(col) <= F.lit(end_ns))
    cond = None
    for c in conds:
        cond = c if cond is None else cond & c
    return cond


def filter_time_range(df: DataFrame, start_ns: int | None, end_ns: int | None,
                      col: str = "ts") -> DataFrame:
    """Rows whose start lies in the closed range; overlap alone is not
    enough."""
    cond = time_range_condition(start_ns, end_ns, col)
    return df if cond is None else df.filter(cond)


def apply(df: DataFrame, *conds) -> DataFrame:
    """Filter by every given condition, skipping ``None``."""
    for cond in conds:
        if cond is not None:
            df = df.filter(cond)
    return df
