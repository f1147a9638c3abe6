"""Name matching and text helpers.

All case-insensitive matching goes through this module so the choice (ASCII
and Unicode letters folded with ``lower``) lives in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def contains_ci(col, text: str) -> Column:
    """``col`` contains ``text``, ignoring case. NULL names never match."""
    return F.lower(_c(col)).contains(F.lower(F.lit(text)))


def starts_ci(col, text: str) -> Column:
    """``col`` starts with ``text``, ignoring case."""
    return F.lower(_c(col)).startswith(F.lower(F.lit(text)))


def any_contains_ci(col, texts) -> Column:
    """``col`` contains at least one of ``texts``, ignoring case."""
    cond = F.lit(False)
    for text in texts:
        cond = cond | contains_ci(col, text)
    return cond & _c(col).isNotNull()


def package_pattern(package: str) -> str:
    """The LIKE pattern for a package: a substring where ``_`` and ``%`` stay
    wildcards.  A backslash is doubled so it matches itself."""
    return "%" + package.replace("\\", "\\\\") + "%"


def matches_package(col, package: str) -> Column:
    """Process name matches a package pattern, ignoring case."""
    return _c(col).ilike(package_pattern(package))


def utc_time(stamp: Column, layout: str) -> Column:
    """A stamp read as UTC, whatever the session's time zone; NULL where it is no valid time."""
    return F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit(f"{layout} xx"))


def single_line(col) -> Column:
    """Each line feed becomes one space; other characters stay."""
    return F.translate(_c(col), "\n", " ")


def operation_name(col) -> Column:
    """A slice name on one line with every run of digits as ``#``, so that
    numbered work of one kind has one name."""
    return F.regexp_replace(single_line(col), "[0-9]+", "#")
