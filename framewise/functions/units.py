"""Unit conversions and the reports' quantity labels.

Durations are integer nanoseconds.  Whole milliseconds truncate toward zero
(``-1`` gives 0), fractional milliseconds and microseconds are doubles, and
kilohertz counter values become whole megahertz.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_MS = 1_000_000
NS_PER_US = 1_000
KHZ_PER_MHZ = 1_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(col, divisor: int) -> Column:
    """Exact integer division truncated toward zero (SQL ``div``)."""
    return F.call_function("div", _c(col), F.lit(divisor))


def ms_whole(col) -> Column:
    """Nanoseconds to whole milliseconds, truncated toward zero."""
    return int_div(col, NS_PER_MS)


def ms_frac(col) -> Column:
    """Nanoseconds to fractional milliseconds."""
    return _c(col) / F.lit(float(NS_PER_MS))


def us_frac(col) -> Column:
    """Nanoseconds to fractional microseconds."""
    return _c(col) / F.lit(float(NS_PER_US))


def truncate(col) -> Column:
    """A fractional number truncated toward zero, as a long."""
    return F.when(_c(col).isNull(), F.lit(None).cast("long")).otherwise(
        _c(col).cast("long"))


def ms_whole_of_double(col) -> Column:
    """A fractional nanosecond quantity (such as a mean) to whole ms."""
    return truncate(_c(col) / F.lit(float(NS_PER_MS)))


def mhz_whole(col) -> Column:
    """Kilohertz (possibly fractional) to whole megahertz, truncated."""
    return truncate(_c(col) / F.lit(float(KHZ_PER_MHZ)))


def convert_units(col, unit: str, whole: bool = False) -> Column:
    """Convert a duration (ns) or frequency (kHz) column.

    ``unit`` is ``"ms"``, ``"us"`` or ``"mhz"``; ``whole`` truncates toward
    zero where the reports print integers.
    """
    if unit == "ms":
        return ms_whole(col) if whole else ms_frac(col)
    if unit == "us":
        return int_div(col, NS_PER_US) if whole else us_frac(col)
    if unit == "mhz":
        return mhz_whole(col) if whole else _c(col) / F.lit(float(KHZ_PER_MHZ))
    raise ValueError(f"unknown unit {unit!r}")


def whole_label(value, suffix: str = "ms") -> Column:
    """Decimal text of an integer followed by a suffix: ``12ms``,
    ``1804 MHz``."""
    return F.concat(_c(value).cast("string"), F.lit(suffix))


def frac_ms_text(dur_ns) -> Column:
    """Exact decimal text of ``dur / 1e6`` for integer ``dur``.

    Plain notation, trailing zeros dropped but one fractional digit kept:
    4,500,000 gives ``4.5``, 4,000,000 ``4.0``, -1 ``-0.000001``.  Built from
    integer parts so no floating-point rounding or exponent can appear.
    """
    d = _c(dur_ns)
    mag = F.abs(d)
    whole = int_div(mag, NS_PER_MS).cast("string")
    frac = F.lpad(F.pmod(mag, F.lit(NS_PER_MS)).cast("string"), 6, "0")
    frac = F.regexp_replace(frac, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    sign = F.when(d < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(sign, whole, F.lit("."), frac))


def frac_ms_label(dur_ns, suffix: str = "ms") -> Column:
    """Fractional millisecond label: ``4.5ms``, ``4.0ms``, ``3.000001ms``."""
    return F.concat(frac_ms_text(dur_ns), F.lit(suffix))


def format_quantity(col, suffix: str = "ms", whole: bool = True) -> Column:
    """Report label for a duration in ns: whole (``12ms``) or exact
    fractional (``4.5ms``) milliseconds."""
    if whole:
        return whole_label(ms_whole(col), suffix)
    return frac_ms_label(col, suffix)
