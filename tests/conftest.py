"""Shared fixtures: one local Spark session and the example table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 exports (and the ``odd``
copy with nulls and repeated rows) comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import math
from collections import Counter
import os
from datetime import date, datetime

import pytest

from framewise.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="framewise-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_dir(), "odd")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return value
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def assert_same_rows(actual, expected, context=""):
    a, e = normalized(actual), normalized(expected)
    if a != e:
        ca, ce = Counter(a), Counter(e)
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"{context}: {len(a)} rows vs {len(e)} expected; "
                             f"missing {missing}; unexpected {extra}")
