"""Every query with reference SQL returns exactly the rows that SQL states,
on the regular example tables and on the copy with nulls and repeats."""

from __future__ import annotations

import pytest

from framewise import jobs
from framewise.plans.sql import all_reference_sql
from tests.conftest import assert_same_rows
from tests.duck import duck_rows

REFERENCE = all_reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_query_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    cols, expected = duck_rows(root, REFERENCE[name])
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, name)
