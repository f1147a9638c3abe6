"""Run reference SQL in DuckDB over the trace tables of one folder."""

from __future__ import annotations

import os

import duckdb

from framewise.model import OPTIONAL_SCHEMAS, TRACE_TABLES


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TRACE_TABLES, *OPTIONAL_SCHEMAS, "gfx_dumps"):
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()
