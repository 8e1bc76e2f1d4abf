"""Spark queries against their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from keyroute.plans import batch, streams
from keyroute.plans.oracles import ORACLE_SQL

TABLES = ["txn_records", "sink_records", "txn_lines", "txn_backfill", "group_offsets", "schema_versions"]


def norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    cursor = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in cursor.description]
    want = sorted((tuple(norm(v) for v in row) for row in cursor.fetchall()), key=repr)
    plan = getattr(batch, name, None) or getattr(streams, name)
    df = plan(spark, tables).select(*cols)
    got = sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(
            math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b
            for a, b in zip(g, w)
        ), (g, w)
