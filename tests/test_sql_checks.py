"""Each job that has check SQL beside it gives the same rows as that SQL run in DuckDB."""

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pytest

from feedlens.plans import batch, streams

SQL_DIR = Path(batch.__file__).resolve().parent / "sql"
CHECKS = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    return getattr(batch, name, None) or getattr(streams, name)


def normal(value):
    if isinstance(value, float):
        return round(value, 6) if math.isfinite(value) else value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def row_key(row):
    return tuple((v is None, repr(v)) for v in row)


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(normal(v) for v in r) for r in rel.fetchall()]


@pytest.mark.parametrize("name", CHECKS)
def test_job_matches_sql(spark, sf_mid, name):
    df = job(name)(spark, sf_mid)
    got = sorted((tuple(normal(v) for v in r) for r in df.collect()), key=row_key)
    cols, want = duck_rows(sf_mid, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    want = sorted(want, key=row_key)
    assert len(got) == len(want)
    assert got == want
