"""Jobs compared with their DuckDB reference SQL over the sf0.01 tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from autolot import jobs
from autolot.sql import available, reference_sql

TABLES = ["raw_listings", "staging_listings", "run_events"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, duck, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    cur = duck.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    assert len(got) == len(want)
    assert got == want
