"""Each job with a DuckDB statement returns the same rows as that statement."""

import datetime
import decimal
import json

import duckdb
import pytest

from kvitto import jobs
from kvitto.sql import oracle_statements

STATEMENTS = oracle_statements()


@pytest.fixture(scope="module")
def duck(data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("receipt_docs", "user_docs", "brand_docs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, str) and v.startswith("["):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, duck, name):
    folder, con = duck
    want = _rows(con.execute(STATEMENTS[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert got == want
