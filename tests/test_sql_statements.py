"""Jobs compared with their DuckDB statements over the same tables."""

import math

import duckdb
import pytest

from airloom.plans import ingest, legacy
from airloom.plans.sql_statements import load

TABLES = ["landed_payloads", "locations", "run_history"]


def _duck(tables_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(load(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name, job", [("late_arrivals", ingest.late_arrivals), ("run_stage_outcomes", legacy.run_stage_outcomes),
                  ("landing_dedup", ingest.landing_dedup)],
)
def test_job_matches_statement(spark, data_root, sf, name, job):
    tables_dir = f"{data_root}/{sf}"
    cols, expected = _duck(tables_dir, name)
    got = job(spark, tables_dir).select(*cols).collect()
    exp = sorted(tuple(_norm(v) for v in r) for r in expected)
    act = sorted(tuple(_norm(v) for v in r) for r in got)
    assert len(act) == len(exp)
    for a, e in zip(act, exp):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, abs_tol=0.011)
            else:
                assert x == y
