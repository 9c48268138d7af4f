"""Every query that has reference SQL, against DuckDB over the same stored tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from skyledger.plans import climate, profiles, screening, stations, weather_tables
from skyledger.plans.oracle import oracle_queries

from .helpers import bag

QUERIES = {
    name: getattr(module, name)
    for module in (climate, screening, weather_tables, profiles, stations)
    for name in oracle_queries()
    if hasattr(module, name)
}


def test_every_reference_sql_has_a_query():
    assert set(oracle_queries()) == set(QUERIES)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    base = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for table in ("readings", "stations", "deliveries"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    return base, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, duck, name):
    base, con = duck
    df = QUERIES[name](spark, base)
    rel = con.execute(oracle_queries()[name])
    cols = [c[0] for c in rel.description]
    assert cols == df.columns
    assert bag(df.collect()) == bag(rel.fetchall())
