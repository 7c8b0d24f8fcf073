"""Every report against its reference SQL, run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from sprintlens.plans import jobs
from sprintlens.plans.sql.catalog import REFERENCE_SQL

TABLES = ("commits", "repo_patterns", "excluded_authors", "sprints")


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows(records):
    return [tuple(normalise(v) for v in r) for r in records]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, folder, duck, name):
    sql = REFERENCE_SQL[name]
    expected = rows(duck.sql(sql).fetchall())
    df = getattr(jobs, name)(spark, folder)
    got = rows(df.collect())
    if "ORDER BY" in sql.rsplit(")", 1)[-1]:
        assert got == expected
    else:
        assert sorted(got, key=repr) == sorted(expected, key=repr)
