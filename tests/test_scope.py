import pytest

from sprintlens.operators import scope as sc
from sprintlens.params import Scope
from sprintlens.sources.tables import EXCLUDED_AUTHORS_SCHEMA, REPO_PATTERNS_SCHEMA


def test_load_scope_reads_both_tables(spark):
    # Made-up parameter rows, with a repeat and a NULL.
    patterns = spark.createDataFrame([("%INTERNO%",), ("%PUBLICO%",), ("%PUBLICO%",), (None,)], REPO_PATTERNS_SCHEMA)
    excluded = spark.createDataFrame([("Org Bot",), ("Course Staff",)], EXCLUDED_AUTHORS_SCHEMA)
    scope = sc.load_scope(patterns, excluded)
    assert scope.repo_patterns == ("%INTERNO%", "%PUBLICO%")
    assert scope.excluded_authors == ("Course Staff", "Org Bot")


def test_long_scope_lists(spark):
    # Made-up names, far more than a chain of conditions could hold.
    patterns = tuple(f"%team_{i}.x%" for i in range(4000))
    names = tuple(f"person {i}" for i in range(20000))
    rows = [("a-TEAM-17.x-b", "someone"), ("a-team-17-x", "someone"), ("team-3999.X", "person 19999"), ("TEAM 4.x", None)]
    commits = spark.createDataFrame(rows, "repo_name string, author string")
    got = sc.scoped(commits, Scope(patterns, names)).collect()
    assert [tuple(r) for r in got] == [("a-TEAM-17.x-b", "someone")]


def test_like_patterns_ignore_case_but_not_accents(spark):
    rows = [("x-INTERNO",), ("x-interno",), ("x-PÚBLICO",), ("x_publico",), ("publico",), ("sandbox",)]
    df = spark.createDataFrame(rows, "repo_name string")
    got = [r.repo_name for r in df.where(sc.repo_matches(df.repo_name, ("%INTERNO%", "x_PUBLICO"))).collect()]
    assert got == ["x-INTERNO", "x-interno", "x_publico"]


@pytest.mark.parametrize("count", [1, 30])
def test_patterns_with_escapes(spark, count):
    # Made-up names; few and many patterns are matched in different ways.
    more = tuple(f"other{i}" for i in range(count - 1))
    df = spark.createDataFrame([("a_b",), ("axb",), ("a\\b",)], "repo_name string")
    for pattern, name in ((r"A\_b", "a_b"), (r"a\\b", "a\\b")):
        patterns = Scope((pattern, *more)).repo_patterns
        assert [r.repo_name for r in df.where(sc.repo_matches(df.repo_name, patterns)).collect()] == [name]
    for pattern in (r"a\b", "a\\"):
        with pytest.raises(ValueError):
            Scope((pattern, *more))
