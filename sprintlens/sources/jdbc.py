"""Reading the commit table from a relational database.

The table is read in parallel slices, one JDBC query per slice.  Slices are
defined by a text column and a list of boundary values, written so that
they are disjoint and together cover every row whatever the database's
collation orders first: slice ``i`` holds the rows that are not below any
earlier boundary but below boundary ``i``, the last slice the rows below
none, and one more slice the rows where the column is NULL.  Credentials
and the address always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sprintlens.sources.tables import COMMITS_SCHEMA

# Default slice boundaries on the repository name: digits, then upper and
# lower case letters, split roughly in halves.
DEFAULT_BOUNDARIES = ("0", "5", "A", "N", "a", "n")


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def slice_predicates(column: str, boundaries: Sequence[str] = DEFAULT_BOUNDARIES) -> list[str]:
    """WHERE clauses that split a table into disjoint, covering slices."""
    below = [f"{column} < {_quote(b)}" for b in boundaries]
    predicates = []
    for i in range(len(below) + 1):
        parts = [f"NOT ({p})" for p in below[:i]]
        if i < len(below):
            parts.append(below[i])
        parts.insert(0, f"{column} IS NOT NULL")
        predicates.append(" AND ".join(parts))
    predicates.append(f"{column} IS NULL")
    return predicates


def read_commits_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    slice_column: str = "repo_name",
    boundaries: Sequence[str] = DEFAULT_BOUNDARIES,
) -> DataFrame:
    """The four text columns of ``table``, read in parallel slices.

    ``properties`` holds the driver class, user and password supplied by the
    caller.  Text is returned byte for byte (no trimming or case change).
    """
    df = spark.read.jdbc(url, table, predicates=slice_predicates(slice_column, boundaries), properties=dict(properties))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in COMMITS_SCHEMA])
