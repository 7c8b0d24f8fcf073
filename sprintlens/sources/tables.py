"""Parquet readers for the commit table and the parameter tables.

All readers take explicit schemas: the commit table is four text columns
(``date`` stays text until ``functions.timestamps`` parses it), so a file
written with a different physical type fails loudly instead of being
coerced silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("repo_name", T.StringType(), True),
        T.StructField("author", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)

SPRINTS_SCHEMA = T.StructType(
    [
        T.StructField("sprint_id", T.LongType(), True),
        T.StructField("sprint_name", T.StringType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("cutoff_time", T.StringType(), True),
        T.StructField("time_zone", T.StringType(), True),
    ]
)

REPO_PATTERNS_SCHEMA = T.StructType([T.StructField("pattern", T.StringType(), True)])
EXCLUDED_AUTHORS_SCHEMA = T.StructType([T.StructField("author", T.StringType(), True)])

_SCHEMAS = {
    "commits": COMMITS_SCHEMA,
    "sprints": SPRINTS_SCHEMA,
    "repo_patterns": REPO_PATTERNS_SCHEMA,
    "excluded_authors": EXCLUDED_AUTHORS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the four tables of a table folder with its fixed schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_commits(spark: SparkSession, *paths: str) -> DataFrame:
    """Read raw commits (four text columns) from Parquet files or folders."""
    return spark.read.schema(COMMITS_SCHEMA).parquet(*paths)


def read_sprints(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPRINTS_SCHEMA).parquet(path)
