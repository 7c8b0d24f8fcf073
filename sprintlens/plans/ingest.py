"""Batch ingest: raw commits to the normalised commit table.

The normalised table keeps every input row (exact repeats included), copies
the four raw columns unchanged, adds the parsed ``commit_date`` and its UTC
``commit_month``, and is written as Parquet partitioned by ``commit_month``
so reports over one sprint read only the months they need.

Rows are rebalanced by month before the write, so that months get few files and
adaptive execution splits the large ones.  Rows whose date text
is present but does not parse go, in addition, to a quarantine folder; in
strict mode the first such row fails the job instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.operators.normalize import normalize_commits
from sprintlens.sources.tables import read_commits

NORMALIZED = "repo_name string, author string, date string, message string, commit_date timestamp, commit_month date"
MAX_RECORDS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class IngestPaths:
    table: str
    quarantine: str


def write_normalized(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    (
        df.hint("rebalance", "commit_month")
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("commit_month")
        .parquet(path)
    )


def ingest_commits(raw: DataFrame, paths: IngestPaths, strict: bool = False) -> None:
    """Normalise ``raw`` into ``paths.table``; quarantine unparseable rows.

    The quarantine is read back from the written table (rows with a date
    text but no ``commit_date``, a filter the Parquet reader applies), so
    the raw text is parsed only once.  A strict run parses everything first and
    fails before it touches a table that is already there.
    """
    if strict:
        normalize_commits(raw, strict=True).write.format("noop").mode("overwrite").save()
    write_normalized(normalize_commits(raw), paths.table)
    table = read_normalized(raw.sparkSession, paths.table)
    failures = table.where(F.col("date").isNotNull() & F.col("commit_date").isNull())
    failures.select("repo_name", "author", "date", "message").write.mode("overwrite").parquet(paths.quarantine)


def read_normalized(spark: SparkSession, path: str) -> DataFrame:
    """The normalised commit table, columns in their documented order."""
    return spark.read.schema(NORMALIZED).parquet(path).select(
        "repo_name", "author", "date", "message", "commit_date", "commit_month"
    )


def ingest_path(spark: SparkSession, raw_path: str, paths: IngestPaths, strict: bool = False) -> DataFrame:
    ingest_commits(read_commits(spark, raw_path), paths, strict)
    return read_normalized(spark, paths.table)
