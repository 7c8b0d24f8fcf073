"""The stored commit table: parsed once, kept in line with the raw commits.

The table holds every raw commit with its parsed time, as ``plans.ingest`` writes it.
It consists of loads, folders that are partitioned by month and never changed, and
of versions that say which months of which loads count.  An update writes one more
load and publishes the next version in one step:

* if raw files were only added, the load holds the rows of the new files,
* otherwise the raw table is a new export.  Each month's number of rows and sum of row
  hashes tell which months differ, and the load holds these months anew.

Loads that no version needs any more stay for readers of earlier versions.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.operators.normalize import NORMALIZED_COLUMNS, normalize_commits
from sprintlens.sources.tables import read_commits
from sprintlens.sources.versions import next_name, publish, read_version, versions

RAW = ("repo_name", "author", "date", "message")
ROWS = "repo_name string, author string, date string, message string, commit_date timestamp, commit_month date, load string"
PARTS = "commit_month date, load string, num_rows long, hashes decimal(38,0)"
FILES = "file string, size long, modified timestamp"
MAX_RECORDS_PER_FILE = 5_000_000


def _row_hash() -> Column:
    """Of the four raw columns.  Hashes skip NULLs, so these are noted apart."""
    return F.xxhash64(*RAW, F.concat(*(F.col(c).isNull().cast("string") for c in RAW)))


def _by_month(rows: DataFrame, *more: str) -> DataFrame:
    total = F.sum(_row_hash().cast("decimal(28,0)")).cast("decimal(38,0)")
    return rows.groupBy("commit_month", *more).agg(F.count(F.lit(1)).alias("num_rows"), total.alias("hashes"))


def _in_months(months: list[date | None]) -> Column:
    month = F.col("commit_month")
    return month.isin([m for m in months if m]) | (month.isNull() if None in months else F.lit(False))


class CommitTable:
    """A stored commit table in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._loads, self._versions, self._sources, self._quarantine = (
            os.path.join(path, name) for name in ("loads", "versions", "sources", "quarantine")
        )

    def version(self) -> str | None:
        """The latest version's name; ``None`` before the first load."""
        return (versions(self.spark, self._versions) or [None])[-1]

    def _parts(self, version: str | None) -> set[tuple]:
        """(month, load, rows, hashes): few rows for each month of the calendar."""
        return {tuple(r) for r in read_version(self.spark, self._versions, version, PARTS).collect()}

    def _read_parts(self, parts: set[tuple]) -> DataFrame:
        paths = [
            os.path.join(self._loads, f"load={load}", f"commit_month={month or '__HIVE_DEFAULT_PARTITION__'}")
            for month, load, *_ in sorted(parts, key=str)
        ]
        if not paths:
            return self.spark.createDataFrame([], ROWS)
        return self.spark.read.schema(ROWS).option("basePath", self._loads).parquet(*paths)

    def read(self, version: str | None = None) -> DataFrame:
        """The table's rows, by default of the latest version."""
        return self._read_parts(self._parts(version or self.version())).select(*NORMALIZED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Raw commits whose date is no valid time, from the folder they are written to."""
        loads = {load for month, load, *_ in self._parts(self.version()) if month is None}
        paths = [os.path.join(self._quarantine, load) for load in sorted(loads)]
        return read_commits(self.spark, *paths) if paths else self.spark.createDataFrame([], ROWS).select(*RAW)

    def _add(self, rows: DataFrame, kept: set[tuple], files: DataFrame) -> None:
        """Writes ``rows`` as a load and publishes them beside the ``kept`` parts."""
        name = next_name(self.spark, self._versions)
        load = os.path.join(self._loads, f"load={name}")
        # Each task writes a file for each of its months.  A shuffle by month would move
        # every commit for the sake of fewer files.
        sized = rows.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        sized.partitionBy("commit_month").parquet(load)
        written = self.spark.read.schema(ROWS).parquet(load).drop("load")
        failed = written.where(F.col("commit_month").isNull() & F.col("date").isNotNull())
        failed.select(*RAW).write.parquet(os.path.join(self._quarantine, name))
        publish(files, self._sources, name)
        made = _by_month(written).select("commit_month", F.lit(name).alias("load"), "num_rows", "hashes")
        before = self.spark.createDataFrame(sorted(kept, key=str), PARTS)
        publish(before.unionByName(made).coalesce(1), self._versions, name)

    def update(self, raw_path: str) -> bool:
        """Takes in what the raw commits at ``raw_path``, a file or a folder, have
        changed since the last update.  False if that is nothing.

        The table then holds every raw row once, exact repeats included.  A run that
        was stopped is repeated as if it had never started.
        """
        version = self.version()
        meta = F.col("_metadata")
        raw = read_commits(self.spark, raw_path)
        files = raw.select(
            meta["file_path"].alias("file"), meta["file_size"].alias("size"), meta["file_modification_time"].alias("modified")
        ).distinct()
        known = read_version(self.spark, self._sources, version, FILES)
        same = ["file", "size", "modified"]
        # Without known files, the table was last replaced by an export of unknown origin.
        if known.isEmpty() or not known.join(files, same, "left_anti").isEmpty():
            return self.replace(raw, files)
        new = [r.file for r in files.join(known, same, "left_anti").select("file").collect()]
        if new:
            self._add(normalize_commits(read_commits(self.spark, *new)), self._parts(version), files)
        return bool(new)

    def replace(self, export: DataFrame, files: DataFrame | None = None) -> bool:
        """Brings the table in line with a full export, whose history may have been
        rewritten.  Only months that differ are written.  False if none does."""
        files = self.spark.createDataFrame([], FILES) if files is None else files
        rows, parts = normalize_commits(export), self._parts(self.version())
        if self.version() is None:
            self._add(rows, parts, files)
            return True
        held: dict = {}
        for month, _, count, hashes in parts:
            before = held.get(month, (0, 0))
            held[month] = (before[0] + count, before[1] + hashes)
        now = {r.commit_month: (r.num_rows, r.hashes) for r in _by_month(rows).collect()}
        changed = [m for m in {*held, *now} if held.get(m) != now.get(m)]
        if changed:
            self._add(rows.where(_in_months(changed)), {p for p in parts if p[0] not in changed}, files)
        return bool(changed)

    def sync(self, export: DataFrame) -> DataFrame:
        """``replace``, and what it changed, as ``changes`` tells it."""
        before = self.version()
        self.replace(export)
        return self.changes(before, self.version())

    def changed_months(self, before: str | None, after: str | None) -> list[date | None]:
        """Months whose rows may differ between two versions."""
        return list({month for month, *_ in self._parts(before) ^ self._parts(after)})

    def changes(self, before: str | None, after: str | None) -> DataFrame:
        """(commit_month, num_added, num_removed) between two versions, for months
        with either.  Copies of a row count; parts in both versions are not read."""
        old, new = self._parts(before), self._parts(after)
        sides = [self._read_parts(p).withColumn("change", F.lit(n)) for p, n in ((new - old, 1), (old - new, -1))]
        net = sides[0].unionByName(sides[1]).groupBy("commit_month", *RAW).agg(F.sum("change").alias("net"))
        counts = net.where("net != 0").groupBy("commit_month").agg(
            F.sum(F.greatest("net", F.lit(0))).alias("num_added"), F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("num_removed")
        )
        return counts.orderBy("commit_month")
