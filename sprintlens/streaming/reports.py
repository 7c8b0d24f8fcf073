"""Sprint reports maintained while commits arrive as a stream.

Commit files are read with the streaming file source in file order.  Rows
arrive out of commit-time order (some weeks late), so nothing is dropped by
a watermark: a late-arriving active commit can still clear an absent author,
and a late on-time commit can still become a repository's latest.

Each report is a small set of tables written by streaming queries, each
with its own checkpoint, and a view that reads them:

* ``on_time_counts``  streaming count per repository (state store, update
  mode); every micro-batch's changed counts are written to
  ``<out>/on_time_counts/batch_id=N``.  The view takes each repository's row
  from its latest batch.
* ``author_status``   streaming aggregate per author: whether any active
  row arrived and how many rows at or after the deadline, same log layout.
* ``latest_candidates`` each micro-batch reduced to its rows at the
  per-repository maximum (ties kept).  The global maximum of a repository
  is the maximum over these, and every batch holding it contributed all of
  its rows at that instant, so the view is one more group-wise maximum.
* ``after_rows``      scoped rows at or after the deadline, appended by the
  exactly-once file sink.  Late commits are these rows of authors whose
  latest status is absent, so rows of an author cleared later drop out.

Log writes overwrite their ``batch_id`` folder, so replaying a batch after
a restart rewrites identical output: together with the source checkpoint
this gives exactly-once results.

After every ``snapshot_batches`` batches, what a log says by then is published
as a snapshot.  Views and the next snapshot read the last one and the batches
after it, so their cost follows the number of keys, not the age of the stream.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sprintlens.operators import scope as sc
from sprintlens.operators.latest import rows_at_group_max
from sprintlens.operators.normalize import with_commit_time
from sprintlens.operators.ordering import sort_output
from sprintlens.params import DEFAULT_SCOPE, DEFAULT_SPRINT, Scope, Sprint
from sprintlens.sources.sinks import path_exists
from sprintlens.sources.versions import publish, read_version, versions
from sprintlens.streaming.ingest import read_commit_stream

COMMIT_COLUMNS = ("repo_name", "author", "commit_date", "message")
REPORTS = ("on_time_counts", "author_status", "latest_candidates", "after_rows")
# Columns of each log, its key, and the column whose greatest value is valid for a key.
LOGS = {
    "on_time_counts": ("repo_name string, num_commits long", "repo_name", "batch_id"),
    "author_status": ("author string, active boolean, after_commits long", "author", "batch_id"),
    "latest_candidates": (
        "repo_name string, author string, commit_date timestamp, message string", "repo_name", "commit_date"
    ),
}


def _rows_at_repo_max(batch: DataFrame) -> DataFrame:
    return rows_at_group_max(batch, ["repo_name"], "commit_date")


class LiveSprintReports:
    """Streaming queries and views for one sprint and scope."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        out_dir: str,
        sprint: Sprint = DEFAULT_SPRINT,
        scope: Scope = DEFAULT_SCOPE,
        file_glob: str = "*.parquet",
        max_files_per_trigger: int | None = None,
        snapshot_batches: int = 20,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.out_dir = out_dir
        self.sprint = sprint
        self.scope = scope
        self.file_glob = file_glob
        self.max_files_per_trigger = max_files_per_trigger
        self.snapshot_batches = snapshot_batches

    def _path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def _checkpoint(self, name: str) -> str:
        return os.path.join(self.out_dir, "_checkpoints", name)

    def _scoped_stream(self) -> DataFrame:
        raw = read_commit_stream(self.spark, self.source_dir, self.file_glob, self.max_files_per_trigger)
        rows = sc.scoped(with_commit_time(raw), self.scope)
        return rows.select(*COMMIT_COLUMNS).where(F.col("commit_date").isNotNull())

    def _snapshots(self, name: str) -> str:
        return os.path.join(self.out_dir, "_snapshots", name)

    def _log_writer(self, name: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        def write(batch: DataFrame, batch_id: int) -> None:
            rows = transform(batch) if transform else batch
            rows.write.mode("overwrite").parquet(os.path.join(self._path(name), f"batch_id={batch_id}"))
            if (batch_id + 1) % self.snapshot_batches == 0:
                # A replayed batch publishes the same rows once more under a new name.
                publish(self._current(name), self._snapshots(name), f"{batch_id:012d}-{uuid.uuid4().hex}")

        return write

    # ---- streaming queries -------------------------------------------------
    def _start_one(self, name: str, trigger: dict) -> StreamingQuery:
        rows = self._scoped_stream()
        s, e = F.lit(self.sprint.start), F.lit(self.sprint.deadline)
        t = F.col("commit_date")
        if name == "on_time_counts":
            agg = sc.on_time(rows, self.sprint).groupBy("repo_name").agg(F.count(F.lit(1)).alias("num_commits"))
            writer = agg.writeStream.outputMode("update").foreachBatch(self._log_writer(name))
        elif name == "author_status":
            agg = sc.since_start(rows, self.sprint).groupBy("author").agg(
                F.bool_or((t >= s) & (t < e)).alias("active"),
                F.count(F.when(t >= e, 1)).alias("after_commits"),
            )
            writer = agg.writeStream.outputMode("update").foreachBatch(self._log_writer(name))
        elif name == "latest_candidates":
            writer = sc.on_time(rows, self.sprint).writeStream.foreachBatch(
                self._log_writer(name, _rows_at_repo_max)
            )
        elif name == "after_rows":
            writer = (
                sc.after_deadline(rows, self.sprint)
                .writeStream.format("parquet")
                .option("path", self._path(name))
            )
        else:
            raise ValueError(f"unknown live report table {name!r}")
        return writer.option("checkpointLocation", self._checkpoint(name)).trigger(**trigger).start()

    def start(self, names=REPORTS, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the continuous queries; the caller owns and stops them."""
        return [self._start_one(n, {"processingTime": interval}) for n in names]

    def run_available(self, names=REPORTS) -> None:
        """Process every file that has arrived, then stop (resumable)."""
        for name in names:
            self._start_one(name, {"availableNow": True}).awaitTermination()

    # ---- views -------------------------------------------------------------
    def _newer_batches(self, name: str, since: int) -> list[str]:
        """Folders of the batches after ``since``, from one listing."""
        if not path_exists(self.spark, self._path(name)):
            return []
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path(name))
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = (f.getPath().getName() for f in found)
        return [os.path.join(self._path(name), n) for n in names if n.startswith("batch_id=") and int(n[9:]) > since]

    def _current(self, name: str) -> DataFrame:
        """The valid rows of a log, each with its ``batch_id``."""
        columns, key, order = LOGS[name]
        schema = columns + ", batch_id long"
        last = (versions(self.spark, self._snapshots(name)) or [None])[-1]
        rows = read_version(self.spark, self._snapshots(name), last, schema)
        if newer := self._newer_batches(name, int(last.split("-")[0]) if last else -1):
            log = self.spark.read.schema(schema).option("basePath", self._path(name)).parquet(*newer)
            rows = rows.unionByName(log) if last else log
        return rows_at_group_max(rows, [key], order)

    def on_time_counts(self) -> DataFrame:
        counts = self._current("on_time_counts").drop("batch_id")
        return counts.orderBy(F.col("num_commits").desc(), "repo_name")

    def _absent(self) -> DataFrame:
        status = self._current("author_status")
        return status.where(~F.col("active") & (F.col("after_commits") > 0)).select("author")

    def absent_authors(self) -> DataFrame:
        return self._absent().orderBy("author")

    def _late(self) -> DataFrame:
        schema = "repo_name string, author string, commit_date timestamp, message string"
        path = self._path("after_rows")
        if path_exists(self.spark, path):
            after = self.spark.read.schema(schema).parquet(path)
        else:
            after = self.spark.createDataFrame([], schema)
        return after.join(self._absent(), "author", "left_semi").select("author", "repo_name", "commit_date", "message")

    def late_commits(self) -> DataFrame:
        return sort_output(self._late(), F.col("commit_date").desc(), "author", "repo_name", "message")

    def latest_commits(self) -> DataFrame:
        return self._current("latest_candidates").select(*COMMIT_COLUMNS).orderBy("repo_name", "commit_date", "author", "message")

    def sprint_summary(self) -> DataFrame:
        kind = F.col("kind")
        tagged = (
            self._current("latest_candidates").select(F.lit(0).alias("kind"))
            .unionByName(self._absent().select(F.lit(1).alias("kind")))
            .unionByName(self._late().select("repo_name").distinct().select(F.lit(2).alias("kind")))
        )
        return tagged.agg(
            F.count(F.when(kind == 0, 1)).alias("num_latest_commits"),
            F.count(F.when(kind == 1, 1)).alias("num_absent_authors"),
            F.count(F.when(kind == 2, 1)).alias("num_late_repos"),
        )
