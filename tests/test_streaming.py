import os

import pytest
from pyspark.sql import functions as F

from sprintlens.plans.inputs import load_inputs
from sprintlens.plans.sprint import SprintAnalysis
from sprintlens.sources.tables import read_table
from sprintlens.streaming import ingest as stream_ingest
from sprintlens.streaming.reports import LiveSprintReports


def bag(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def arrive(spark, raw, folder, parts=3):
    """Yield after each third of ``raw`` has been appended to ``folder`` as
    new files, in table order."""
    indexed = raw.coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    n = indexed.count()
    bounds = [round(n * k / parts) for k in range(parts + 1)]
    for lo, hi in zip(bounds, bounds[1:]):
        chunk = indexed.where((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i")
        chunk.write.mode("append").parquet(folder)
        yield


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return load_inputs(spark, os.path.join(data_root, "odd"))


def test_live_reports_survive_restarts(spark, data_root, odd, tmp_path):
    raw = read_table(spark, os.path.join(data_root, "odd"), "commits")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for _ in arrive(spark, raw, src):
        # A new object per arrival: each run resumes from the checkpoints.
        LiveSprintReports(spark, src, out, scope=odd.scope, snapshot_batches=2).run_available()
    live = LiveSprintReports(spark, src, out, scope=odd.scope, snapshot_batches=2)
    # Running again with nothing new must not change anything.
    live.run_available()
    batch = SprintAnalysis(odd.commits, scope=odd.scope)
    assert bag(live.on_time_counts()) == bag(batch.repo_commit_counts())
    assert bag(live.absent_authors()) == bag(batch.absent_authors())
    assert bag(live.late_commits()) == bag(batch.late_commits())
    assert bag(live.latest_commits()) == bag(batch.latest_commit_per_repo())
    assert bag(live.sprint_summary()) == bag(batch.sprint_summary())
    # Two batches are in the snapshot, so only the third is read from the log.
    files = live.on_time_counts().inputFiles()
    assert {part for f in files for part in f.split("/") if part.startswith("batch_id=")} == {"batch_id=2"}


def test_incremental_load_is_exactly_once(spark, data_root, tmp_path):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "commits")
    src = str(tmp_path / "src")
    paths = stream_ingest.StreamPaths(str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"))
    for _ in arrive(spark, raw, src):
        table = stream_ingest.run_incremental_load(spark, src, paths)
    table = stream_ingest.run_incremental_load(spark, src, paths)
    assert table.count() == raw.count()
    assert bag(table.select("repo_name", "author", "date", "message")) == bag(raw)
    bad = spark.read.parquet(paths.quarantine)
    assert bad.count() == table.where(F.col("date").isNotNull() & F.col("commit_date").isNull()).count()
    assert table.schema["commit_month"].dataType.simpleString() == "date"
