import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from golden import golden
from sprintlens.params import Sprint
from sprintlens.plans import ingest, jobs, runs
from sprintlens.plans.inputs import load_inputs
from sprintlens.plans.sprint import SprintAnalysis


def test_report_export_round_trip(spark, tmp_path):
    commits = golden(spark, dirty=True)
    sprint = Sprint(datetime(2025, 3, 5), datetime(2025, 3, 15, 4, 59, 59))
    out = str(tmp_path / "reports")
    manifest = {r.report_name: r.num_rows for r in runs.report_export(commits, sprint, runs.DEFAULT_SCOPE, out).collect()}
    a = SprintAnalysis(commits, sprint)
    assert manifest["latest_commit_per_repo"] == 5 and manifest["sprint_summary"] == 1
    back = spark.read.parquet(os.path.join(out, "repo_rosters"))
    # Parquet stores every column as nullable; names and types must survive.
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in a.repo_rosters().schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, a.repo_rosters().collect()))
    # Rerunning replaces the output instead of appending to it.
    runs.report_export(commits, sprint, runs.DEFAULT_SCOPE, out).collect()
    assert spark.read.parquet(os.path.join(out, "late_commits")).count() == 3


def test_empty_reports_are_typed(spark, tmp_path):
    empty = golden(spark).limit(0)
    out = str(tmp_path / "empty")
    totals = runs.sprint_report(empty, Sprint(datetime(2025, 3, 5), datetime(2025, 3, 15)), runs.DEFAULT_SCOPE, out)
    assert tuple(totals.collect()[0]) == (0, 0, 0)
    late = spark.read.parquet(os.path.join(out, "late_commits"))
    assert late.count() == 0 and late.columns == ["author", "repo_name", "commit_date", "message"]


def test_reversed_sprint_is_rejected():
    with pytest.raises(ValueError):
        Sprint(datetime(2025, 3, 15), datetime(2025, 3, 5))


def test_sprint_report_by_id(spark, data_root, tmp_path):
    tables = load_inputs(spark, os.path.join(data_root, "sf0.001"))
    row = runs.sprint_report_by_id(tables.commits, tables.sprints, 115, tables.scope, str(tmp_path / "a")).collect()[0]
    expected = SprintAnalysis(tables.commits, Sprint(datetime(2025, 3, 5), datetime(2025, 3, 15, 4, 59, 59)), tables.scope)
    assert tuple(row)[1:] == tuple(expected.sprint_summary().collect()[0])
    for bad in (201, 999):
        with pytest.raises(ValueError):
            runs.sprint_report_by_id(tables.commits, tables.sprints, bad, tables.scope, str(tmp_path / "b"))
        assert not os.path.exists(tmp_path / "b")


def test_batch_ingest(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    paths = ingest.IngestPaths(str(tmp_path / "t"), str(tmp_path / "q"))
    table = ingest.ingest_path(spark, os.path.join(base, "commits.parquet"), paths)
    raw = spark.read.parquet(os.path.join(base, "commits.parquet"))
    assert table.count() == raw.count()
    assert table.columns == ["repo_name", "author", "date", "message", "commit_date", "commit_month"]
    months = table.where(F.col("commit_date").isNotNull()).where(
        F.trunc(F.to_date("commit_date"), "month") != F.col("commit_month")
    )
    assert months.count() == 0
    bad = spark.read.parquet(paths.quarantine)
    assert bad.count() == table.where(F.col("date").isNotNull() & F.col("commit_date").isNull()).count() > 0
    with pytest.raises(Exception):
        ingest.ingest_path(spark, os.path.join(base, "commits.parquet"), ingest.IngestPaths(str(tmp_path / "s"), str(tmp_path / "sq")), strict=True)


def test_jobs_write_where_the_caller_says(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = jobs.report_export(spark, folder, out_dir=f"{scratch}/reports").collect()
    assert jobs.report_export(spark, folder, out_dir=f"{scratch}/reports").collect() == first
    rows = spark.read.parquet(f"{folder}/commits.parquet").count()
    for _ in range(2):
        jobs.commits_incremental_load(spark, folder, out_dir=f"{scratch}/table")
    written = [spark.read.parquet(f"{scratch}/table/{t}").count() for t in ("commits", "quarantine")]
    assert written[0] == rows and written[1] < rows

    jobs.late_report(spark, folder, out_dir=f"{scratch}/late")
    late = spark.read.parquet(f"{scratch}/late/late_repo_count").first().num_late_repos
    assert late == spark.read.parquet(f"{scratch}/late/repo_rosters").count() == jobs.late_repos(spark, folder).count()
    jobs.on_time_report(spark, folder, out_dir=f"{scratch}/on-time")
    assert spark.read.parquet(f"{scratch}/on-time/top_repos").collect() == jobs.top_repos(spark, folder).collect()
