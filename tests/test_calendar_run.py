"""The stored commit table and the scheduled run over all sprints."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from sprintlens.operators import calendar as cal
from sprintlens.params import Scope, Sprint
from sprintlens.plans import calendar_run, jobs, runs
from sprintlens.plans.inputs import STORED_COMMITS
from sprintlens.plans.ingest import ingest_commits, IngestPaths, read_normalized
from sprintlens.plans.sprint import SprintAnalysis
from sprintlens.sources.commit_table import CommitTable
from sprintlens.sources.tables import (
    COMMITS_SCHEMA,
    EXCLUDED_AUTHORS_SCHEMA,
    REPO_PATTERNS_SCHEMA,
    SPRINTS_SCHEMA,
    read_commits,
    table_path,
)

# Made-up commits: bruno is absent from the first sprint until a late arrival clears him.
COMMITS = [
    ("a-INTERNO", "ana", "2025-01-03T10:00:00Z", "m1"),
    ("a-INTERNO", "ana", "2025-01-03T10:00:00Z", "m1"),
    ("a-INTERNO", "bruno", "2025-01-20T10:00:00Z", "m2"),
    ("a-INTERNO", "carla", "2025-02-03T10:00:00Z", None),
    ("b-PUBLICO", "davi", "2025-01-04 10:00:00", "m3"),
    ("b-PUBLICO", "davi", "no date", "m4"),
    (None, None, None, None),
]
LATE = [
    ("b-PUBLICO", "bruno", "2025-01-05T10:00:00Z", "arrived late"),
    ("b-PUBLICO", "davi", "2025-02-20T10:00:00Z", "m5"),
]
CALENDAR = [
    (1, "one", date(2025, 1, 1), date(2025, 1, 10), "04:59:59", None),
    (2, "two", date(2025, 2, 1), date(2025, 2, 10), "04:59:59", None),
    (3, "reversed", date(2025, 3, 10), date(2025, 3, 1), "04:59:59", None),
    (4, "to come", date(2026, 1, 1), date(2026, 1, 10), "04:59:59", None),
]
SCOPE = Scope()


@pytest.fixture
def sprints(spark):
    return spark.createDataFrame(CALENDAR, SPRINTS_SCHEMA)


def _write(spark, rows, path):
    spark.createDataFrame(rows, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _ingested(spark, raw, scratch, name):
    paths = IngestPaths(f"{scratch}/{name}", f"{scratch}/{name}-bad")
    ingest_commits(raw, paths)
    return _rows(read_normalized(spark, paths.table))


def test_table_takes_in_each_row_once(spark, scratch):
    raw, table = f"{scratch}/raw", CommitTable(spark, f"{scratch}/table")
    for rows in (COMMITS, LATE):
        _write(spark, rows, raw)
        assert table.update(raw) and not table.update(raw)
        assert _rows(table.read()) == _ingested(spark, read_commits(spark, raw), scratch, f"n{len(rows)}")
    assert _rows(table.quarantine()) == [("b-PUBLICO", "davi", "no date", "m4")]


def test_table_follows_a_rewritten_export(spark, scratch):
    table = CommitTable(spark, f"{scratch}/table")
    assert table.replace(spark.createDataFrame(COMMITS, COMMITS_SCHEMA))
    before = table.version()
    assert table.sync(spark.createDataFrame(COMMITS, COMMITS_SCHEMA)).isEmpty()
    export = spark.createDataFrame([*COMMITS[1:4], *COMMITS[5:], COMMITS[5], *LATE], COMMITS_SCHEMA)
    changes = table.sync(export)
    assert _rows(table.read()) == _ingested(spark, export, scratch, "whole")
    assert _rows(changes) == [
        (None, 1, 0), (date(2025, 1, 1), 1, 2), (date(2025, 2, 1), 1, 0)
    ]
    # The old version can still be read, and the same export changes nothing.
    assert table.read(before).count() == len(COMMITS)
    assert not table.replace(export) and table.changes(table.version(), table.version()).isEmpty()
    # Raw files after an export of unknown origin replace it instead of doubling it.
    _write(spark, COMMITS, f"{scratch}/raw")
    assert table.update(f"{scratch}/raw") and table.read().count() == len(COMMITS)


def test_unfinished_loads_are_ignored(spark, scratch):
    raw, table = f"{scratch}/raw", CommitTable(spark, f"{scratch}/table")
    _write(spark, COMMITS, raw)
    table.update(raw)
    # A version without Spark's closing mark, as a stopped run leaves it.
    os.makedirs(f"{scratch}/table/versions/00000002-stopped")
    _write(spark, LATE, raw)
    assert table.read().count() == len(COMMITS) and table.update(raw)
    assert table.read().count() == len(COMMITS) + len(LATE)


def _check_reports(spark, raw, out, counts, checked):
    for sprint_id, _, start, end, cutoff, zone in (CALENDAR[i] for i in checked):
        single = runs.report_frames(SprintAnalysis(read_commits(spark, raw), Sprint.from_calendar(start, end, cutoff, zone), SCOPE))
        for name, report in single.items():
            got = calendar_run.read_report(spark, out, name, sprint_id)
            assert got.columns == report.columns
            assert _rows(got) == _rows(report), (sprint_id, name)
            assert counts[sprint_id, name] == report.count()


def test_late_batch_gives_what_a_single_run_would(spark, scratch, sprints):
    raw, out = f"{scratch}/raw", f"{scratch}/reports"
    table = CommitTable(spark, f"{scratch}/table")
    _write(spark, COMMITS, raw)
    table.update(raw)
    first = calendar_run.run_calendar_reports(table, sprints, SCOPE, out).collect()
    assert len(first) == 3 * 10
    _check_reports(spark, raw, out, {(r.sprint_id, r.report_name): r.num_rows for r in first}, (0, 3))
    done = calendar_run.versions(spark, f"{out}/versions")
    assert calendar_run.run_calendar_reports(table, sprints, SCOPE, out).collect() == first
    assert calendar_run.versions(spark, f"{out}/versions") == done
    assert calendar_run.absence_corrections(spark, out).isEmpty()

    _write(spark, LATE, raw)
    table.update(raw)
    second = calendar_run.run_calendar_reports(table, sprints, SCOPE, out).collect()
    _check_reports(spark, raw, out, {(r.sprint_id, r.report_name): r.num_rows for r in second}, (0, 1))
    assert _rows(calendar_run.absence_corrections(spark, out)) == [(1, "bruno", "withdrawn"), (2, "davi", "added")]
    # The sprint to come was not touched, except for lists that look at all dates.
    runs_of = {r.report_name: r.run for r in calendar_run._entries(spark, out, calendar_run._latest(spark, out)).where("sprint_id = 4").collect()}
    assert {n for n, run in runs_of.items() if run != done[0]} == set(calendar_run.ANY_DATE_REPORTS)

    # Another scope and a shorter calendar renew what they concern.
    fewer = calendar_run.run_calendar_reports(table, sprints.where("sprint_id != 2"), Scope(("%PUBLICO%",)), out)
    assert {r.sprint_id for r in fewer.collect()} == {1, 4}
    assert calendar_run.read_report(spark, out, "top_repos", 1).select(F.first("repo_name")).first()[0] == "b-PUBLICO"
    assert calendar_run.absence_corrections(spark, out).isEmpty()


def test_jobs_read_the_stored_table_that_the_session_names(spark, scratch, sprints):
    _write(spark, COMMITS + LATE, table_path(scratch, "commits"))
    sprints.write.parquet(table_path(scratch, "sprints"))
    spark.createDataFrame([(p,) for p in SCOPE.repo_patterns], REPO_PATTERNS_SCHEMA).write.parquet(table_path(scratch, "repo_patterns"))
    spark.createDataFrame([("Org Bot",)], EXCLUDED_AUTHORS_SCHEMA).write.parquet(table_path(scratch, "excluded_authors"))
    sprint = Sprint.from_calendar(*CALENDAR[0][2:])
    reports = {
        "latest": lambda: jobs.latest_commit_per_repo(spark, scratch, sprint),
        "absent": lambda: jobs.absent_authors(spark, scratch, sprint),
        "rosters": lambda: jobs.all_repo_rosters(spark, scratch),
        "summary": lambda: jobs.all_sprints_summary(spark, scratch),
        "totals": lambda: jobs.sprint_report(spark, scratch, sprint),
    }
    from_text = {name: _rows(report()) for name, report in reports.items()}
    spark.conf.set(STORED_COMMITS, "parsed")
    try:
        # Before its first load, the raw commits still count.
        assert _rows(reports["latest"]()) == from_text["latest"]
        CommitTable(spark, f"{scratch}/parsed").update(table_path(scratch, "commits"))
        assert {name: _rows(report()) for name, report in reports.items()} == from_text
        read = reports["latest"]().inputFiles()
        assert read and all("/parsed/" in f for f in read)
    finally:
        spark.conf.unset(STORED_COMMITS)


def test_a_run_works_out_absences_once(spark, scratch, sprints, monkeypatch):
    table = CommitTable(spark, f"{scratch}/table")
    table.replace(spark.createDataFrame(COMMITS, COMMITS_SCHEMA))
    calls, chunks = [], cal.per_calendar_chunk
    monkeypatch.setattr(cal, "per_calendar_chunk", lambda *a: calls.append(1) or chunks(*a))
    calendar_run.run_calendar_reports(table, sprints, SCOPE, f"{scratch}/reports")
    assert len(calls) == 1
