"""Hand-written cases: absence risk, returns after an absence, silent teams,
old files, safe ingest and sprint bounds outside UTC."""

import os
import time
from datetime import date, datetime

import pytest

from sprintlens.operators.calendar import next_sprints
from sprintlens.params import Scope
from sprintlens.plans import ingest
from sprintlens.plans.calendar import CalendarAnalysis
from sprintlens.plans.risk import absence_risk_scores
from sprintlens.plans.runs import sprint_from_calendar
from sprintlens.sources.tables import COMMITS_SCHEMA, SPRINTS_SCHEMA
from sprintlens.streaming.ingest import StreamPaths, run_incremental_load

SCOPE = Scope(("%INTERNO%",), ())


def _sprints(spark, n):
    """Made-up ten-day sprints, one each month of 2025."""
    rows = [(i, f"s{i}", date(2025, i, 1), date(2025, i, 10), "12:00:00", None) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, SPRINTS_SCHEMA)


def _commits(spark, rows):
    return spark.createDataFrame([(r, a, d, "made-up message") for r, a, d in rows], COMMITS_SCHEMA)


def test_risk_counts_from_the_first_commit_and_counts_silence(spark):
    months = {"newcomer": (6, 7, 8), "dropout": (1, 2, 3), "steady": range(1, 9)}
    rows = [("x-INTERNO", who, f"2025-{m:02d}-05 10:00:00") for who, ms in months.items() for m in ms]
    scores = absence_risk_scores(_commits(spark, rows), _sprints(spark, 8), SCOPE).collect()
    assert scores[0].author == "dropout"
    assert {r.author: (r.num_sprints, r.num_absences) for r in scores} == {
        "newcomer": (3, 0),
        "dropout": (8, 5),
        "steady": (8, 0),
    }


def test_returns_and_silent_teams(spark):
    rows = [
        ("a-INTERNO", "ana", "2025-01-10 12:00:00"),  # at the deadline: on time, late, not active
        ("a-INTERNO", "ana", "2025-02-03 08:00:00"),
        ("b-INTERNO", "bo", "2025-01-20 08:00:00"),  # between the sprints: no return
        ("b-INTERNO", "cy", "2025-01-01 00:00:00"),
        ("b-INTERNO", "cy", "not a time"),
    ]
    cal = CalendarAnalysis(_commits(spark, rows), _sprints(spark, 2), SCOPE)
    assert [tuple(r) for r in cal.late_return_by_sprint().collect()] == [(1, 2, 2, 1), (2, None, 0, None)]
    silent = cal.repo_inactivity_by_sprint().selectExpr("sprint_id", "repo_name", "string(last_commit_date)").collect()
    assert [tuple(r) for r in silent] == [(2, "b-INTERNO", "2025-01-20 08:00:00")]


def test_deadline_extensions(spark):
    # Made-up commits after a deadline at noon on the 10th.
    rows = [
        ("a-INTERNO", "ana", "2025-01-10 12:00:00"),  # at the deadline
        ("a-INTERNO", "bo", "2025-01-10 14:00:00"),  # exactly at the deadline two hours later
        ("b-INTERNO", "bo", "2025-01-20 08:00:00"),
        ("c-INTERNO", "cy", "2025-01-10 13:59:59"),
        ("c-INTERNO", "di", "2025-03-01 00:00:00"),
        ("d-INTERNO", "ed", "2025-01-05 00:00:00"),  # on time
        ("d-INTERNO", "ed", "2025-01-12 00:00:00"),
    ]
    cal = CalendarAnalysis(_commits(spark, rows), _sprints(spark, 1), SCOPE)
    got = [tuple(r)[1:] for r in cal.deadline_extension_effects([5, 0, 1, 2, 2]).collect()]
    assert got == [(0, 4, 3), (1, 3, 3), (2, 2, 3), (5, 1, 1)]
    assert [tuple(r)[2:] for r in cal.all_sprints_summary().collect()] == [got[0][1:]]
    for hours in ([], [-1, 3]):
        with pytest.raises(ValueError):
            cal.deadline_extension_effects(hours)


def test_next_sprints_skip_the_sprint_itself(spark):
    # Made-up sprints; the first two last no time at all.
    day = [datetime(2025, 1, d) for d in range(1, 5)]
    valid = [(1, day[0], day[0]), (2, day[0], day[0]), (3, day[0], day[1]), (5, day[2], day[3]), (4, day[2], day[2])]
    found = next_sprints(spark.createDataFrame(valid, "sprint_id long, start_ts timestamp, deadline_ts timestamp"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2), (2, 1), (3, 4), (4, 5), (5, None)]


def test_old_files_are_loaded(spark, tmp_path):
    source, paths = tmp_path / "in", StreamPaths(*(str(tmp_path / n) for n in ("t", "q", "c")))
    _commits(spark, [("a", "ana", "2025-01-10 12:00:00")]).coalesce(1).write.parquet(str(source))
    assert run_incremental_load(spark, str(source), paths).count() == 1
    _commits(spark, [("b", "bo", "2025-01-11 12:00:00")]).coalesce(1).write.mode("append").parquet(str(source))
    newest = max(source.glob("part-*"), key=os.path.getmtime)
    os.utime(newest, (time.time() - 30 * 86400,) * 2)
    assert run_incremental_load(spark, str(source), paths).count() == 2


def test_ingest_of_empty_and_undated_tables_and_failed_strict_runs(spark, tmp_path):
    paths = ingest.IngestPaths(str(tmp_path / "t"), str(tmp_path / "q"))
    ingest.ingest_commits(_commits(spark, []), paths)
    assert ingest.read_normalized(spark, paths.table).count() == 0
    ingest.ingest_commits(_commits(spark, [("a", "ana", "soon")]), paths)
    table = ingest.read_normalized(spark, paths.table)
    assert table.count() == 1 and dict(table.dtypes)["commit_month"] == "date"
    with pytest.raises(Exception):
        ingest.ingest_commits(_commits(spark, [("b", "bo", "later")]), paths, strict=True)
    assert [r.author for r in ingest.read_normalized(spark, paths.table).collect()] == ["ana"]


def test_bounds_do_not_depend_on_the_local_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        sprint = sprint_from_calendar(_commits(spark, []), _sprints(spark, 1), 1)
    finally:
        monkeypatch.undo()
        time.tzset()
    assert (sprint.start.isoformat(), sprint.deadline.isoformat()) == ("2025-01-01T00:00:00+00:00", "2025-01-10T12:00:00+00:00")
