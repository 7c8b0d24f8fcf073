import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from golden import golden
from sprintlens.params import Sprint
from sprintlens.plans.calendar import CalendarAnalysis
from sprintlens.plans.inputs import load_inputs
from sprintlens.plans.sprint import SprintAnalysis
from sprintlens.sources.tables import SPRINTS_SCHEMA


def bag(df, drop=("sprint_id",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return load_inputs(spark, os.path.join(data_root, request.param))


def test_bounds(tables):
    cal = CalendarAnalysis(tables.commits, tables.sprints, tables.scope)
    rows = {r.sprint_id: r for r in cal.sprint_bounds().collect()}
    assert rows[115].start_ts == datetime(2025, 3, 5) and rows[115].deadline_ts == datetime(2025, 3, 15, 4, 59, 59)
    assert rows[201].is_valid is False
    assert rows[200].start_ts == datetime(2025, 5, 12, 3, 0, 0)


def test_sprint_115_matches_single_sprint_reports(tables):
    cal = CalendarAnalysis(tables.commits, tables.sprints, tables.scope)
    one = SprintAnalysis(tables.commits, Sprint(datetime(2025, 3, 5), datetime(2025, 3, 15, 4, 59, 59)), tables.scope)
    sel = F.col("sprint_id") == 115
    assert bag(cal.latest_commit_per_repo_by_sprint().where(sel)) == bag(one.latest_commit_per_repo())
    assert bag(cal.absent_authors_by_sprint().where(sel)) == bag(one.absent_authors())
    assert bag(cal.late_commits_by_sprint().where(sel)) == bag(one.late_commits())
    assert bag(cal.top_repos_by_sprint().where(sel).drop("position")) == bag(one.top_repos())
    assert bag(cal.top_authors_by_sprint().where(sel).drop("position")) == bag(one.top_authors())
    assert bag(cal.repo_rosters_by_sprint().where(sel)) == bag(one.repo_rosters())
    summary = cal.all_sprints_summary().where(sel).drop("sprint_id").collect()
    assert [tuple(r) for r in summary] == [tuple(r) for r in one.sprint_summary().collect()]
    activity = cal.author_sprint_activity().where(sel & F.col("is_absent"))
    assert bag(activity.select("author")) == bag(one.absent_authors())


def test_activity_counts_match_brute_force(tables):
    """after_commits per sprint equals a direct count of rows at or after
    each deadline."""
    cal = CalendarAnalysis(tables.commits, tables.sprints, tables.scope)
    valid = cal.valid()
    rows = cal.scoped().where(F.col("commit_date").isNotNull())
    brute = (
        rows.join(valid, F.col("commit_date") >= F.col("deadline_ts"))
        .groupBy("sprint_id", "author").agg(F.count(F.lit(1)).alias("after_commits"))
    )
    got = cal.author_sprint_activity().where(F.col("after_commits") > 0).select("sprint_id", "author", "after_commits")
    assert bag(got, drop=()) == bag(brute, drop=())


def test_invalid_zone_and_cutoff(spark):
    # A made-up calendar with a bad zone and a bad cut-off.
    sprints = spark.createDataFrame(
        [(1, "a", date(2025, 3, 5), date(2025, 3, 15), "04:59:59", "Mars/Base"),
         (2, "b", date(2025, 3, 5), date(2025, 3, 15), "25:00:00", None),
         (3, "c", date(2025, 3, 5), date(2025, 3, 15), "04:59:59", None)],
        SPRINTS_SCHEMA,
    )
    cal = CalendarAnalysis(golden(spark), sprints)
    rows = {r.sprint_id: r for r in cal.sprint_bounds().collect()}
    assert rows[1].start_ts is None and rows[1].is_valid is False
    assert rows[2].deadline_ts is None and rows[2].is_valid is False
    assert rows[3].is_valid is True
    assert [tuple(r) for r in cal.all_sprints_summary().collect()] == [(3, 5, 3, 2)]


def test_active_author_estimates_stay_within_three_percent(tables):
    cal = CalendarAnalysis(tables.commits, tables.sprints, tables.scope)
    exact = {r.sprint_id: r["count"] for r in cal.active_pairs().groupBy("sprint_id").count().collect()}
    for rsd in (None, 0.005):
        for r in cal.approx_active_authors_by_sprint(rsd).collect():
            truth = exact.get(r.sprint_id, 0)
            assert abs(r.approx_active - truth) <= 0.03 * truth
