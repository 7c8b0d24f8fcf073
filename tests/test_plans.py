"""Plan shapes the reports rely on at scale."""

import os
import re

import pytest

from sprintlens.plans import jobs
from sprintlens.plans.calendar import CalendarAnalysis
from sprintlens.plans.inputs import load_inputs
from sprintlens.plans.sprint import SprintAnalysis


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_inputs(spark, os.path.join(data_root, "sf0.001"))


def test_latest_commit_limits_each_group_before_the_shuffle(tables):
    p = plan(SprintAnalysis(tables.commits, scope=tables.scope).latest_commit_per_repo())
    partial = p.index("WindowGroupLimit")
    assert "Partial" in p and "Final" in p
    # The partial limit sits below (after, in the text) the hash exchange.
    assert p.index("Exchange hashpartitioning(repo_name") < p.rindex("Partial")
    assert partial >= 0


def test_scope_filters_reach_the_scan(tables):
    p = plan(SprintAnalysis(tables.commits, scope=tables.scope).top_repos())
    assert "PushedFilters: [IsNotNull(author), Not(In(author" in p
    assert "ReadSchema: struct<repo_name:string,author:string,date:string>" in p


def test_commit_time_is_parsed_once_per_scan(tables):
    a = SprintAnalysis(tables.commits, scope=tables.scope)
    p = plan(a.on_time_commits())
    assert p.count("Generate inline") == 1
    # The window test reads the generated column instead of re-parsing.
    window_filter = [line for line in p.splitlines() if "Filter" in line and "commit_date" in line]
    assert window_filter and all("RLIKE" not in line for line in window_filter)


def test_date_free_reports_do_not_parse(tables):
    a = SprintAnalysis(tables.commits, scope=tables.scope)
    for df in (a.repo_author_pairs(), a.all_repo_rosters(), a.scoped_commits()):
        assert "Generate" not in plan(df)


def test_core_reports_stay_in_the_jvm(tables):
    a = SprintAnalysis(tables.commits, scope=tables.scope)
    c = CalendarAnalysis(tables.commits, tables.sprints, tables.scope)
    for df in (a.latest_commit_per_repo(), a.late_commits(), a.repo_rosters(), a.sprint_summary(),
               c.late_commits_by_sprint(), c.all_sprints_summary(), c.top_repos_by_sprint()):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
        assert "CartesianProduct" not in p


def test_sprint_windows_join_on_the_day(tables):
    c = CalendarAnalysis(tables.commits, tables.sprints, tables.scope)
    p = plan(c.on_time_by_sprint())
    assert "BroadcastHashJoin [day" in p or "SortMergeJoin [day" in p
    assert "BroadcastNestedLoopJoin" not in p


def test_reports_on_the_normalised_table_prune_months(spark, data_root, tmp_path):
    from sprintlens.plans import ingest

    paths = ingest.IngestPaths(str(tmp_path / "t"), str(tmp_path / "q"))
    table = ingest.ingest_path(spark, os.path.join(data_root, "sf0.001", "commits.parquet"), paths)
    tables = load_inputs(spark, os.path.join(data_root, "sf0.001"))
    on_table = SprintAnalysis(table, scope=tables.scope)
    p = plan(on_table.on_time_commits())
    assert re.search(r"PartitionFilters: \[isnotnull\(commit_month#\d+\), \(commit_month#\d+ >= 2025-03-01\)", p)
    assert "Generate" not in p
    assert re.search(r"PushedFilters: \[IsNotNull\(commit_date\), IsNotNull\(author\), Not\(In\(author", p)
    on_raw = SprintAnalysis(tables.commits, scope=tables.scope)
    for name in ("latest_commit_per_repo", "late_commits", "repo_rosters", "sprint_summary"):
        a = sorted(map(tuple, getattr(on_table, name)().collect()))
        b = sorted(map(tuple, getattr(on_raw, name)().collect()))
        assert a == b, name


def test_hot_repositories_are_found_without_one_task_for_all(spark, data_root):
    hot = jobs.approx_top_repos(spark, os.path.join(data_root, "sf0.001"))
    assert "Window" not in plan(hot)
    counts = {r.repo_name: r.num_commits for r in jobs.repo_commit_counts(spark, os.path.join(data_root, "sf0.001")).collect()}
    want = {name: n for name, n in counts.items() if n >= 0.0075 * sum(counts.values())}
    assert {r.repo_name: r.approx_commits for r in hot.collect()} == want
    # After the run, the plan shows that the commits were read once.
    assert "ReusedExchange" in plan(hot)
