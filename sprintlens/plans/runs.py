"""Whole analysis runs: validate, compute every report, write, summarise.

A run first writes the scoped commit rows with their parsed time to a work
table in the shared checkpoint folder.  That cuts the lineage back to the
raw text and means the date parse happens once per run, however many
reports read the rows afterwards.  Every report folder is then written, and
the returned frames are read back from what was written.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.functions.timestamps import local_time_text
from sprintlens.operators import scope as sc
from sprintlens.operators.normalize import with_commit_time
from sprintlens.params import DEFAULT_SCOPE, Scope, Sprint
from sprintlens.plans.calendar import CalendarAnalysis
from sprintlens.plans.sprint import SprintAnalysis
from sprintlens.session import remove_work_dir, work_dir
from sprintlens.sources.sinks import manifest, write_report, write_reports

EXPORTED_REPORTS = (
    "latest_commit_per_repo",
    "latest_commit_per_repo_author",
    "top_repos",
    "top_authors",
    "absent_authors",
    "late_commits",
    "late_repos",
    "late_repo_collaborators",
    "repo_rosters",
    "sprint_summary",
)


def materialize_scoped(commits: DataFrame, scope: Scope, path: str) -> DataFrame:
    """Write the scoped rows with ``commit_date`` once and read them back.

    Every report of a run reads only scoped rows (the rosters' kept rows of
    late repositories are scoped, since those repositories are in scope), so
    the work table is all a run needs.
    """
    rows = sc.scoped(with_commit_time(commits), scope).select("repo_name", "author", "commit_date", "message")
    rows.write.mode("overwrite").parquet(path)
    return commits.sparkSession.read.parquet(path)


def _write_all(commits: DataFrame, sprint: Sprint, scope: Scope, out_dir: str, names) -> dict[str, str]:
    """Write the named reports of one sprint from a one-off scoped work table."""
    spark = commits.sparkSession
    scratch = work_dir(spark, "scoped-commits")
    try:
        a = SprintAnalysis(materialize_scoped(commits, scope, scratch), sprint, scope)
        frames = report_frames(a)
        return write_reports({n: frames[n] for n in names}, out_dir)
    finally:
        remove_work_dir(spark, scratch)


def report_frames(a: SprintAnalysis) -> dict[str, DataFrame]:
    return {
        "latest_commit_per_repo": a.latest_commit_per_repo(),
        "latest_commit_per_repo_author": a.latest_commit_per_repo_author(),
        "top_repos": a.top_repos(),
        "top_authors": a.top_authors(),
        "absent_authors": a.absent_authors(),
        "late_commits": a.late_commits(),
        "late_repos": a.late_repos(),
        "late_repo_collaborators": a.late_repo_collaborators(),
        "repo_rosters": a.repo_rosters(),
        "sprint_summary": a.sprint_summary(),
    }


def report_export(commits: DataFrame, sprint: Sprint, scope: Scope, out_dir: str) -> DataFrame:
    """Write every report of the sprint to ``out_dir/<report>``; returns the
    manifest (report_name, num_rows) counted from the written folders."""
    paths = _write_all(commits, sprint, scope, out_dir, EXPORTED_REPORTS)
    return manifest(commits.sparkSession, paths)


def sprint_report(commits: DataFrame, sprint: Sprint, scope: Scope, out_dir: str) -> DataFrame:
    """The whole analysis of one sprint.  Writes each report to its own
    folder (replaced on rerun) and returns the headline totals, counted from
    the written reports so they always agree with them."""
    names = [n for n in EXPORTED_REPORTS if n != "sprint_summary"]
    paths = _write_all(commits, sprint, scope, out_dir, names)
    spark = commits.sparkSession
    kind = F.col("kind")
    tagged = (
        spark.read.parquet(paths["latest_commit_per_repo"]).select(F.lit(0).alias("kind"))
        .unionByName(spark.read.parquet(paths["absent_authors"]).select(F.lit(1).alias("kind")))
        .unionByName(spark.read.parquet(paths["late_repos"]).select(F.lit(2).alias("kind")))
    )
    totals = tagged.agg(
        F.count(F.when(kind == 0, 1)).alias("num_latest_commits"),
        F.count(F.when(kind == 1, 1)).alias("num_absent_authors"),
        F.count(F.when(kind == 2, 1)).alias("num_late_repos"),
    )
    summary_path = os.path.join(out_dir, "sprint_summary")
    write_report(totals, summary_path)
    return spark.read.parquet(summary_path)


def sprint_from_calendar(commits: DataFrame, sprints: DataFrame, sprint_id: int) -> Sprint:
    """The bounds of one calendar sprint; fails for an unknown or invalid id.
    Only the one matching calendar row reaches the driver."""
    cal = CalendarAnalysis(commits, sprints)
    # Seconds are collected, since timestamps arrive in the driver's own zone.
    bounds = cal.sprint_bounds().where(F.col("sprint_id") == F.lit(sprint_id))
    rows = bounds.select(
        "is_valid", F.unix_seconds("start_ts").alias("start"), F.unix_seconds("deadline_ts").alias("deadline")
    ).limit(2).collect()
    if not rows:
        raise ValueError(f"unknown sprint id {sprint_id}")
    row = rows[0]
    if not row.is_valid:
        raise ValueError(f"sprint {sprint_id} is not valid: its start is after its deadline or its bounds are unusable")
    return Sprint(*(datetime.fromtimestamp(s, timezone.utc) for s in (row.start, row.deadline)))


def sprint_report_by_id(
    commits: DataFrame, sprints: DataFrame, sprint_id: int, scope: Scope, out_dir: str
) -> DataFrame:
    sprint = sprint_from_calendar(commits, sprints, sprint_id)
    totals = sprint_report(commits, sprint, scope, out_dir)
    return totals.select(F.lit(sprint_id).cast("bigint").alias("sprint_id"), "*")


def on_time_report(
    commits: DataFrame, sprint: Sprint, scope: Scope = DEFAULT_SCOPE, out_dir: str | None = None,
    zone: str = "America/Sao_Paulo",
) -> DataFrame:
    """First tab: latest on-time commits with local display times; the
    top-ten repository and author tables are written beside it."""
    a = SprintAnalysis(commits, sprint, scope)
    if out_dir is not None:
        write_reports({"top_repos": a.top_repos(), "top_authors": a.top_authors()}, out_dir)
    return a.latest_commit_per_repo().select(
        "repo_name", "author", "commit_date", local_time_text("commit_date", zone).alias("local_time"), "message"
    )


def late_report(
    commits: DataFrame, sprint: Sprint, scope: Scope = DEFAULT_SCOPE, out_dir: str | None = None,
    zone: str = "America/Sao_Paulo",
) -> DataFrame:
    """Third tab: late commits of absent people with local display times;
    the collaborators, the rosters and the number of late repositories are
    written beside it (typed and empty when nobody was late)."""
    a = SprintAnalysis(commits, sprint, scope)
    if out_dir is not None:
        write_reports(
            {
                "late_repo_collaborators": a.late_repo_collaborators(),
                "repo_rosters": a.repo_rosters(),
                "late_repo_count": a.late_repos().agg(F.count(F.lit(1)).alias("num_late_repos")),
            },
            out_dir,
        )
    return a.late_commits().select(
        "author", "repo_name", "commit_date", local_time_text("commit_date", zone).alias("local_time"), "message"
    )
