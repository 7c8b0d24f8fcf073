"""One function per report over a folder of tables.

Each ``name(spark, base_dir, ...)`` reads ``commits``, ``repo_patterns``
and ``excluded_authors`` (and ``sprints`` where the report spans the
calendar) from ``base_dir`` and returns the report as a lazy DataFrame.
The sprint defaults to 2025-03-05 00:00:00 .. 2025-03-15 04:59:59 UTC.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.operators.components import bipartite_components
from sprintlens.params import DEFAULT_SPRINT, Sprint
from sprintlens.plans.calendar import CalendarAnalysis
from sprintlens.plans.inputs import load_inputs
from sprintlens.plans import calendar_run, delays, ingest, people, quality, risk, runs
from sprintlens.plans.sprint import SprintAnalysis
from sprintlens.session import configure, work_dir
from sprintlens.sources.commit_table import CommitTable
from sprintlens.sources.tables import read_table, table_path
from sprintlens.streaming import ingest as stream_ingest
from sprintlens.streaming.alerts import AbsenceAlerts
from sprintlens.streaming.reports import LiveSprintReports


def analysis(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> SprintAnalysis:
    inputs = load_inputs(spark, base_dir)
    return SprintAnalysis(inputs.commits, sprint, inputs.scope)


def kept_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis(spark, base_dir).kept_commits()


def scoped_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis(spark, base_dir).scoped_commits()


def on_time_commits(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).on_time_commits()


def active_commits(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).active_commits()


def after_deadline_commits(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).after_deadline_commits()


def latest_commit_per_repo(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).latest_commit_per_repo()


def latest_commit_per_repo_author(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).latest_commit_per_repo_author()


def repo_latest_on_time(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).repo_latest_on_time()


def repo_commit_counts(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).repo_commit_counts()


def author_commit_counts(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).author_commit_counts()


def top_repos(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT, k: int = 10) -> DataFrame:
    return analysis(spark, base_dir, sprint).top_repos(k)


def top_authors(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT, k: int = 10) -> DataFrame:
    return analysis(spark, base_dir, sprint).top_authors(k)


def active_authors(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).active_authors()


def absent_authors(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).absent_authors()


def late_commits(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).late_commits()


def late_repos(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).late_repos()


def late_repo_collaborators(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).late_repo_collaborators()


def repo_rosters(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).repo_rosters()


def sprint_summary(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).sprint_summary()


def groupwise_max_join(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).latest_commit_per_repo_by_join()


def anti_join_authors(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).absent_authors_by_anti_join()


def semi_join_authors(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).late_commits_by_semi_join()


def late_commit_delays(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).late_commit_delays()


def absent_author_late_profile(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).absent_author_late_profile()


def absent_author_collaborators(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).absent_author_collaborators()


def repo_author_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis(spark, base_dir).repo_author_pairs()


def all_repo_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis(spark, base_dir).all_repo_rosters()


def repo_authors(spark: SparkSession, base_dir: str, repo_name: str = "plataforma-monorepo-INTERNO") -> DataFrame:
    return analysis(spark, base_dir).repo_authors(repo_name)


def scoped_commit_count(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).scoped_commit_count()


def scoped_repo_count(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    return analysis(spark, base_dir, sprint).scoped_repo_count()


# ---- reports over the whole sprint calendar --------------------------------
def calendar_analysis(spark: SparkSession, base_dir: str) -> CalendarAnalysis:
    inputs = load_inputs(spark, base_dir)
    return CalendarAnalysis(inputs.commits, inputs.sprints, inputs.scope)


def sprint_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).sprint_bounds()


def latest_commit_per_repo_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).latest_commit_per_repo_by_sprint()


def top_repos_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).top_repos_by_sprint()


def top_authors_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).top_authors_by_sprint()


def absent_authors_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).absent_authors_by_sprint()


def late_commits_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).late_commits_by_sprint()


def late_repos_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).late_repos_by_sprint()


def repo_rosters_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).repo_rosters_by_sprint()


def absence_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).absence_counts()


def all_sprints_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).all_sprints_summary()


def repo_sprint_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).repo_sprint_activity()


def author_sprint_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).author_sprint_activity()


def deadline_second_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).deadline_second_commits()


def deadline_rush_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).deadline_rush_by_sprint()


def deadline_countdown_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).deadline_countdown_by_sprint()


def approx_active_authors_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).approx_active_authors_by_sprint()


# ---- people and teams over the calendar ----------------------------------------
def team_contributions_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.team_contributions_by_sprint(calendar_analysis(spark, base_dir))


def dropped_out_authors(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return people.dropped_out_authors(calendar_analysis(spark, base_dir), as_of)


def mistaken_absences_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return people.mistaken_absences_by_sprint(calendar_analysis(spark, base_dir))


def work_sessions_by_author(spark: SparkSession, base_dir: str, max_gap: timedelta = people.MAX_GAP) -> DataFrame:
    inputs = load_inputs(spark, base_dir)
    return people.work_sessions_by_author(inputs.commits, inputs.scope, max_gap)


def late_delay_percentiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary of each sprint's delays in ``out_dir`` and answer from them."""
    path = os.path.join(out_dir or work_dir(spark, "delay-summaries"), "delays")
    delays.write_delay_summaries(calendar_analysis(spark, base_dir), path)
    return delays.late_delay_percentiles(spark, path)


# ---- data quality ------------------------------------------------------------
def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "commits")


def date_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_parse_failures(_raw(spark, base_dir))


def date_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_format_profile(_raw(spark, base_dir))


def duplicate_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_commits(_raw(spark, base_dir))


def scope_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = load_inputs(spark, base_dir)
    return quality.scope_audit(_raw(spark, base_dir), inputs.scope)


def author_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.author_name_variants(_raw(spark, base_dir))


def local_commit_times(spark: SparkSession, base_dir: str, zone: str = "America/Sao_Paulo") -> DataFrame:
    return quality.local_commit_times(_raw(spark, base_dir), zone)


def late_return_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).late_return_by_sprint()


def repo_inactivity_by_sprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).repo_inactivity_by_sprint()


def deadline_extension_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar_analysis(spark, base_dir).deadline_extension_effects()


# ---- ingest and whole runs -----------------------------------------------------
# These write tables to ``out_dir``, where a second run replaces the reports and
# loads only new commit files.  Without it, output goes to a fresh folder under
# the session's shared checkpoint folder (``spark.checkpoint.dir``).
def commits_ingest(spark: SparkSession, base_dir: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    configure(spark)
    out = out_dir or work_dir(spark, "commits-ingest")
    paths = ingest.IngestPaths(os.path.join(out, "commits"), os.path.join(out, "quarantine"))
    return ingest.ingest_path(spark, table_path(base_dir, "commits"), paths, strict)


def _commit_files(base_dir: str) -> str:
    """The commit table as a source of streams, one file or a folder of part
    files.  The braces make it a pattern, which a stream accepts for both."""
    return table_path(base_dir, "{commits}")


def _stream_paths(spark: SparkSession, name: str, out_dir: str | None) -> stream_ingest.StreamPaths:
    out = out_dir or work_dir(spark, name)
    return stream_ingest.StreamPaths(
        os.path.join(out, "commits"), os.path.join(out, "quarantine"), os.path.join(out, "_checkpoint")
    )


def commits_incremental_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the commit files of ``base_dir`` not loaded before (here: all)."""
    configure(spark)
    paths = _stream_paths(spark, "commits-incremental", out_dir)
    return stream_ingest.run_incremental_load(spark, _commit_files(base_dir), paths)


def commits_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the continuous ingest until everything present is consumed."""
    configure(spark)
    paths = _stream_paths(spark, "commits-stream", out_dir)
    queries = stream_ingest.start_stream_ingest(spark, _commit_files(base_dir), paths, interval="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    return stream_ingest.read_table(spark, paths.table)


def report_export(
    spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT, out_dir: str | None = None
) -> DataFrame:
    inputs = load_inputs(spark, base_dir)
    return runs.report_export(inputs.commits, sprint, inputs.scope, out_dir or work_dir(spark, "report-export"))


def sprint_report(
    spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT, out_dir: str | None = None
) -> DataFrame:
    inputs = load_inputs(spark, base_dir)
    return runs.sprint_report(inputs.commits, sprint, inputs.scope, out_dir or work_dir(spark, "sprint-report"))


def sprint_report_by_id(
    spark: SparkSession, base_dir: str, sprint_id: int = 115, out_dir: str | None = None
) -> DataFrame:
    inputs = load_inputs(spark, base_dir)
    return runs.sprint_report_by_id(
        inputs.commits, inputs.sprints, sprint_id, inputs.scope, out_dir or work_dir(spark, "sprint-report")
    )


def calendar_report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored commit table ``<out_dir>/commits`` and every sprint's reports
    in ``<out_dir>/reports`` up to date."""
    inputs = load_inputs(spark, base_dir)
    out = out_dir or work_dir(spark, "calendar-reports")
    table = CommitTable(spark, os.path.join(out, "commits"))
    table.update(table_path(base_dir, "commits"))
    return calendar_run.run_calendar_reports(table, inputs.sprints, inputs.scope, os.path.join(out, "reports"))


def on_time_report(
    spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT, out_dir: str | None = None
) -> DataFrame:
    inputs = load_inputs(spark, base_dir)
    return runs.on_time_report(inputs.commits, sprint, inputs.scope, out_dir or work_dir(spark, "on-time-report"))


def late_report(
    spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT, out_dir: str | None = None
) -> DataFrame:
    inputs = load_inputs(spark, base_dir)
    return runs.late_report(inputs.commits, sprint, inputs.scope, out_dir or work_dir(spark, "late-report"))


# ---- live reports over a commit stream ---------------------------------------
def _live(spark: SparkSession, base_dir: str, names: tuple[str, ...], out_dir: str | None) -> LiveSprintReports:
    """Stream the commit files of ``base_dir`` through the live report
    queries until everything present is consumed.  With the same ``out_dir`` a
    later run reads only new files."""
    inputs = load_inputs(spark, base_dir)
    live = LiveSprintReports(spark, _commit_files(base_dir), out_dir or work_dir(spark, "live-reports"), scope=inputs.scope)
    live.run_available(names)
    return live


def on_time_counts_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _live(spark, base_dir, ("on_time_counts",), out_dir).on_time_counts()


def absent_authors_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _live(spark, base_dir, ("author_status",), out_dir).absent_authors()


def late_commits_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _live(spark, base_dir, ("author_status", "after_rows"), out_dir).late_commits()


def latest_commit_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _live(spark, base_dir, ("latest_candidates",), out_dir).latest_commits()


def sprint_summary_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _live(spark, base_dir, ("author_status", "after_rows", "latest_candidates"), out_dir).sprint_summary()


def absence_alerts_stream(
    spark: SparkSession, base_dir: str, as_of: datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Who was silent in each sprint whose deadline is not after ``as_of``; without it,
    every sprint counts as over."""
    inputs = load_inputs(spark, base_dir)
    over = as_of or datetime.max.replace(tzinfo=timezone.utc)
    out = out_dir or work_dir(spark, "absence-alerts")
    live = AbsenceAlerts(spark, _commit_files(base_dir), out, inputs.sprints, inputs.scope, over)
    live.run_available()
    return live.alerts()


# ---- approximate and graph views ---------------------------------------------
def approx_repo_author_counts(spark: SparkSession, base_dir: str, rsd: float | None = None) -> DataFrame:
    """Distinct collaborators per scoped repository.

    Exact by default: counting distinct (repository, author) pairs ships
    fewer bytes than one HyperLogLog++ sketch per repository per task when
    repositories are many and small, as here.  Give ``rsd`` for the sketch.
    """
    scoped = analysis(spark, base_dir).scoped_any_date()
    if rsd is None:
        counts = scoped.select("repo_name", "author").distinct().groupBy("repo_name").agg(
            F.count(F.lit(1)).cast("double").alias("approx_authors")
        )
    else:
        counts = scoped.groupBy("repo_name").agg(
            F.approx_count_distinct("author", rsd).cast("double").alias("approx_authors")
        )
    return counts.orderBy("repo_name")


def approx_top_repos(spark: SparkSession, base_dir: str, sprint: Sprint = DEFAULT_SPRINT) -> DataFrame:
    """Repositories holding at least 0.75% of the on-time commits.

    The counts are exact: a grouped count ships one row per repository and
    task, no more than a summary would, and reads the commits once."""
    counts = analysis(spark, base_dir, sprint).repo_commit_counts()
    # The total reuses the shuffle of the counts, so it needs no second scan.
    share = counts.crossJoin(F.broadcast(counts.agg(F.sum("num_commits").alias("total"))))
    hot = share.where(F.col("num_commits") >= 0.0075 * F.col("total")).select(
        "repo_name", F.col("num_commits").cast("double").alias("approx_commits")
    )
    return hot.orderBy(F.col("approx_commits").desc(), "repo_name")


def collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """People grouped into circles linked through shared scoped repositories."""
    scoped = analysis(spark, base_dir).scoped_any_date()
    return bipartite_components(scoped, "author", "repo_name").orderBy("author")


def absence_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = load_inputs(spark, base_dir)
    return risk.absence_risk_scores(inputs.commits, inputs.sprints, inputs.scope)
