"""Scheduled runs: every report of every sprint, redone only where commits changed.

A run writes each report for all sprints that need it in one job, a folder for each
sprint, and then publishes which folders count in one step.  Reports of other
sprints stay where an earlier run wrote them.  Since lateness has no upper bound, a
sprint needs its reports again when a commit after its start came or went.  The
lists of collaborators look at all dates, so any change renews them.

Published versions are kept.  ``absence_corrections`` compares two of them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlens.operators import calendar as cal
from sprintlens.params import Scope
from sprintlens.plans.calendar import CalendarAnalysis
from sprintlens.plans.runs import EXPORTED_REPORTS
from sprintlens.sources.commit_table import CommitTable
from sprintlens.sources.versions import next_name, publish, read_version, versions

# Reports that depend on commits of any date.
ANY_DATE_REPORTS = ("late_repo_collaborators", "repo_rosters")
# Reports that depend on who was absent.
ABSENCE_REPORTS = {
    "absent_authors", "late_commits", "late_repos", "late_repo_collaborators", "repo_rosters", "sprint_summary"
}
# Where each report of each sprint lies, and what it was made from.
ENTRIES = (
    "sprint_id long, report_name string, num_rows long, run string, columns string, "
    "start_ts timestamp, deadline_ts timestamp, scope string, table_version string"
)
PARALLEL_REPORTS = 4


# The reports of one sprint, for all sprints at once, each with ``sprint_id``.
FRAMES: dict[str, Callable[[CalendarAnalysis], DataFrame]] = {
    "latest_commit_per_repo": CalendarAnalysis.latest_commit_per_repo_by_sprint,
    "latest_commit_per_repo_author": CalendarAnalysis.latest_commit_per_repo_author_by_sprint,
    "top_repos": lambda a: a.top_repos_by_sprint().drop("position"),
    "top_authors": lambda a: a.top_authors_by_sprint().drop("position"),
    "absent_authors": CalendarAnalysis.absent_authors_by_sprint,
    "late_commits": CalendarAnalysis.late_commits_by_sprint,
    "late_repos": CalendarAnalysis.late_repo_set_by_sprint,
    "late_repo_collaborators": CalendarAnalysis.late_repo_collaborators_by_sprint,
    "repo_rosters": CalendarAnalysis.repo_rosters_by_sprint,
    "sprint_summary": CalendarAnalysis.all_sprints_summary,
}


def _scope_text(scope: Scope) -> str:
    return json.dumps([sorted(scope.repo_patterns), sorted(scope.excluded_authors)])


def _latest(spark: SparkSession, out_dir: str) -> str | None:
    return (versions(spark, os.path.join(out_dir, "versions")) or [None])[-1]


def _entries(spark: SparkSession, out_dir: str, version: str | None) -> DataFrame:
    return read_version(spark, os.path.join(out_dir, "versions"), version, ENTRIES)


def _written(frame: DataFrame, report: str, run: str, out_dir: str) -> tuple[str, DataFrame]:
    """Writes one report; its columns and the number of rows for each sprint."""
    path = os.path.join(out_dir, report, f"run={run}")
    frame.hint("rebalance", "sprint_id").write.partitionBy("sprint_id").parquet(path)
    columns = T.StructType([f for f in frame.schema if f.name != "sprint_id"]).json()
    back = frame.sparkSession.read.schema(frame.schema).parquet(path)
    counts = back.groupBy("sprint_id").agg(F.count(F.lit(1)).alias("num_rows"))
    return columns, counts


def _end_of(months: list[date | None]) -> datetime | None:
    """The first instant after the last of the months."""
    known = [m for m in months if m]
    after = (max(known) + timedelta(31)).replace(day=1) if known else None
    return after and datetime(after.year, after.month, 1, tzinfo=timezone.utc)


def run_calendar_reports(
    table: CommitTable, sprints: DataFrame, scope: Scope, out_dir: str, reports: Sequence[str] = EXPORTED_REPORTS
) -> DataFrame:
    """Brings the reports in ``out_dir`` up to date with the stored ``table`` and
    returns (sprint_id, report_name, num_rows) for every valid sprint and report.

    A report is redone for sprints that are new or have other bounds or another scope
    than before, and for those that changed commits can touch.  A run that was stopped
    leaves the reports as they were."""
    spark = table.spark
    last, now = _latest(spark, out_dir), table.version()
    before = _entries(spark, out_dir, last)
    seen = before.select("table_version").first()
    months = table.changed_months(seen.table_version if seen else None, now)
    same = ["sprint_id", "report_name", "start_ts", "deadline_ts", "scope"]
    asked = cal.valid_sprints(cal.sprint_bounds(sprints)).select(
        "*", F.lit(_scope_text(scope)).alias("scope"), F.explode(F.array(*map(F.lit, reports))).alias("report_name")
    )
    due = asked.select(same).join(before, same, "left_anti")
    if months:
        touched = F.col("report_name").isin(*ANY_DATE_REPORTS)
        if until := _end_of(months):
            touched = touched | (F.col("start_ts") < F.lit(until))
        due = due.union(asked.select(same).where(touched)).distinct()
    due = due.checkpoint()
    names = sorted(r.report_name for r in due.select("report_name").distinct().collect())
    if names or not before.join(asked, same, "left_anti").isEmpty():
        run = next_name(spark, os.path.join(out_dir, "versions"))
        redone = due.select("sprint_id").distinct()
        analysis = CalendarAnalysis(table.read(now), sprints.join(redone, "sprint_id", "left_semi"), scope)
        if ABSENCE_REPORTS.intersection(names):
            analysis.store_absences()

        def write(name: str) -> tuple[str, DataFrame]:
            some = due.where(F.col("report_name") == name).select("sprint_id")
            return _written(FRAMES[name](analysis.of_sprints(some)), name, run, out_dir)

        with ThreadPoolExecutor(PARALLEL_REPORTS) as pool:
            written = dict(zip(names, pool.map(write, names)))
        entries = before.join(asked, same, "left_semi").join(due, ["sprint_id", "report_name"], "left_anti")
        for name, (columns, counts) in written.items():
            fresh = due.where(F.col("report_name") == name).join(counts, "sprint_id", "left").na.fill(0, ["num_rows"])
            made = fresh.withColumns({"run": F.lit(run), "columns": F.lit(columns), "table_version": F.lit(now)})
            entries = entries.unionByName(made)
        publish(entries.withColumn("table_version", F.lit(now)).coalesce(1), os.path.join(out_dir, "versions"), run)
        last = run
    return _entries(spark, out_dir, last).select("sprint_id", "report_name", "num_rows").orderBy("sprint_id", "report_name")


def _report_rows(spark: SparkSession, out_dir: str, report: str, entries: DataFrame) -> DataFrame:
    found = entries.where(F.col("report_name") == report).select("sprint_id", "num_rows", "run", "columns").collect()
    if not found:
        raise ValueError(f"no report {report!r} was published")
    schema = T.StructType.fromJson(json.loads(found[0].columns)).add("sprint_id", "long").add("run", "string")
    base = os.path.join(out_dir, report)
    paths = [os.path.join(base, f"run={r.run}", f"sprint_id={r.sprint_id}") for r in found if r.num_rows]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths)


def read_report(spark: SparkSession, out_dir: str, report: str, sprint_id: int | None = None, version: str | None = None) -> DataFrame:
    """A published report as it stood in ``version``, by default the latest: of one
    sprint, or of all with their ``sprint_id``."""
    entries = _entries(spark, out_dir, version or _latest(spark, out_dir))
    if sprint_id is None:
        return _report_rows(spark, out_dir, report, entries).drop("run")
    return _report_rows(spark, out_dir, report, entries.where(F.col("sprint_id") == sprint_id)).drop("run", "sprint_id")


def absence_corrections(spark: SparkSession, out_dir: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """(sprint_id, author, correction): what became of published absences between two
    versions, by default the last two.

    ``withdrawn``: the person was reported absent and no longer is, since a commit
    inside the sprint arrived late.  ``added``: a first commit after the deadline turned
    up, and the person was silent before it.  Only sprints that both versions
    report with the same bounds and scope are compared, so a new sprint's absences are
    no corrections.  Reports that both versions share are not read."""
    known = versions(spark, os.path.join(out_dir, "versions"))
    old, new = before or (known[-2] if len(known) > 1 else None), after or (known[-1] if known else None)
    if old is None or new is None:
        return spark.createDataFrame([], "sprint_id long, author string, correction string")
    same = ["sprint_id", "report_name", "start_ts", "deadline_ts", "scope"]
    sides = [_entries(spark, out_dir, v).where("report_name = 'absent_authors'") for v in (old, new)]
    redone = sides[0].join(sides[1].select(*same, F.col("run").alias("other")), same).where("run != other").select("sprint_id")
    if redone.isEmpty():
        return spark.createDataFrame([], "sprint_id long, author string, correction string")
    rows = [
        _report_rows(spark, out_dir, "absent_authors", side.join(redone, "sprint_id", "left_semi"))
        .select("sprint_id", "author", F.lit(change).alias("change"))
        for side, change in zip(sides, (-1, 1))
    ]
    net = rows[0].unionByName(rows[1]).groupBy("sprint_id", "author").agg(F.sum("change").alias("net")).where("net != 0")
    kind = F.when(F.col("net") > 0, "added").otherwise("withdrawn")
    return net.select("sprint_id", "author", kind.alias("correction")).orderBy("sprint_id", "author")
