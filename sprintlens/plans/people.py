"""Reports about people over the whole sprint calendar.

Where one person may write their name in several ways, names that coincide after
folding (surrounding white space, Unicode form and case ignored) are one person.  The
fold runs on distinct names or on counts for each name, never on commit rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.names import fold_name
from sprintlens.functions.timestamps import utc_day
from sprintlens.operators import calendar as cal
from sprintlens.operators import scope as sc
from sprintlens.operators.broadcast import checked_broadcast
from sprintlens.operators.normalize import with_commit_time
from sprintlens.params import DEFAULT_SCOPE, Scope
from sprintlens.plans.calendar import CalendarAnalysis

MAX_GAP = timedelta(hours=2)


def team_contributions_by_sprint(a: CalendarAnalysis) -> DataFrame:
    """How each team's on-time work was shared: one row per sprint, repository with
    on-time commits, and member, with ``num_commits`` and ``share``.

    Members are all people who committed there by the sprint's deadline.  Each is one
    row with their first commit and their counts by sprint.  It meets the repository's
    sprints where it lies, so that a repository with very many members burdens no
    single task."""
    made = a.on_time_by_sprint().groupBy("sprint_id", "repo_name", "author", "deadline_ts").agg(F.count(F.lit(1)).alias("n"))
    totals = made.groupBy("sprint_id", "repo_name", "deadline_ts").agg(F.sum("n").alias("total"))
    teams = totals.groupBy("repo_name").agg(F.collect_list(F.struct("sprint_id", "deadline_ts", "total")).alias("sprints"))
    first = a.scoped().groupBy("repo_name", "author").agg(F.min("commit_date").alias("first")).where("first is not null")
    person = ["repo_name", fold_name("author").alias("folded_name")]
    own = made.select("sprint_id", *person, "n").groupBy("repo_name", "folded_name", "sprint_id").agg(F.sum("n").alias("n"))
    members = (
        first.select(*person, "first")
        .unionByName(own.select("repo_name", "folded_name", F.struct("sprint_id", "n").alias("own")), allowMissingColumns=True)
        .groupBy("repo_name", "folded_name")
        .agg(F.min("first").alias("first"), F.map_from_entries(F.collect_list("own")).alias("own"))
    )
    keys = ["sprint_id", "repo_name", "folded_name"]
    return (
        members.join(checked_broadcast(teams), "repo_name")
        .select("repo_name", "folded_name", "first", "own", F.inline("sprints"))
        .where(F.col("first") <= F.col("deadline_ts"))
        .select(*keys, F.coalesce(F.col("own")[F.col("sprint_id")], F.lit(0)).alias("num_commits"), "total")
        .select(*keys, "num_commits", (F.col("num_commits") / F.col("total")).alias("share"))
        .orderBy(*keys)
    )


def dropped_out_authors(a: CalendarAnalysis, as_of: datetime | None = None) -> DataFrame:
    """People who missed all sprints since their last commit: ``folded_name``, the
    ``names`` they used, ``last_commit_date``, ``first_missed_sprint_id`` and
    ``num_missed_sprints``.  They have no later commit, so no absence report has them.

    With ``as_of``, sprints whose deadline lies after it are not missed yet.  Each
    person is looked up among the sprint starts in order, and meets no other sprint."""
    valid = a.valid()
    if as_of is not None:
        valid = valid.where(F.col("deadline_ts") <= F.lit(as_of))
    last = a.scoped().groupBy("author").agg(F.max("commit_date").alias("last")).where("last is not null")
    people = last.groupBy(fold_name("author").alias("folded_name")).agg(
        F.array_sort(F.collect_set("author")).alias("names"), F.max("last").alias("commit_date")
    )
    starts = valid.select("sprint_id", F.col("start_ts").alias("deadline_ts"))
    # What somebody misses whose last commit came after all earlier starts.
    own = starts.groupBy("deadline_ts").agg(F.count(F.lit(1)).alias("n"), F.min("sprint_id").alias("first_missed_sprint_id"))
    missed = own.select(
        (F.row_number().over(Window.orderBy("deadline_ts")) - 1).alias("passed"),
        "first_missed_sprint_id",
        F.sum("n").over(Window.orderBy(F.col("deadline_ts").desc())).alias("num_missed_sprints"),
    )
    return (
        cal.with_passed_deadlines(people, starts, keep_early=True)
        .join(missed, "passed")
        .select("folded_name", "names", F.col("commit_date").alias("last_commit_date"), "first_missed_sprint_id", "num_missed_sprints")
        .orderBy("folded_name")
    )


def mistaken_absences_by_sprint(a: CalendarAnalysis) -> DataFrame:
    """Absences of people who were active in the sprint under another spelling:
    ``sprint_id``, the absent ``author`` and the other ``active_names``.

    Only names with several spellings, which are few, meet the sprints at all."""
    authors = a.scoped_any_date().select("author").distinct().withColumn("folded_name", fold_name("author"))
    several = authors.groupBy("folded_name").agg(F.collect_list("author").alias("spellings")).where(F.size("spellings") > 1)
    people = several.select("folded_name", F.explode("spellings").alias("author"))
    active = a.active_pairs().join(people, "author").groupBy("sprint_id", "folded_name")
    names = active.agg(F.array_sort(F.collect_list("author")).alias("active_names"))
    absent = a.absences().select("sprint_id", "author").join(people, "author")
    found = absent.join(names, ["sprint_id", "folded_name"])
    return found.select("sprint_id", "author", "active_names").orderBy("sprint_id", "author")


def work_sessions_by_author(commits: DataFrame, scope: Scope = DEFAULT_SCOPE, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Each person's commits as sittings: ``author``, ``session_start``,
    ``session_end`` and ``num_commits``.  A commit more than ``max_gap`` after the one
    before it begins a new sitting.

    Session windows find the sittings of each day, however many commits one person
    has.  Sittings that cross midnight are then joined, from a few rows a day."""
    t, gap = F.col("commit_date"), max_gap // timedelta(microseconds=1)
    rows = sc.scoped(with_commit_time(commits), scope).where(t.isNotNull()).select("author", "commit_date")
    # A window ends just behind the greatest gap, so that a gap of that length stays inside.
    window = F.session_window("commit_date", f"{gap + 1} microseconds")
    daily = rows.groupBy("author", utc_day("commit_date").alias("day"), window).agg(
        F.min(t).alias("start"), F.max(t).alias("end"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("author").orderBy("start")
    apart = F.unix_micros("start") - F.unix_micros(F.lag("end").over(order)) > gap
    numbered = daily.withColumn("new", apart.cast("int")).withColumn("sitting", F.sum("new").over(order))
    sittings = numbered.groupBy("author", F.coalesce("sitting", F.lit(0)).alias("sitting")).agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("num_commits")
    )
    return sittings.drop("sitting").orderBy("author", "session_start")
