"""Reports over every valid sprint of the calendar, in one job each.

Each sprint is evaluated on its own (overlapping sprints do not interact);
invalid sprints are reported by ``sprint_bounds`` and never evaluated.
Because lateness has no upper bound, one commit can be late for several
earlier sprints and then counts once under each.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.operators import calendar as cal
from sprintlens.operators.broadcast import checked_broadcast
from sprintlens.operators import scope as sc
from sprintlens.operators.latest import rows_at_group_max
from sprintlens.operators.normalize import with_commit_time
from sprintlens.operators.ordering import sort_output
from sprintlens.operators.ranking import count_by, top_k_per_group
from sprintlens.params import DEFAULT_SCOPE, Scope

COMMIT_COLUMNS = ("repo_name", "author", "commit_date", "message")


class CalendarAnalysis:
    """All per-sprint reports of one commit table and one sprint calendar."""

    def __init__(self, commits: DataFrame, sprints: DataFrame, scope: Scope = DEFAULT_SCOPE):
        self.rows = commits
        self.commits = with_commit_time(commits)
        self.sprints = sprints
        self.scope = scope
        self._stored: dict[str, DataFrame] = {}

    def store_absences(self) -> None:
        """Works out once what the reports on absent people share, for callers that
        need several of them."""
        for name, build in (("last", self._pair_last), ("absences", self.absences), ("late repos", self._late_repo_set)):
            self._stored[name] = build().checkpoint()

    def of_sprints(self, some: DataFrame) -> CalendarAnalysis:
        """The analysis of the sprints whose ``sprint_id`` is in ``some``, which reads
        what this one has stored."""
        found = CalendarAnalysis(self.rows, self.sprints.join(some, "sprint_id", "left_semi"), self.scope)
        for name, rows in self._stored.items():
            by_sprint = "sprint_id" in rows.columns
            found._stored[name] = rows.join(F.broadcast(some), "sprint_id", "left_semi") if by_sprint else rows
        return found

    # ---- calendar -------------------------------------------------------
    def sprint_bounds(self) -> DataFrame:
        return cal.sprint_bounds(self.sprints).orderBy("sprint_id")

    def valid(self) -> DataFrame:
        return cal.valid_sprints(cal.sprint_bounds(self.sprints))

    # ---- row sets per sprint ---------------------------------------------
    def scoped(self) -> DataFrame:
        return sc.scoped(self.commits, self.scope)

    def scoped_any_date(self) -> DataFrame:
        """Scoped rows as they came, without a parsed time."""
        return sc.scoped(self.rows, self.scope)

    def timed(self) -> DataFrame:
        return self.scoped().where(F.col("commit_date").isNotNull()).select(*COMMIT_COLUMNS)

    def on_time_by_sprint(self) -> DataFrame:
        """(sprint_id, commit columns, start_ts, deadline_ts) for every on-time row."""
        return cal.rows_in_windows(self.timed(), self.valid(), include_deadline=True)

    def active_pairs(self) -> DataFrame:
        rows = cal.rows_in_windows(self.timed().select("author", "commit_date"), self.valid(), include_deadline=False)
        return rows.select("sprint_id", "author").distinct()

    def _pair_last(self) -> DataFrame:
        """(author, repo_name, last_commit): the latest scoped commit of each
        author in each repository.  Absence and the late repositories of a
        sprint only depend on these maxima, so both reuse this one shuffle."""
        if "last" in self._stored:
            return self._stored["last"]
        return self.timed().groupBy("author", "repo_name").agg(F.max("commit_date").alias("last_commit"))

    def absences(self) -> DataFrame:
        """(sprint_id, author, deadline_ts): people with a scoped commit at or
        after the sprint's deadline and none inside ``[S, E)``."""
        if "absences" in self._stored:
            return self._stored["absences"]
        last = self._pair_last().groupBy("author").agg(F.max("last_commit").alias("last_commit"))

        def build(valid: DataFrame) -> DataFrame:
            return last.join(valid, F.col("last_commit") >= F.col("deadline_ts")).select(
                "sprint_id", "author", "deadline_ts"
            )

        candidates = cal.per_calendar_chunk(self.valid(), build)
        return candidates.join(self.active_pairs(), ["sprint_id", "author"], "left_anti")

    def _late(self) -> DataFrame:
        """Late rows per sprint.  Rows are first cut to the people absent in
        some sprint (a semi join on distinct authors, small enough to
        broadcast in practice), and only those meet the per-sprint pairs."""
        absent = checked_broadcast(self.absences())
        people = checked_broadcast(absent.select("author").distinct())
        return (
            self.timed()
            .join(people, "author", "left_semi")
            .join(absent, "author")
            .where(F.col("commit_date") >= F.col("deadline_ts"))
            .select("sprint_id", "author", "repo_name", "commit_date", "message")
        )

    def _late_repos(self) -> DataFrame:
        """Late commits per sprint and repository, summed from counts per author
        and repository instead of commit rows."""
        absent = self.absences().join(self._ranked(), "sprint_id")
        return (
            self._counts_by_passed("author", "repo_name")
            .join(absent, "author")
            .where(F.col("passed") >= F.col("deadline_rank"))
            .groupBy("sprint_id", "repo_name")
            .agg(F.sum("n").alias("num_late_commits"))
        )

    def _late_repo_set(self) -> DataFrame:
        """(sprint_id, repo_name) of repositories with a late commit of an
        absent person: an absent author whose last commit there is at or
        after the deadline.  Works on the maxima, not on the commit rows."""
        if "late repos" in self._stored:
            return self._stored["late repos"]
        return (
            self._pair_last()
            .join(self.absences(), "author")
            .where(F.col("last_commit") >= F.col("deadline_ts"))
            .select("sprint_id", "repo_name")
            .distinct()
        )

    def _repo_rosters(self) -> DataFrame:
        """Roster of every scoped repository, any date: computed once per
        repository, then joined to the sprints that need it."""
        pairs = sc.scoped(self.rows, self.scope).select("repo_name", "author").distinct()
        return pairs.groupBy("repo_name").agg(
            F.count(F.lit(1)).alias("num_collaborators"),
            F.array_join(F.array_sort(F.collect_list("author")), ", ").alias("collaborators"),
        )

    # ---- reports ---------------------------------------------------------
    def latest_commit_per_repo_by_sprint(self) -> DataFrame:
        rows = rows_at_group_max(self.on_time_by_sprint(), ["sprint_id", "repo_name"], "commit_date")
        return rows.select("sprint_id", *COMMIT_COLUMNS).orderBy(
            "sprint_id", "repo_name", "commit_date", "author", "message"
        )

    def latest_commit_per_repo_author_by_sprint(self) -> DataFrame:
        keys = ["sprint_id", "repo_name", "author"]
        return rows_at_group_max(self.on_time_by_sprint(), keys, "commit_date").select("sprint_id", *COMMIT_COLUMNS)

    def top_repos_by_sprint(self, k: int = 10) -> DataFrame:
        counts = count_by(self.on_time_by_sprint(), ["sprint_id", "repo_name"])
        return (
            top_k_per_group(counts, "sprint_id", "repo_name", k)
            .select("sprint_id", F.col("position").cast("int"), "repo_name", "num_commits")
            .orderBy("sprint_id", "position")
        )

    def top_authors_by_sprint(self, k: int = 10) -> DataFrame:
        counts = count_by(self.on_time_by_sprint(), ["sprint_id", "author"])
        return (
            top_k_per_group(counts, "sprint_id", "author", k)
            .select("sprint_id", F.col("position").cast("int"), "author", "num_commits")
            .orderBy("sprint_id", "position")
        )

    def absent_authors_by_sprint(self) -> DataFrame:
        return self.absences().select("sprint_id", "author").orderBy("sprint_id", "author")

    def late_commits_by_sprint(self) -> DataFrame:
        return sort_output(self._late(), "sprint_id", F.col("commit_date").desc(), "author", "repo_name", "message")

    def late_repos_by_sprint(self) -> DataFrame:
        rosters = self._repo_rosters().select("repo_name", "num_collaborators")
        return (
            self._late_repos()
            .join(rosters, "repo_name")
            .select("sprint_id", "repo_name", "num_late_commits", "num_collaborators")
            .orderBy("sprint_id", "repo_name")
        )

    def late_repo_set_by_sprint(self) -> DataFrame:
        """Repositories that received late commits, without counts."""
        return self._late_repo_set()

    def late_repo_collaborators_by_sprint(self) -> DataFrame:
        """Everybody who ever committed to a sprint's late repositories."""
        pairs = sc.scoped(self.rows, self.scope).select("repo_name", "author").distinct()
        return self._late_repo_set().join(pairs, "repo_name").select("sprint_id", "repo_name", "author")

    def repo_rosters_by_sprint(self) -> DataFrame:
        return (
            self._late_repo_set()
            .join(self._repo_rosters(), "repo_name")
            .select("sprint_id", "repo_name", "num_collaborators", "collaborators")
            .orderBy("sprint_id", "repo_name")
        )

    def absence_counts(self) -> DataFrame:
        return (
            self.absences()
            .groupBy("author")
            .agg(
                F.count(F.lit(1)).alias("num_absent_sprints"),
                F.array_sort(F.collect_list("sprint_id")).alias("sprint_ids"),
            )
            .orderBy(F.col("num_absent_sprints").desc(), "author")
        )

    def all_sprints_summary(self) -> DataFrame:
        """Headline totals per valid sprint; sprints with nothing get zeros."""
        latest = rows_at_group_max(self.on_time_by_sprint(), ["sprint_id", "repo_name"], "commit_date")
        tagged = (
            latest.select("sprint_id", F.lit(0).alias("kind"))
            .unionByName(self.absences().select("sprint_id", F.lit(1).alias("kind")))
            .unionByName(self._late_repo_set().select("sprint_id", F.lit(2).alias("kind")))
        )
        kind = F.col("kind")
        counts = tagged.groupBy("sprint_id").agg(
            F.count(F.when(kind == 0, 1)).alias("num_latest_commits"),
            F.count(F.when(kind == 1, 1)).alias("num_absent_authors"),
            F.count(F.when(kind == 2, 1)).alias("num_late_repos"),
        )
        zero = F.lit(0).cast("bigint")
        return (
            self.valid()
            .select("sprint_id")
            .join(counts, "sprint_id", "left")
            .select(
                "sprint_id",
                *[F.coalesce(F.col(c), zero).alias(c) for c in ("num_latest_commits", "num_absent_authors", "num_late_repos")],
            )
            .orderBy("sprint_id")
        )

    def repo_sprint_activity(self) -> DataFrame:
        return (
            self.on_time_by_sprint()
            .groupBy("sprint_id", "repo_name")
            .agg(
                F.count(F.lit(1)).alias("num_commits"),
                F.count_distinct("author").alias("num_authors"),
                F.max("commit_date").alias("last_commit_date"),
            )
            .orderBy("sprint_id", "repo_name")
        )

    def _counts_by_passed(self, *keys: str) -> DataFrame:
        """Scoped rows per ``keys`` and number of deadlines passed, which is all
        that lateness depends on."""
        rows = cal.with_passed_deadlines(self.timed().select(*keys, "commit_date"), self.valid())
        return rows.groupBy(*keys, "passed").agg(F.count(F.lit(1)).alias("n"))

    def _ranked(self) -> DataFrame:
        return cal.deadline_rank(self.valid()).select("sprint_id", "deadline_rank")

    def _after_counts(self) -> DataFrame:
        """(sprint_id, author, after_commits): scoped rows at or after each
        sprint's deadline."""
        counts = self._counts_by_passed("author")

        def build(ranked: DataFrame) -> DataFrame:
            return (
                counts.join(ranked, F.col("passed") >= F.col("deadline_rank"))
                .groupBy("sprint_id", "author")
                .agg(F.sum("n").alias("after_commits"))
            )

        return cal.per_calendar_chunk(self._ranked(), build)

    def author_sprint_activity(self) -> DataFrame:
        t = F.col("commit_date")
        on_time = (
            self.on_time_by_sprint()
            .groupBy("sprint_id", "author")
            .agg(
                F.count(F.lit(1)).alias("on_time_commits"),
                F.bool_or(t < F.col("deadline_ts")).alias("active"),
            )
        )
        joined = on_time.join(self._after_counts(), ["sprint_id", "author"], "full")
        zero = F.lit(0).cast("bigint")
        active = F.coalesce(F.col("active"), F.lit(False))
        after = F.coalesce(F.col("after_commits"), zero).cast("bigint")
        return joined.select(
            "sprint_id",
            "author",
            F.coalesce(F.col("on_time_commits"), zero).alias("on_time_commits"),
            active.alias("active"),
            after.alias("after_commits"),
            (~active & (after > 0)).alias("is_absent"),
        ).orderBy("sprint_id", "author")

    def deadline_rush_by_sprint(self, hours: int = 24) -> DataFrame:
        """Per valid sprint and repository with on-time commits: how many of
        them came in the last ``hours`` hours before the deadline (the
        deadline included) and their share of the sprint's on-time commits."""
        t, deadline = F.col("commit_date"), F.col("deadline_ts")
        last = t > deadline - F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(0))
        counts = self.on_time_by_sprint().groupBy("sprint_id", "repo_name").agg(
            F.count(F.lit(1)).alias("num_on_time"),
            F.count(F.when(last, 1)).alias("num_last_hours"),
        )
        return counts.select(
            "sprint_id",
            "repo_name",
            "num_on_time",
            "num_last_hours",
            (F.col("num_last_hours") / F.col("num_on_time")).alias("last_hours_share"),
        ).orderBy("sprint_id", "repo_name")

    def deadline_countdown_by_sprint(self) -> DataFrame:
        """Per valid sprint, on-time commits by whole hours left before the
        deadline (0 for the last hour), to see how work bunches up."""
        left = F.floor((F.unix_seconds(F.col("deadline_ts")) - F.unix_seconds(F.col("commit_date"))) / 3600)
        return (
            self.on_time_by_sprint()
            .groupBy("sprint_id", left.cast("bigint").alias("hours_left"))
            .agg(F.count(F.lit(1)).alias("num_commits"))
            .orderBy("sprint_id", "hours_left")
        )

    def late_return_by_sprint(self) -> DataFrame:
        """Per valid sprint, how many of its absent people were active in the
        next one, the first that starts at or after its deadline.  Without a
        next sprint both ``next_sprint_id`` and ``num_returned`` are NULL."""
        calendar = cal.next_sprints(self.valid())
        active = self.active_pairs().select(F.col("sprint_id").alias("next_sprint_id"), "author", F.lit(1).alias("back"))
        people = self.absences().select("sprint_id", "author").join(calendar, "sprint_id")
        counts = people.join(active, ["next_sprint_id", "author"], "left").groupBy("sprint_id").agg(
            F.count(F.lit(1)).alias("num_absent"), F.count("back").alias("num_returned")
        )
        returned = F.when(F.col("next_sprint_id").isNotNull(), F.coalesce("num_returned", F.lit(0)))
        return (
            calendar.join(counts, "sprint_id", "left")
            .select(
                "sprint_id",
                "next_sprint_id",
                F.coalesce("num_absent", F.lit(0)).cast("bigint").alias("num_absent"),
                returned.cast("bigint").alias("num_returned"),
            )
            .orderBy("sprint_id")
        )

    def repo_inactivity_by_sprint(self) -> DataFrame:
        """Per valid sprint, the repositories with commits before it and none on
        time in it, with their last commit before its start.

        Commits are first reduced to the latest of each repository between two
        neighbouring starts.  It stays the last one for the sprints that start
        from there until the repository's next commit."""
        starts = self.valid().select("sprint_id", F.col("start_ts").alias("deadline_ts"))
        ranked = cal.deadline_rank(starts).select("sprint_id", F.col("deadline_rank").alias("start_rank"))
        num_starts = starts.select("deadline_ts").distinct().count()
        latest = (
            cal.with_passed_deadlines(self.timed().select("repo_name", "commit_date"), starts, keep_early=True)
            .groupBy("repo_name", "passed")
            .agg(F.max("commit_date").alias("last_commit_date"))
        )
        until = F.lead("passed", 1, num_starts).over(Window.partitionBy("repo_name").orderBy("passed"))
        last = (
            latest.withColumn("until", until)
            .where(F.col("passed") < F.col("until"))
            .select("repo_name", "last_commit_date", F.explode(F.sequence(F.col("passed") + 1, "until")).alias("start_rank"))
            .join(ranked, "start_rank")
            .select("sprint_id", "repo_name", "last_commit_date")
        )
        on_time = self.on_time_by_sprint().select("sprint_id", "repo_name").distinct()
        return last.join(on_time, ["sprint_id", "repo_name"], "left_anti").orderBy("sprint_id", "repo_name")

    def deadline_extension_effects(self, extra_hours: Iterable[int] = range(73)) -> DataFrame:
        """Per valid sprint and extension: the people still absent and the
        repositories still late if the deadline were ``extra_hours`` later.

        An absent person stays absent until their first commit after the
        deadline, and a repository stays late as long as one of the absent
        people who committed there later.  So each person and repository is
        counted once, at the longest extension that doesn't clear it, and the
        counts are summed from the longest extension down."""
        hours = sorted(set(extra_hours))
        if not hours or hours[0] < 0:
            raise ValueError("extensions are whole hours from 0 on, at least one")
        valid = self.valid()
        longest = F.make_dt_interval(hours=F.lit(hours[-1]))
        extended = valid.select(
            "sprint_id", F.col("deadline_ts").alias("start_ts"), (F.col("deadline_ts") + longest).alias("deadline_ts")
        )
        delay = F.floor((F.unix_seconds("commit_date") - F.unix_seconds("start_ts")) / 3600)
        returns = (
            cal.rows_in_windows(self.timed().select("author", "commit_date"), extended, include_deadline=False)
            .groupBy("sprint_id", "author")
            .agg(F.min(delay).alias("delay"))
        )
        # Without a commit in the longest extension, a person is absent in all of them.
        people = self.absences().join(returns, ["sprint_id", "author"], "left").withColumn(
            "delay", F.coalesce("delay", F.lit(hours[-1]))
        )
        repos = (
            self._pair_last()
            .join(people, "author")
            .where(F.col("last_commit") >= F.col("deadline_ts"))
            .groupBy("sprint_id", "repo_name")
            .agg(F.max("delay").alias("delay"))
        )
        steps = F.array(*[F.lit(h).cast("bigint") for h in hours])
        counts = (
            people.select("sprint_id", "delay", F.lit(1).alias("person"), F.lit(0).alias("repo"))
            .unionByName(repos.select("sprint_id", "delay", F.lit(0).alias("person"), F.lit(1).alias("repo")))
            .groupBy("sprint_id", F.array_max(F.filter(steps, lambda h: h <= F.col("delay"))).alias("extra_hours"))
            .agg(F.sum("person").alias("people"), F.sum("repo").alias("repos"))
        )
        down = Window.partitionBy("sprint_id").orderBy(F.col("extra_hours").desc())
        return (
            valid.select("sprint_id", F.explode(steps).alias("extra_hours"))
            .join(counts, ["sprint_id", "extra_hours"], "left")
            .select(
                "sprint_id",
                "extra_hours",
                F.coalesce(F.sum("people").over(down), F.lit(0)).alias("num_absent_authors"),
                F.coalesce(F.sum("repos").over(down), F.lit(0)).alias("num_late_repos"),
            )
            .orderBy("sprint_id", "extra_hours")
        )

    def deadline_second_commits(self) -> DataFrame:
        """Scoped rows made exactly at a sprint's deadline second: equi-join
        on the instant."""
        deadlines = self.valid().select("sprint_id", F.col("deadline_ts").alias("commit_date"))
        rows = self.timed().join(deadlines, "commit_date").select("sprint_id", *COMMIT_COLUMNS)
        return sort_output(rows, "sprint_id", "repo_name", "author", "message")

    def approx_active_authors_by_sprint(self, rsd: float | None = None) -> DataFrame:
        """Distinct active authors per valid sprint; 0 for a sprint without
        active rows.

        With ``rsd=None`` the count is exact: the active rows are reduced to
        distinct (sprint, author) pairs by partial aggregation, which ships
        fewer bytes than per-task HyperLogLog++ sketches at the precision a
        3% bound needs (about 52 KB per sprint per task at ``rsd=0.005``) and
        is never off.  Give ``rsd`` to use HyperLogLog++ instead, for
        calendars whose sprints hold far more distinct people than tasks.
        """
        rows = cal.rows_in_windows(self.timed().select("author", "commit_date"), self.valid(), include_deadline=False)
        if rsd is None:
            est = rows.select("sprint_id", "author").distinct().groupBy("sprint_id").agg(
                F.count(F.lit(1)).alias("approx_active")
            )
        else:
            est = rows.groupBy("sprint_id").agg(F.approx_count_distinct("author", rsd).alias("approx_active"))
        return (
            self.valid()
            .select("sprint_id")
            .join(est, "sprint_id", "left")
            .select("sprint_id", F.coalesce(F.col("approx_active"), F.lit(0)).cast("double").alias("approx_active"))
            .orderBy("sprint_id")
        )
