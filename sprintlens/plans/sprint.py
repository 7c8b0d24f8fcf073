"""The reports of one sprint.

``SprintAnalysis`` holds a commit frame with a parsed ``commit_date``
column, one sprint and one scope, and builds every report of that sprint as
a lazy DataFrame.  Reports share their intermediate frames, so a caller
that runs several of them on a cached or written commit table pays for the
parse once.

Conventions shared by all reports:

* names compare exactly (binary order, no case or accent folding);
* exact repeats of a commit are separate commits;
* a NULL ``commit_date`` meets no time condition;
* sorted outputs break every tie by the remaining columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.operators import scope as sc
from sprintlens.operators.broadcast import checked_broadcast
from sprintlens.operators.latest import rows_at_group_max, rows_at_group_max_by_join
from sprintlens.operators.normalize import with_commit_time
from sprintlens.operators.ordering import sort_output
from sprintlens.operators.ranking import count_by, ranked, top_k
from sprintlens.params import DEFAULT_SCOPE, DEFAULT_SPRINT, Scope, Sprint

COMMIT_COLUMNS = ("repo_name", "author", "commit_date", "message")
LATE_COLUMNS = ("author", "repo_name", "commit_date", "message")
# Names in the rosters of late repositories that every task may hold: about 150 MB.
MAX_BROADCAST_NAMES = 5_000_000


class SprintAnalysis:
    """All reports of one sprint over one commit table."""

    def __init__(self, commits: DataFrame, sprint: Sprint = DEFAULT_SPRINT, scope: Scope = DEFAULT_SCOPE):
        # Reports that never look at the time read the rows as given, so
        # they do not pay for parsing it.
        self.rows = commits
        self.commits = with_commit_time(commits)
        self.sprint = sprint
        self.scope = scope

    # ---- row sets ------------------------------------------------------
    def kept(self) -> DataFrame:
        return sc.kept(self.commits, self.scope)

    def scoped(self) -> DataFrame:
        return sc.scoped(self.commits, self.scope)

    def kept_any_date(self) -> DataFrame:
        """Kept rows without the parsed time (for date-free reports)."""
        return sc.kept(self.rows, self.scope)

    def scoped_any_date(self) -> DataFrame:
        """Scoped rows without the parsed time (for date-free reports)."""
        return sc.scoped(self.rows, self.scope)

    def on_time(self) -> DataFrame:
        return sc.on_time(self.scoped(), self.sprint)

    def active(self) -> DataFrame:
        return sc.active(self.scoped(), self.sprint)

    def after(self) -> DataFrame:
        return sc.after_deadline(self.scoped(), self.sprint)

    def kept_commits(self) -> DataFrame:
        return self.kept_any_date().select("repo_name", "author", "date", "message")

    def scoped_commits(self) -> DataFrame:
        return self.scoped_any_date().select("repo_name", "author", "date", "message")

    def on_time_commits(self) -> DataFrame:
        return self.on_time().select(*COMMIT_COLUMNS)

    def active_commits(self) -> DataFrame:
        return self.active().select(*COMMIT_COLUMNS)

    def after_deadline_commits(self) -> DataFrame:
        return self.after().select(*COMMIT_COLUMNS)

    # ---- on time: latest commits and counts -----------------------------
    def latest_commit_per_repo(self) -> DataFrame:
        """Every on-time row at its repository's greatest on-time instant,
        ties and exact repeats kept."""
        rows = rows_at_group_max(self.on_time().select(*COMMIT_COLUMNS), ["repo_name"], "commit_date")
        return rows.orderBy("repo_name", "commit_date", "author", "message")

    def latest_commit_per_repo_author(self) -> DataFrame:
        """As ``latest_commit_per_repo`` but per repository and author."""
        rows = rows_at_group_max(self.on_time().select(*COMMIT_COLUMNS), ["repo_name", "author"], "commit_date")
        return rows.orderBy("repo_name", "author", "commit_date", "message")

    def repo_latest_on_time(self) -> DataFrame:
        return (
            self.on_time()
            .groupBy("repo_name")
            .agg(F.max("commit_date").alias("max_commit_date"))
            .orderBy("repo_name")
        )

    def _repo_counts(self) -> DataFrame:
        return count_by(self.on_time(), ["repo_name"])

    def _author_counts(self) -> DataFrame:
        return count_by(self.on_time(), ["author"])

    def repo_commit_counts(self) -> DataFrame:
        return ranked(self._repo_counts(), "repo_name")

    def author_commit_counts(self) -> DataFrame:
        return ranked(self._author_counts(), "author")

    def top_repos(self, k: int = 10) -> DataFrame:
        return top_k(self._repo_counts(), "repo_name", k)

    def top_authors(self, k: int = 10) -> DataFrame:
        return top_k(self._author_counts(), "author", k)

    # ---- absence ---------------------------------------------------------
    def author_repo_status(self) -> DataFrame:
        """Per author and repository with a scoped row at or after the start:
        whether some row is active and how many rows are at or after the
        deadline.  One scan and one partially aggregated shuffle; absence and
        the late repositories both derive from it."""
        t = F.col("commit_date")
        start, deadline = F.lit(self.sprint.start), F.lit(self.sprint.deadline)
        return (
            sc.since_start(self.scoped(), self.sprint)
            .groupBy("author", "repo_name")
            .agg(
                F.bool_or((t >= start) & (t < deadline)).alias("active"),
                F.count(F.when(t >= deadline, F.lit(1))).alias("after_commits"),
            )
        )

    def author_status(self) -> DataFrame:
        """Per author: whether some scoped row is active, and how many are
        at or after the deadline."""
        return self.author_repo_status().groupBy("author").agg(
            F.bool_or("active").alias("active"), F.sum("after_commits").alias("after_commits")
        )

    def _absent(self) -> DataFrame:
        status = self.author_status()
        return status.where(~F.col("active") & (F.col("after_commits") > 0)).select("author")

    def _active_authors(self) -> DataFrame:
        return self.active().select("author").distinct()

    def active_authors(self) -> DataFrame:
        return self._active_authors().orderBy("author")

    def absent_authors(self) -> DataFrame:
        """People with a scoped commit at or after the deadline and none in
        ``[S, E)``.  Someone who never commits again is not absent."""
        return self._absent().orderBy("author")

    def _late(self) -> DataFrame:
        """After rows of absent people; the absent set is small in practice
        and is broadcast once its size is checked, so the after rows are
        never shuffled."""
        return self.after().join(checked_broadcast(self._absent()), "author", "left_semi").select(*LATE_COLUMNS)

    def late_commits(self) -> DataFrame:
        return sort_output(self._late(), F.col("commit_date").desc(), "author", "repo_name", "message")

    def _late_pairs(self) -> DataFrame:
        """Each absent author with each repository they have an after row in, from
        the per-author-and-repository status (no second pass over the rows)."""
        status = self.author_repo_status()
        late = status.where(F.col("after_commits") > 0).join(self._absent(), "author", "left_semi")
        return late.select("author", "repo_name")

    def _late_repos(self) -> DataFrame:
        """Repositories with an after row of an absent author."""
        return self._late_pairs().select("repo_name").distinct()

    def late_repos(self) -> DataFrame:
        return self._late_repos().orderBy("repo_name")

    def _repo_author_pairs(self) -> DataFrame:
        """Distinct (repository, author) pairs of scoped rows at any date,
        with their row counts; aggregated before any join so a hot
        repository shrinks to one row per author first."""
        return count_by(self.scoped_any_date(), ["repo_name", "author"])

    def _late_repo_collaborators(self) -> DataFrame:
        return self._repo_author_pairs().join(self._late_repos(), "repo_name", "left_semi").select(
            "repo_name", "author"
        )

    def late_repo_collaborators(self) -> DataFrame:
        return self._late_repo_collaborators().orderBy("repo_name", "author")

    def _rosters(self) -> DataFrame:
        return self._late_repo_collaborators().groupBy("repo_name").agg(
            F.count(F.lit(1)).alias("num_collaborators"),
            F.array_join(F.array_sort(F.collect_list("author")), ", ").alias("collaborators"),
        )

    def repo_rosters(self) -> DataFrame:
        return self._rosters().orderBy("repo_name")

    def sprint_summary(self) -> DataFrame:
        """Row counts of the latest-commit, absent-author and late-repository
        reports as one row (zeros when nothing qualifies)."""
        latest = rows_at_group_max(self.on_time().select(*COMMIT_COLUMNS), ["repo_name"], "commit_date")
        tagged = (
            latest.select(F.lit(0).alias("kind"))
            .unionByName(self._absent().select(F.lit(1).alias("kind")))
            .unionByName(self._late_repos().select(F.lit(2).alias("kind")))
        )
        return tagged.agg(
            F.count(F.when(F.col("kind") == 0, 1)).alias("num_latest_commits"),
            F.count(F.when(F.col("kind") == 1, 1)).alias("num_absent_authors"),
            F.count(F.when(F.col("kind") == 2, 1)).alias("num_late_repos"),
        )

    # ---- the same answers through the other join forms -------------------
    def latest_commit_per_repo_by_join(self) -> DataFrame:
        """``latest_commit_per_repo`` as an aggregate of maxima joined back on
        (repository, instant); two scans, equal result."""
        rows = rows_at_group_max_by_join(self.on_time().select(*COMMIT_COLUMNS), ["repo_name"], "commit_date")
        return rows.orderBy("repo_name", "commit_date", "author", "message")

    def absent_authors_by_anti_join(self) -> DataFrame:
        """``absent_authors`` as the authors of after rows minus the authors
        of active rows (a left anti join on the distinct authors)."""
        after = self.after().select("author").distinct()
        return after.join(self._active_authors(), "author", "left_anti").orderBy("author")

    def late_commits_by_semi_join(self) -> DataFrame:
        """``late_commits`` as after rows whose author is in the anti-joined
        absent set (a left semi join)."""
        absent = self.after().select("author").distinct().join(self._active_authors(), "author", "left_anti")
        rows = self.after().join(absent, "author", "left_semi").select(*LATE_COLUMNS)
        return sort_output(rows, F.col("commit_date").desc(), "author", "repo_name", "message")

    # ---- details on late people -----------------------------------------
    def late_commit_delays(self) -> DataFrame:
        delay = F.unix_seconds(F.col("commit_date")) - F.unix_seconds(F.lit(self.sprint.deadline))
        return sort_output(
            self._late().withColumn("delay_seconds", delay.cast("bigint")),
            F.col("commit_date").desc(), "author", "repo_name", "message",
        )

    def absent_author_late_profile(self) -> DataFrame:
        return (
            self._late()
            .groupBy("author")
            .agg(
                F.min("commit_date").alias("first_late_date"),
                F.max("commit_date").alias("last_late_date"),
                F.count(F.lit(1)).alias("num_late_commits"),
                F.count_distinct("repo_name").alias("num_late_repos"),
            )
            .orderBy("author")
        )

    def absent_author_collaborators(self) -> DataFrame:
        """For each absent person and repository they committed to late, the
        other people of that repository (at any date).

        The result grows with the square of a repository's people, so its rows are
        never shuffled.  Only the late pairs are sorted; each then meets the sorted
        people of its repository, which keeps the whole result in order."""
        rosters = (
            self._late_repo_collaborators()
            .groupBy("repo_name")
            .agg(F.array_sort(F.collect_list("author")).alias("collaborators"))
            .checkpoint()
        )
        names = rosters.agg(F.sum(F.size("collaborators"))).first()[0] or 0
        columns = ["author", "repo_name", "collaborator"]
        pairs = self._late_pairs()
        if names <= MAX_BROADCAST_NAMES:
            # A fixed number of parts, since few pairs can stand for very many rows.
            # The checkpoint keeps their order, which the planner drops below a join.
            parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            order = ["author", "repo_name"]
            pairs = pairs.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
            rosters = F.broadcast(rosters)
        found = pairs.join(rosters, "repo_name").select("author", "repo_name", F.explode("collaborators").alias("collaborator"))
        found = found.where(F.col("collaborator") != F.col("author"))
        return found if names <= MAX_BROADCAST_NAMES else found.orderBy(*columns)

    # ---- repository views ---------------------------------------------
    def repo_author_pairs(self) -> DataFrame:
        return self._repo_author_pairs().orderBy("repo_name", "author")

    def all_repo_rosters(self) -> DataFrame:
        return (
            self._repo_author_pairs()
            .groupBy("repo_name")
            .agg(
                F.count(F.lit(1)).alias("num_collaborators"),
                F.array_sort(F.collect_list("author")).alias("collaborators"),
            )
            .orderBy("repo_name")
        )

    def repo_authors(self, repo_name: str) -> DataFrame:
        """Distinct kept authors of one repository (exact name), any date."""
        return (
            self.kept_any_date()
            .where(F.col("repo_name") == F.lit(repo_name))
            .select("author")
            .distinct()
            .orderBy("author")
        )

    # ---- one-row counts ---------------------------------------------------
    def scoped_commit_count(self) -> DataFrame:
        t = F.col("commit_date")
        start, deadline = F.lit(self.sprint.start), F.lit(self.sprint.deadline)
        return self.scoped().agg(
            F.count(F.lit(1)).alias("num_scoped"),
            F.count(F.when((t >= start) & (t <= deadline), 1)).alias("num_on_time"),
            F.count(F.when((t >= start) & (t < deadline), 1)).alias("num_active"),
            F.count(F.when(t >= deadline, 1)).alias("num_after"),
        )

    def scoped_repo_count(self) -> DataFrame:
        """Distinct repositories and authors, overall and on time.  Each key
        is grouped once (no multi-distinct expansion of the input rows)."""
        t = F.col("commit_date")
        on_time = (t >= F.lit(self.sprint.start)) & (t <= F.lit(self.sprint.deadline))
        repos = self.scoped().groupBy("repo_name").agg(F.bool_or(on_time).alias("hit"))
        authors = self.scoped().groupBy("author").agg(F.bool_or(on_time).alias("hit"))
        kind, hit = F.col("kind"), F.col("hit")
        tagged = repos.select(F.lit(0).alias("kind"), "hit").unionByName(authors.select(F.lit(1).alias("kind"), "hit"))
        return tagged.agg(
            F.count(F.when(kind == 0, 1)).alias("num_repos"),
            F.count(F.when(kind == 1, 1)).alias("num_authors"),
            F.count(F.when((kind == 0) & hit, 1)).alias("num_on_time_repos"),
            F.count(F.when((kind == 1) & hit, 1)).alias("num_on_time_authors"),
        )
