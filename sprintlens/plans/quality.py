"""Data-quality views of the raw commit table.

These look at the input as it arrives: how dates are written, which rows
cannot be used, where scope rules remove rows, exact repeats, and author
names that probably denote one person.  None of them changes the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.names import fold_name
from sprintlens.functions.timestamps import local_time_text
from sprintlens.operators import scope as sc
from sprintlens.operators.normalize import parse_failures, with_commit_time, with_date_form
from sprintlens.params import DEFAULT_SCOPE, Scope

RAW_COLUMNS = ("repo_name", "author", "date", "message")


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Rows whose date text is present but not a valid time (quarantine)."""
    return parse_failures(raw)


def date_format_profile(raw: DataFrame) -> DataFrame:
    """Row counts per recognised date form, plus ``invalid`` and ``null``."""
    return with_date_form(raw).groupBy("date_form").agg(F.count(F.lit(1)).alias("num_rows")).orderBy(
        F.col("num_rows").desc(), "date_form"
    )


def duplicate_commits(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice (NULL equals NULL), with their
    number of copies.  Nothing is removed."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("num_copies"))
        .where(F.col("num_copies") >= 2)
        .orderBy(F.col("num_copies").desc(), *[F.col(c).asc_nulls_first() for c in RAW_COLUMNS])
    )


def scope_audit(raw: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row of counts explaining where commits go (one pass over the table)."""
    author, repo, date = F.col("author"), F.col("repo_name"), F.col("date")
    excluded = author.isin(list(scope.excluded_authors)) if scope.excluded_authors else F.lit(False)
    matches = sc.repo_matches(repo, scope.repo_patterns)
    kept = author.isNotNull() & ~excluded
    scoped = kept & repo.isNotNull() & matches
    bad_date = date.isNotNull() & F.col("commit_date").isNull()

    def n(cond):
        return F.count(F.when(cond, 1))

    return with_commit_time(raw).agg(
        F.count(F.lit(1)).alias("total_rows"),
        n(author.isNull()).alias("null_author"),
        n(author.isNotNull() & excluded).alias("excluded_author"),
        n(repo.isNull()).alias("null_repo"),
        n(repo.isNotNull() & ~matches).alias("out_of_scope"),
        n(date.isNull()).alias("null_date"),
        n(bad_date).alias("bad_date"),
        n(scoped).alias("scoped_rows"),
    )


def author_name_variants(raw: DataFrame) -> DataFrame:
    """Folded names shared by two or more distinct raw author strings.

    Rows are first counted per raw name (partial aggregation), so the fold
    runs once per distinct name and never on the commit rows themselves.
    """
    per_name = raw.where(F.col("author").isNotNull()).groupBy("author").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_name.withColumn("folded_name", fold_name("author"))
        .groupBy("folded_name")
        .agg(
            F.array_sort(F.collect_list("author")).alias("variants"),
            F.count(F.lit(1)).alias("num_variants"),
            F.sum("rows").alias("num_rows"),
        )
        .where(F.col("num_variants") >= 2)
        .orderBy("folded_name")
    )


def local_commit_times(raw: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """Each row with a valid time, with its wall-clock text in ``zone``."""
    rows = with_commit_time(raw).where(F.col("commit_date").isNotNull())
    return rows.select(
        "repo_name", "author", "commit_date", local_time_text("commit_date", zone).alias("local_time"), "message"
    )
