"""Scope rules and sprint windows as DataFrame filters.

``kept`` drops NULL and excluded authors, ``scoped`` keeps kept rows of
repositories matching a pattern.  The window filters compare the parsed
``commit_date`` with typed timestamp literals, so on a normalised table
(where ``commit_date`` is a stored column) they reach the Parquet reader as
pushed filters and, through ``commit_month``, as partition filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.params import Scope, Sprint

# Above this many patterns, one regular expression replaces the chain of ORs,
# whose depth the planner could not handle.
MAX_CHAINED_PATTERNS = 20


def _as_regex(pattern: str) -> str:
    """The regular expression of a ``LIKE`` pattern."""
    parts, quoted = [], False
    for char in pattern:
        if quoted or char not in "%_\\":
            parts.append(char if char.isalnum() else f"\\x{{{ord(char):x}}}")
            quoted = False
        elif char == "\\":
            quoted = True
        else:
            parts.append(".*" if char == "%" else ".")
    return "".join(parts)


def repo_matches(repo: Column, patterns: tuple[str, ...]) -> Column:
    """True when the name matches any pattern, ignoring letter case only."""
    if not patterns:
        return F.lit(False)
    if len(patterns) > MAX_CHAINED_PATTERNS:
        return F.lower(repo).rlike("(?s)^(?:" + "|".join(_as_regex(p.lower()) for p in patterns) + ")\\z")
    return reduce(lambda a, b: a | b, [repo.ilike(p) for p in patterns])


def kept(commits: DataFrame, scope: Scope) -> DataFrame:
    """Rows whose author is present and not exactly an excluded name."""
    author = F.col("author")
    cond = author.isNotNull()
    if scope.excluded_authors:
        cond = cond & ~author.isin(list(scope.excluded_authors))
    return commits.where(cond)


def scoped(commits: DataFrame, scope: Scope) -> DataFrame:
    """Kept rows of repositories that match at least one scope pattern."""
    repo = F.col("repo_name")
    return kept(commits, scope).where(repo.isNotNull() & repo_matches(repo, scope.repo_patterns))


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _month(value) -> Column:
    return F.lit(value.date().replace(day=1))


def _months(rows: DataFrame, first=None, last=None) -> Column:
    """Month-partition bounds implied by a time window, when the rows come
    from the normalised table (partitioned by ``commit_month``): they let
    the scan skip whole months.  The exact time test still follows."""
    if "commit_month" not in rows.columns:
        return F.lit(True)
    month = F.col("commit_month")
    cond = F.lit(True)
    if first is not None:
        cond = cond & (month >= _month(first))
    if last is not None:
        cond = cond & (month <= _month(last))
    return cond


def on_time(rows: DataFrame, sprint: Sprint) -> DataFrame:
    """``S <= t <= E``: both bounds included."""
    t = F.col("commit_date")
    return rows.where(
        _months(rows, sprint.start, sprint.deadline) & (t >= _ts(sprint.start)) & (t <= _ts(sprint.deadline))
    )


def active(rows: DataFrame, sprint: Sprint) -> DataFrame:
    """``S <= t < E``: a commit exactly at the deadline does not count."""
    t = F.col("commit_date")
    return rows.where(
        _months(rows, sprint.start, sprint.deadline) & (t >= _ts(sprint.start)) & (t < _ts(sprint.deadline))
    )


def after_deadline(rows: DataFrame, sprint: Sprint) -> DataFrame:
    """``t >= E``, with no upper bound."""
    return rows.where(_months(rows, sprint.deadline) & (F.col("commit_date") >= _ts(sprint.deadline)))


def since_start(rows: DataFrame, sprint: Sprint) -> DataFrame:
    """``t >= S``: every row that can be active or after."""
    return rows.where(_months(rows, sprint.start) & (F.col("commit_date") >= _ts(sprint.start)))


def load_scope(patterns: DataFrame, excluded: DataFrame) -> Scope:
    """Read the scope from its two parameter tables.

    Both are configuration, not data that grows with the commits.  They are read
    in one job and inlined as literals, so that Catalyst can fold them into the
    scan filters.
    """
    tagged = patterns.select(F.lit("pattern").alias("kind"), F.col("pattern").alias("value")).unionByName(
        excluded.select(F.lit("author").alias("kind"), F.col("author").alias("value"))
    )
    rows = tagged.where(F.col("value").isNotNull()).distinct().collect()
    values = {"pattern": [], "author": []}
    for kind, value in rows:
        values[kind].append(value)
    return Scope(tuple(sorted(values["pattern"])), tuple(sorted(values["author"])))
