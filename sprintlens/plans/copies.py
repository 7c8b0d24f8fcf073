"""Repositories that consist mostly of another one's commits, such as forks and mirrors.

Comparing all pairs of repositories is out of the question, and so is listing all
pairs that share some commit: a template's first commits are in thousands.  A
repository that has more than a given share of another one's commits must also have
one of its rarest ones.  So only the rarest commits of each repository look for
partners, and only pairs found that way are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.operators import scope as sc
from sprintlens.operators.normalize import with_commit_time
from sprintlens.operators.skew import in_own_stage
from sprintlens.params import DEFAULT_SCOPE, Scope

MIN_SHARE = 0.5


def copied_repositories(commits: DataFrame, scope: Scope = DEFAULT_SCOPE, min_share: float = MIN_SHARE) -> DataFrame:
    """One row for each ordered pair of repositories where ``source_repo`` has more than
    ``min_share`` of the commits of ``repo_name``: also ``num_commits``,
    ``num_shared`` and ``share``.

    A repository's commits are its distinct (author, time, message), NULL messages
    equal; rows without a valid time don't count."""
    rows = sc.scoped(with_commit_time(commits), scope).where("commit_date is not null")
    content = ["author", "commit_date", "message", F.col("message").isNull()]
    # Two independent hashes, 128 bits, stand for a commit.
    commit = F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
    # Written once: every step below reads it.
    own = rows.select("repo_name", commit.alias("commit")).distinct().checkpoint()
    sizes = own.groupBy("repo_name").agg(F.count(F.lit(1)).alias("num_commits"))
    spread = own.groupBy("commit").agg(F.count(F.lit(1)).alias("repos"))
    # Commits of one repository alone have no partner, but they count as its rarest.
    rarity = own.join(in_own_stage(spread, "commit"), "commit")
    shared = rarity.where("repos > 1").checkpoint()
    # The rarest commits, by whole classes of equal rarity: no repository is sorted.
    classes = rarity.groupBy("repo_name", "repos").agg(F.count(F.lit(1)).alias("n")).join(sizes, "repo_name")
    before = F.sum("n").over(Window.partitionBy("repo_name").orderBy("repos")) - F.col("n")
    needed = F.col("num_commits") - F.floor(F.lit(min_share) * F.col("num_commits"))
    rarest = classes.withColumn("before", before).where(F.col("before") < needed).select("repo_name", "repos")
    seekers = shared.join(in_own_stage(rarest, "repo_name", "repos"), ["repo_name", "repos"]).select("repo_name", "commit")
    holders = shared.select(F.col("repo_name").alias("source_repo"), "commit")
    pairs = seekers.join(holders, "commit").where("repo_name != source_repo").select("repo_name", "source_repo").distinct()
    both = (
        in_own_stage(pairs, "repo_name", "source_repo")
        .join(shared.select("repo_name", "commit"), "repo_name")
        .join(holders, ["source_repo", "commit"], "left_semi")
        .groupBy("repo_name", "source_repo")
        .agg(F.count(F.lit(1)).alias("num_shared"))
    )
    share = F.col("num_shared") / F.col("num_commits")
    return (
        both.join(sizes, "repo_name")
        .where(F.col("num_shared") > F.lit(min_share) * F.col("num_commits"))
        .select("repo_name", "source_repo", "num_commits", "num_shared", share.alias("share"))
        .orderBy("repo_name", "source_repo")
    )
