"""Loading a table folder: commits plus the parameter tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sprintlens.operators.scope import load_scope
from sprintlens.params import Scope
from sprintlens.session import configure
from sprintlens.sources.commit_table import CommitTable
from sprintlens.sources.tables import read_table

# Session setting: the folder of a stored commit table, relative to the table folder.
STORED_COMMITS = "spark.sprintlens.storedCommits"


@dataclass
class Inputs:
    commits: DataFrame
    scope: Scope
    sprints: DataFrame


def load_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    """Commits, the scope read from ``repo_patterns`` and
    ``excluded_authors``, and the sprint calendar.

    If the session setting ``spark.sprintlens.storedCommits`` names a ``CommitTable``,
    commits come from its latest version: their time is parsed already, and window
    filters skip whole months.  Whoever names the table also updates it.  Without the
    setting, or before the table's first load, the raw commits are read, and the
    reports parse the time only where they use it."""
    configure(spark)
    name = spark.conf.get(STORED_COMMITS, None)
    stored = CommitTable(spark, os.path.join(base_dir, name)) if name else None
    commits = stored.read() if stored and stored.version() else read_table(spark, base_dir, "commits")
    scope = load_scope(read_table(spark, base_dir, "repo_patterns"), read_table(spark, base_dir, "excluded_authors"))
    return Inputs(commits, scope, read_table(spark, base_dir, "sprints"))
