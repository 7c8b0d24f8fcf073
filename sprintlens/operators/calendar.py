"""Joining commits with a sprint calendar.

Two kinds of conditions occur:

* window conditions (``S <= t <= E`` or ``S <= t < E``) are answered with an
  equi-join on the UTC day: each sprint is expanded into the days it touches
  and commits join on their own day, then the exact bounds are checked.
  The expanded calendar is tiny, so adaptive execution broadcasts it by its
  measured size and falls back to a sort-merge join beyond the threshold;
  no commit is compared with a sprint it cannot belong to.
* unbounded conditions (``t >= E``) have no day range.  They are only ever
  evaluated on per-author aggregates (one row per author, or per author and
  number of deadlines passed), against a calendar whose size is checked before it is
  broadcast.  A calendar above the bound is processed in chunks, each under
  the bound, and the per-sprint results are concatenated.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions.timestamps import utc_day, utc_instant

# Largest number of sprints broadcast at once for non-equi conditions.
MAX_BROADCAST_SPRINTS = 5_000


def sprint_bounds(sprints: DataFrame) -> DataFrame:
    """One row per calendar row: UTC start and deadline instants and whether
    the sprint can be evaluated.  An unknown zone or a malformed cut-off
    gives NULL instants; a start after the deadline is flagged invalid."""
    zone = F.col("time_zone")
    start = utc_instant(F.col("start_date"), F.lit("00:00:00"), zone)
    deadline = utc_instant(F.col("end_date"), F.col("cutoff_time"), zone)
    both = start.isNotNull() & deadline.isNotNull()
    return sprints.select(
        F.col("sprint_id").cast("bigint").alias("sprint_id"),
        "sprint_name",
        F.when(both, start).alias("start_ts"),
        F.when(both, deadline).alias("deadline_ts"),
        F.coalesce(both & (start <= deadline), F.lit(False)).alias("is_valid"),
    )


def valid_sprints(bounds: DataFrame) -> DataFrame:
    return bounds.where(F.col("is_valid")).select("sprint_id", "start_ts", "deadline_ts")


def sprint_days(valid: DataFrame) -> DataFrame:
    """(sprint_id, start_ts, deadline_ts, day) for every UTC day a sprint touches."""
    return valid.withColumn("day", F.explode(F.sequence(utc_day("start_ts"), utc_day("deadline_ts"))))


def rows_in_windows(rows: DataFrame, valid: DataFrame, include_deadline: bool = True) -> DataFrame:
    """Rows tagged with every sprint whose window contains their
    ``commit_date``: ``[S, E]`` or, without the deadline, ``[S, E)``."""
    t = F.col("commit_date")
    upper = (t <= F.col("deadline_ts")) if include_deadline else (t < F.col("deadline_ts"))
    return (
        rows.where(t.isNotNull())
        .withColumn("day", utc_day("commit_date"))
        .join(sprint_days(valid), "day")
        .where((t >= F.col("start_ts")) & upper)
        .drop("day")
    )


def per_calendar_chunk(valid: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``build`` on the broadcast calendar, split into chunks of at most
    ``MAX_BROADCAST_SPRINTS`` sprints when it is larger.  ``build`` must
    compute each sprint's rows independently of the other sprints."""
    n = valid.count()
    chunks = max(1, math.ceil(n / MAX_BROADCAST_SPRINTS))
    if chunks == 1:
        return build(F.broadcast(valid))
    parts = [
        build(F.broadcast(valid.where(F.pmod(F.xxhash64("sprint_id"), F.lit(chunks)) == i)))
        for i in range(chunks)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def deadline_days(valid: DataFrame) -> DataFrame:
    """(day, before, deadlines) from the first deadline's UTC day to the day
    after the last one: how many distinct deadlines lie before the day, and
    those on it."""
    per_day = valid.groupBy(utc_day("deadline_ts").alias("first_day")).agg(F.collect_set("deadline_ts").alias("own"))
    w = Window.orderBy("first_day")
    earlier = F.sum(F.size("own")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    until = F.coalesce(F.date_sub(F.lead("first_day").over(w), 1), F.date_add("first_day", 1))
    spans = per_day.select("first_day", "own", F.coalesce(earlier, F.lit(0)).alias("earlier"), until.alias("until"))
    days = spans.withColumn("day", F.explode(F.sequence("first_day", "until")))
    on_day = F.col("day") == F.col("first_day")
    return days.select(
        "day",
        F.when(on_day, F.col("earlier")).otherwise(F.col("earlier") + F.size("own")).cast("int").alias("before"),
        F.when(on_day, F.col("own")).otherwise(F.slice("own", 1, 0)).alias("deadlines"),
    )


def with_passed_deadlines(rows: DataFrame, valid: DataFrame, keep_early: bool = False) -> DataFrame:
    """Rows with ``passed``, the number of distinct deadlines at or before their
    ``commit_date``; rows before every deadline are dropped unless ``keep_early``.

    An equi-join on the UTC day: a row is compared only with deadlines on its
    own day.  All days after the last deadline count as the one after it."""
    last = valid.agg(F.date_add(F.max(utc_day("deadline_ts")), 1).alias("day")).first()["day"]
    day = F.least(utc_day("commit_date"), F.lit(last).cast("date"))
    on_day = F.size(F.filter("deadlines", lambda d: d <= F.col("commit_date")))
    passed = F.coalesce(F.col("before") + on_day, F.lit(0))
    found = rows.withColumn("day", day).join(deadline_days(valid), "day", "left" if keep_early else "inner")
    found = found.withColumn("passed", passed).drop("day", "before", "deadlines")
    return found if keep_early else found.where("passed > 0")


def deadline_rank(valid: DataFrame) -> DataFrame:
    """Each sprint with the rank of its deadline among the distinct deadlines
    (1 for the earliest), to compare with ``passed``."""
    ranks = valid.select("deadline_ts").distinct().withColumn(
        "deadline_rank", F.row_number().over(Window.orderBy("deadline_ts")).cast("int")
    )
    return valid.join(ranks, "deadline_ts")


def next_sprints(valid: DataFrame) -> DataFrame:
    """(sprint_id, next_sprint_id): for each sprint the other one that starts
    first at or after its deadline, ties to the lowest id; NULL without one.

    Starts and deadlines are sorted together once, latest first, so the last
    start seen before a deadline is the one looked for."""
    order = Window.orderBy("start_ts", "sprint_id")
    starts = valid.select(
        F.col("start_ts").alias("at"),
        F.lit(1).alias("is_start"),
        "sprint_id",
        F.struct(F.col("sprint_id").alias("id"), F.lead("sprint_id").over(order).alias("following")).alias("start"),
    )
    deadlines = valid.select(F.col("deadline_ts").alias("at"), F.lit(0).alias("is_start"), "sprint_id")
    latest_first = Window.orderBy(F.desc("at"), F.desc("is_start"), F.desc("sprint_id"))
    seen = F.last("start", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = starts.unionByName(deadlines, allowMissingColumns=True).withColumn("seen", seen).where("is_start = 0")
    # A sprint that ends as it starts meets its own start first.
    own = F.col("seen.id") == F.col("sprint_id")
    return found.select("sprint_id", F.when(own, F.col("seen.following")).otherwise(F.col("seen.id")).alias("next_sprint_id"))
