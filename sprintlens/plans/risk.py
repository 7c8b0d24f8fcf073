"""Absence risk: how likely a person is to go silent in the next sprint.

The score is a smoothed, recency-weighted absence rate over the sprints whose
deadline came after the person's first commit.  A sprint in which they were not
active counts as an absence, also when they never came back.  Sprint ``i``
sprints before the most recent one weighs ``decay ** i``, and a prior of
``prior_weight`` pseudo-sprints at the overall absence rate keeps people with a
short history near the average:

    score = (sum(w * absent) + prior_weight * base_rate) / (sum(w) + prior_weight)

``as_of`` restricts both the calendar and the commits to what was known at
that instant, which is how the score is validated on held-out sprints.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.operators.calendar import per_calendar_chunk
from sprintlens.params import DEFAULT_SCOPE, Scope, _as_utc
from sprintlens.plans.calendar import CalendarAnalysis


def absence_risk_scores(
    commits: DataFrame,
    sprints: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    as_of: datetime | None = None,
    decay: float = 0.9,
    prior_weight: float = 2.0,
) -> DataFrame:
    cal = CalendarAnalysis(commits, sprints, scope)
    if as_of is not None:
        cutoff = F.lit(_as_utc(as_of))
        cal = CalendarAnalysis(cal.commits.where(F.col("commit_date") < cutoff), sprints, scope)
        valid = cal.valid().where(F.col("deadline_ts") < cutoff)
    else:
        valid = cal.valid()
    # The calendar is small; ordering it needs no partitioning.
    order = valid.select(
        "sprint_id", F.dense_rank().over(Window.orderBy(F.col("deadline_ts").desc())).alias("age")
    )
    first = cal.timed().groupBy("author").agg(F.min("commit_date").alias("first_commit"))

    def build(sprints: DataFrame) -> DataFrame:
        return first.join(sprints, F.col("first_commit") < F.col("deadline_ts")).select("sprint_id", "author")

    active = cal.active_pairs().withColumn("active", F.lit(True))
    participated = (
        per_calendar_chunk(valid, build)
        .join(active, ["sprint_id", "author"], "left")
        .withColumn("is_absent", F.col("active").isNull())
        .join(order, "sprint_id")
    )
    absent = F.col("is_absent").cast("double")
    weight = F.pow(F.lit(decay), F.col("age") - F.lit(1))
    per_author = participated.groupBy("author").agg(
        F.count(F.lit(1)).alias("num_sprints"),
        F.sum(absent).cast("bigint").alias("num_absences"),
        F.sum(weight * absent).alias("weighted_absent"),
        F.sum(weight).alias("weighted_total"),
        F.min_by("is_absent", "age").alias("absent_last_time"),
    )
    base = participated.agg(F.coalesce(F.avg(absent), F.lit(0.0)).alias("base_rate"))
    scored = per_author.join(F.broadcast(base), how="inner", on=F.lit(True)).withColumn(
        "risk_score",
        (F.col("weighted_absent") + F.lit(prior_weight) * F.col("base_rate"))
        / (F.col("weighted_total") + F.lit(prior_weight)),
    )
    return scored.select(
        "author", "num_sprints", "num_absences", "absent_last_time", "risk_score"
    ).orderBy(F.col("risk_score").desc(), "author")
