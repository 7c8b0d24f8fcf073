"""How long absent people took to deliver, for any period of the calendar.

Each sprint's delays are kept as a KLL sketch, a summary of bounded size whose
quantiles are off by a small part in rank.  Sketches can be merged, so a period of
several sprints is answered from their summaries, without the commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.operators import calendar as cal
from sprintlens.plans.calendar import CalendarAnalysis

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Numbers that a sketch keeps on its top level: an error of about 0.2% in rank.
SKETCH_SIZE = 2_000
SUMMARIES = "sprint_id long, start_ts timestamp, num_delays long, delays binary"


def first_late_delays(a: CalendarAnalysis) -> DataFrame:
    """(sprint_id, author, delay_seconds): from the deadline to the first commit at
    or after it, for everybody absent.  Commits are first reduced to the earliest of
    each person between two neighbouring deadlines."""
    rows = cal.with_passed_deadlines(a.timed().select("author", "commit_date"), a.valid())
    earliest = rows.groupBy("author", "passed").agg(F.min("commit_date").alias("first"))
    absent = a.absences().join(cal.deadline_rank(a.valid()).select("sprint_id", "deadline_rank"), "sprint_id")
    late = absent.join(earliest, "author").where(F.col("passed") >= F.col("deadline_rank"))
    first = late.groupBy("sprint_id", "author", "deadline_ts").agg(F.min("first").alias("first"))
    delay = F.unix_seconds("first") - F.unix_seconds("deadline_ts")
    return first.select("sprint_id", "author", delay.alias("delay_seconds"))


def write_delay_summaries(a: CalendarAnalysis, path: str) -> None:
    """One summary for each valid sprint, replaced on every run."""
    delays = first_late_delays(a).groupBy("sprint_id").agg(
        F.count(F.lit(1)).alias("num_delays"), F.kll_sketch_agg_bigint("delay_seconds", SKETCH_SIZE).alias("delays")
    )
    rows = a.valid().select("sprint_id", "start_ts").join(delays, "sprint_id", "left").na.fill(0, ["num_delays"])
    rows.write.mode("overwrite").parquet(path)


def late_delay_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Percentiles of the delays, in seconds, for every run of consecutive sprints with
    a delay, from the summaries in ``path``: ``first_sprint_id``, ``last_sprint_id``,
    ``num_delays``, ``p50``, ``p90`` and ``p99``.

    Sprints follow their start, then their id.  For n sprints this merges about n^3 / 6
    summaries, so ask for parts of a calendar of many hundreds."""
    summaries = spark.read.schema(SUMMARIES).parquet(path)
    # The calendar is one small table, so one task numbers it.
    place = F.row_number().over(Window.orderBy("start_ts", "sprint_id"))
    placed = summaries.withColumn("place", place).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()))
    firsts = placed.where("num_delays > 0").withColumn("first", F.explode(F.sequence(F.lit(1), F.col("place"))))
    covered = firsts.withColumn("last", F.explode(F.sequence("place", F.col("n").cast("int"))))
    periods = covered.groupBy("first", "last").agg(
        F.sum("num_delays").alias("num_delays"), F.kll_merge_agg_bigint("delays", SKETCH_SIZE).alias("delays")
    )
    ids = [placed.select(F.col("place").alias(c), F.col("sprint_id").alias(f"{c}_sprint_id")) for c in ("first", "last")]
    found = [F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()]
    named = periods.join(ids[0], "first").join(ids[1], "last")
    return named.select("first_sprint_id", "last_sprint_id", "num_delays", *found).orderBy("first_sprint_id", "last_sprint_id")
