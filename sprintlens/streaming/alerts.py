"""Alerts about people who were silent in a sprint, while commits arrive as a stream.

Someone who committed before a sprint and not during it is reported as soon as its
deadline has passed, without waiting for a later commit.  Commits arrive in any
order, so an alert can be withdrawn, or raised late by an old commit.

For each person the stream keeps the first commit, the sprints they were active in and
the alerts that stand.  A timer for the next deadline raises alerts while nothing
arrives.  Every raise and withdrawal is one row of a table that Spark's file sink
writes exactly once, so restarts neither lose nor repeat any.
"""

from __future__ import annotations

import os
import time
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from sprintlens.operators import scope as sc
from sprintlens.operators.calendar import sprint_bounds, valid_sprints
from sprintlens.operators.normalize import with_commit_time
from sprintlens.params import DEFAULT_SCOPE, Scope
from sprintlens.sources.sinks import path_exists
from sprintlens.streaming.ingest import read_commit_stream

EVENTS = "sprint_id long, author string, raised boolean"
PERSON = "first long, active array<long>, raised array<long>"
# State with timers is kept by this store.
STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


class Silence(StatefulProcessor):
    """Raises and withdraws one person's alerts.

    ``sprints`` lists (start, deadline, id) in order, in seconds.  ``over`` is the instant
    up to which deadlines have passed; ``None`` follows the clock with timers."""

    def __init__(self, sprints: list[tuple[int, int, int]], over: float | None) -> None:
        self._sprints, self._over = sprints, over
        self._deadlines = sorted({deadline for _, deadline, _ in sprints})

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._person = handle.getValueState("person", PERSON)

    def _settle(self, author: str, first: int, active: set[int], raised: set[int], now: float) -> Iterator[Row]:
        silent = {i for start, deadline, i in self._sprints if first < start and deadline <= now and i not in active}
        for sprint_id in sorted(silent ^ raised):
            yield Row(sprint_id=sprint_id, author=author, raised=sprint_id in silent)
        self._person.update((first, sorted(active), sorted(silent)))

    def _now(self, timer_values) -> float:
        return timer_values.getCurrentProcessingTimeInMs() / 1000 if self._over is None else self._over

    def _wait(self, now: float) -> None:
        ahead = bisect_right(self._deadlines, now)
        if self._over is None and ahead < len(self._deadlines):
            self._handle.registerTimer(self._deadlines[ahead] * 1000)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = self._person.get() if self._person.exists() else None
        first, active, raised = (held[0], set(held[1]), set(held[2])) if held else (None, set(), set())
        for row in rows:
            first = row.second if first is None else min(first, row.second)
            active.update(i for start, deadline, i in self._sprints if start <= row.second < deadline)
        now = self._now(timerValues)
        if not held:
            self._wait(now)
        yield from self._settle(key[0], first, active, raised, now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        first, active, raised = self._person.get()
        # The clock may stand a little before the timer's own time.
        now = max(self._now(timerValues), expiredTimerInfo.getExpiryTimeInMs() / 1000)
        self._wait(now)
        yield from self._settle(key[0], first, set(active), set(raised), now)


class AbsenceAlerts:
    """The alerts of a sprint calendar over the commit files of ``source_dir``.

    ``over`` tells which deadlines have passed: all up to an instant, or with ``None``
    those before the present time.  Keep to either ``start``, which runs on and uses
    timers, or ``run_available`` for one ``out_dir``: their stored state differs."""

    def __init__(
        self, spark: SparkSession, source_dir: str, out_dir: str, sprints: DataFrame, scope: Scope = DEFAULT_SCOPE,
        over: datetime | None = None, max_files_per_trigger: int | None = None,
    ) -> None:
        self.spark, self.scope = spark, scope
        self._source, self._files = source_dir, max_files_per_trigger
        self._events, self._checkpoint = (os.path.join(out_dir, name) for name in ("events", "_checkpoint"))
        # The calendar is configuration: it goes along with the program.
        bounds = valid_sprints(sprint_bounds(sprints)).select(F.unix_seconds("start_ts"), F.unix_seconds("deadline_ts"), "sprint_id")
        self._sprints, self._over = sorted(map(tuple, bounds.collect())), over and over.timestamp()

    def _start(self, over: float | None, trigger: dict) -> StreamingQuery:
        raw = read_commit_stream(self.spark, self._source, max_files_per_trigger=self._files)
        rows = sc.scoped(with_commit_time(raw), self.scope).where("commit_date is not null")
        events = rows.select("author", F.unix_seconds("commit_date").alias("second")).groupBy("author").transformWithState(
            Silence(self._sprints, over), EVENTS, "Append", "ProcessingTime" if over is None else "None"
        )
        writer = events.writeStream.format("parquet").option("path", self._events)
        writer = writer.option("checkpointLocation", self._checkpoint).trigger(**trigger)
        # A query copies the session's settings when it starts.
        before = self.spark.conf.get(STATE_STORE[0], None)
        self.spark.conf.set(*STATE_STORE)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(STATE_STORE[0]) if before is None else self.spark.conf.set(STATE_STORE[0], before)

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Starts the continuous query; the caller owns and stops it."""
        return self._start(self._over, {"processingTime": interval})

    def run_available(self) -> None:
        """Takes in every file that has arrived, then stops."""
        over = time.time() if self._over is None else self._over
        self._start(over, {"availableNow": True}).awaitTermination()

    def events(self) -> DataFrame:
        """(sprint_id, author, raised): every raise and, as false, every withdrawal."""
        if not path_exists(self.spark, self._events):
            return self.spark.createDataFrame([], EVENTS)
        return self.spark.read.schema(EVENTS).parquet(self._events)

    def alerts(self) -> DataFrame:
        """(sprint_id, author) of the alerts that stand."""
        standing = F.sum(F.when(F.col("raised"), 1).otherwise(-1)).alias("standing")
        found = self.events().groupBy("sprint_id", "author").agg(standing).where("standing > 0")
        return found.select("sprint_id", "author").orderBy("sprint_id", "author")
