"""Alerts about silent people over made-up commits that arrive in several files."""

import time
from datetime import date, datetime, timedelta, timezone

import pytest

from sprintlens.sources.tables import COMMITS_SCHEMA, SPRINTS_SCHEMA
from sprintlens.streaming.alerts import AbsenceAlerts

UTC = timezone.utc
ALL_OVER = datetime(9999, 1, 1, tzinfo=UTC)
CALENDAR = [
    (1, "one", date(2025, 1, 1), date(2025, 1, 10), "04:59:59", None),
    (2, "two", date(2025, 2, 1), date(2025, 2, 10), "04:59:59", None),
    (3, "reversed", date(2025, 3, 10), date(2025, 3, 1), "04:59:59", None),
]
BATCHES = [
    [("ana", "2024-12-01"), ("bruno", "2024-12-01"), ("carla", "2025-01-15"), ("Org Bot", "2024-12-01"), ("ana", "no date")],
    [("ana", "2025-01-05"), ("bruno", "2025-02-10T04:59:59Z"), ("bruno", "2024-12-01")],
    [("carla", "2025-02-10T04:59:58Z"), ("carla", "2024-12-31T23:59:59Z"), ("ana", "2025-01-01T00:00:00Z")],
]
# What stands after each batch: late arrivals withdraw alerts and raise others.
STANDING = [
    {(1, "ana"), (2, "ana"), (1, "bruno"), (2, "bruno"), (2, "carla")},
    {(2, "ana"), (1, "bruno"), (2, "bruno")} | {(2, "carla")},
    {(2, "ana"), (1, "bruno"), (2, "bruno"), (1, "carla")},
]


def _arrive(spark, rows, path):
    table = spark.createDataFrame([("a-INTERNO", author, at, "m") for author, at in rows], COMMITS_SCHEMA)
    table.coalesce(1).write.mode("append").parquet(path)


@pytest.fixture
def sprints(spark):
    return spark.createDataFrame(CALENDAR, SPRINTS_SCHEMA)


def test_alerts_are_raised_and_withdrawn_across_restarts(spark, scratch, sprints):
    for rows, standing in zip(BATCHES, STANDING):
        _arrive(spark, rows, f"{scratch}/raw")
        # A new object each time, as after a restart.
        live = AbsenceAlerts(spark, f"{scratch}/raw", f"{scratch}/out", sprints, over=ALL_OVER)
        live.run_available()
        assert {tuple(r) for r in live.alerts().collect()} == standing
    live.run_available()
    events = [tuple(r) for r in live.events().collect()]
    assert len(events) == len(set(events)) and (1, "ana", False) in events

    early = AbsenceAlerts(spark, f"{scratch}/raw", f"{scratch}/early", sprints, over=datetime(2025, 2, 1, tzinfo=UTC))
    early.run_available()
    assert {tuple(r) for r in early.alerts().collect()} == {a for a in STANDING[2] if a[0] == 1}


def test_a_timer_raises_alerts_while_nothing_arrives(spark, scratch):
    end = datetime.now(UTC).replace(microsecond=0) + timedelta(seconds=25)
    calendar = [(1, "now", end.date() - timedelta(1), end.date(), end.strftime("%H:%M:%S"), None)]
    _arrive(spark, [("ana", "2024-12-01"), ("bruno", "2024-12-01"), ("bruno", (end - timedelta(hours=1)).isoformat())], f"{scratch}/raw")
    live = AbsenceAlerts(spark, f"{scratch}/raw", f"{scratch}/out", spark.createDataFrame(calendar, SPRINTS_SCHEMA))
    query = live.start("1 second")
    try:
        until = time.monotonic() + 100
        while live.alerts().isEmpty() and time.monotonic() < until:
            time.sleep(2)
    finally:
        query.stop()
    assert [tuple(r) for r in live.alerts().collect()] == [(1, "ana")]
    assert datetime.now(UTC) > end
