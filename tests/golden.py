"""A small hand-made commit table covering the boundary, tie and scope
traps.  Every row is made up for the tests."""

from datetime import datetime

from sprintlens.sources.tables import COMMITS_SCHEMA

GOLDEN_ROWS = [
    ("alpha-INTERNO", "ana", "2025-03-05T00:00:00Z", "m01"),  # exactly at the start
    ("alpha-INTERNO", "ana", "2025-03-14T20:00:00Z", "m02"),  # latest in its repository
    ("alpha-INTERNO", "bruno", "2025-03-14T17:00:00-03:00", "m03"),  # ties with m02 through its offset
    ("alpha-INTERNO", "Org Bot", "2025-03-15T01:00:00Z", "m04"),  # excluded, must not set the maximum
    ("alpha-INTERNO", "ana", "2025-03-16T10:00:00Z", "m05"),  # after the deadline, but active
    ("beta-publico", "carla", "2025-03-15 04:59:59", "m06"),  # exactly at the deadline
    ("beta-publico", "davi", "2025-03-04T23:59:59Z", "m07"),  # before the start, then silent
    ("beta-publico", "Course Staff", "2025-03-20T12:00:00Z", "m08"),  # excluded
    ("gamma-Interno", "Érica", "2025-03-15T02:00:00-03:00", "m09"),  # one second late
    ("sandbox", "Érica", "2025-03-10T12:00:00Z", "m10"),  # out of scope, clears nobody
    ("gamma-Interno", "bruno", "2025-03-18T09:00:00Z", "m11"),  # cleared in another repository
    ("gamma-Interno", "Zeca", "2025-06-01T00:00:00Z", "m12"),  # lateness has no upper bound
    ("delta-PÚBLICO", "fabio", "2025-03-16T00:00:00Z", "m13"),  # the accent puts it out of scope
    ("eps-INTERNO-PUBLICO", "org bot", "2025-03-06T08:00:00Z", "m14"),  # case-sensitive exclusion
    ("eps-INTERNO-PUBLICO", "org bot", "2025-03-06T08:00:00Z", "m14"),  # exact repeat, kept
    ("eps-INTERNO-PUBLICO", "ana", "2025-03-05T12:00:00Z", "m16"),
]

DIRTY_ROWS = [
    ("alpha-INTERNO", None, "2025-03-10T00:00:00Z", "d1"),
    (None, "Zeca", "2025-03-10T00:00:00Z", "d2"),
    ("gamma-Interno", "hugo", "not a date", "d3"),
    ("alpha-INTERNO", "ana", None, "d4"),
]


def golden(spark, dirty=False):
    rows = GOLDEN_ROWS + (DIRTY_ROWS if dirty else [])
    return spark.createDataFrame(rows, COMMITS_SCHEMA)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)
