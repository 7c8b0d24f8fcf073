from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sprintlens.functions.timestamps import date_form, local_time_text, parse_commit_date, utc_month
from sprintlens.operators.normalize import normalize_commits
from sprintlens.sources.tables import COMMITS_SCHEMA

UTC_2000 = datetime(2025, 3, 14, 20, 0, 0)

CASES = [
    ("2025-03-14T20:00:00Z", UTC_2000, "iso8601"),
    ("  2025-03-14T20:00:00Z\t\n", UTC_2000, "iso8601"),
    ("2025-03-14T17:00:00-03:00", UTC_2000, "iso8601"),
    ("2025-03-14 17:00:00 -0300", UTC_2000, "iso8601"),
    ("2025-03-14T17:00:00-0300", UTC_2000, "iso8601"),
    ("2025-03-14 20:00:00", UTC_2000, "iso8601"),
    ("2025-03-14T20:00:00.900Z", UTC_2000, "iso8601"),
    ("2025-03-14T20:00:00.123456", UTC_2000, "iso8601"),
    ("2025-03-14T20:00:00.123456789Z", UTC_2000, "iso8601"),
    ("2025-03-14 20:00:00Z", UTC_2000, "iso8601"),
    ("2025-3-14 20:00:00", None, "invalid"),
    ("Fri, 14 Mar 2025 20:00:00 UTC", None, "invalid"),
    ("2025-03-14 20:00:00 UTC", None, "invalid"),
    ("Fri, 14 Mar 2025 17:00:00 -0300", UTC_2000, "rfc2822"),
    ("Fri, 14 Mar 2025 20:00:00 GMT", UTC_2000, "rfc2822"),
    ("Fri, 4 Apr 2025 20:00:00 GMT", datetime(2025, 4, 4, 20), "rfc2822"),
    ("Fri Mar 14 17:00:00 2025 -0300", UTC_2000, "git"),
    ("Fri Apr 4 01:12:18 2025 -0300", datetime(2025, 4, 4, 4, 12, 18), "git"),
    ("1741982400", UTC_2000, "unix_seconds"),
    ("999999999", datetime(2001, 9, 9, 1, 46, 39), "unix_seconds"),
    ("20250314200000", UTC_2000, "compact"),
    ("14/03/2025 20:00:00", UTC_2000, "day_first"),
    ("2025-03-14", datetime(2025, 3, 14), "iso8601"),
    ("20250314", datetime(2025, 3, 14), "compact"),
    ("04/03/2025", datetime(2025, 3, 4), "day_first"),
    ("2025-02-30 00:00:00", None, "invalid"),
    ("0000-00-00 00:00:00", None, "invalid"),
    ("2025-03-14 24:00:00", None, "invalid"),
    ("2025-03-14 23:59:60", None, "invalid"),
    ("31/02/2025", None, "invalid"),
    ("not a date", None, "invalid"),
    ("", None, "invalid"),
    ("   ", None, "invalid"),
    ("2025", None, "invalid"),
    ("20:00:00", None, "invalid"),
    ("now", None, "invalid"),
    ("48702", None, "invalid"),
    ("12345678901", None, "invalid"),
    (None, None, "null"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, date string")
    out = df.select("i", parse_commit_date("date").alias("t"), date_form("date").alias("form")).collect()
    return {r.i: (r.t, r.form) for r in out}


@pytest.mark.parametrize("idx", range(len(CASES)))
def test_parse(parsed, idx):
    text, expected, form = CASES[idx]
    assert parsed[idx] == (expected, form), text


def test_local_time_and_month(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 3, 15, 4, 59, 59),), (datetime(2025, 3, 5, 0, 0, 0),), (datetime(2018, 1, 15, 12, 0, 0),)],
        "t timestamp",
    )
    out = df.select(local_time_text("t").alias("l"), utc_month("t").alias("m")).collect()
    assert [r.l for r in out] == ["2025-03-15 01:59:59", "2025-03-04 21:00:00", "2018-01-15 10:00:00"]
    assert str(out[0].m) == "2025-03-01"


def test_local_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 15, 4, 59, 59),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        out = df.select(local_time_text(F.col("t")).alias("l"), utc_month("t").alias("m")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out.l == "2025-03-15 01:59:59"
    assert str(out.m) == "2025-03-01"


def test_strict_mode_fails_on_bad_date(spark):
    df = spark.createDataFrame([("r-INTERNO", "a", "not a date", "m")], COMMITS_SCHEMA)
    with pytest.raises(Exception, match="unparseable commit date"):
        normalize_commits(df, strict=True).collect()
    ok = spark.createDataFrame([("r-INTERNO", "a", None, "m")], COMMITS_SCHEMA)
    assert normalize_commits(ok, strict=True).collect()[0].commit_date is None
