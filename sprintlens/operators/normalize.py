"""Normalising raw commits: parse the text time once, keep the raw columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.functions.timestamps import form_of, parse_commit_date, strip_space, utc_month

NORMALIZED_COLUMNS = ("repo_name", "author", "date", "message", "commit_date", "commit_month")


def _bind(df: DataFrame, **exprs) -> DataFrame:
    """Add columns computed once per row.

    The expressions are evaluated inside a one-row generator.  Catalyst
    neither copies a generator's output into later expressions nor pushes
    filters on it below the generator, so the parse runs once per row even
    when several conditions test its result; filters on the other columns
    still reach the scan first.
    """
    struct = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(struct)))


def _with_parse(raw: DataFrame, form: bool = False) -> DataFrame:
    text = F.col("date")
    df = _bind(raw, commit_date=parse_commit_date(text))
    if form:
        df = df.withColumn("date_form", form_of(strip_space(text), F.col("commit_date"), text))
    return df


def normalize_commits(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``commit_date`` (UTC instant, NULL when the text is not a valid
    time) and ``commit_month`` (first day of its UTC month).

    With ``strict=True`` the first row whose date text is present but does
    not parse fails the job instead of yielding NULL.
    """
    df = _with_parse(raw.select("repo_name", "author", "date", "message"))
    if strict:
        df = df.withColumn(
            "commit_date",
            F.when(
                F.col("date").isNotNull() & F.col("commit_date").isNull(),
                F.raise_error(F.concat(F.lit("unparseable commit date: "), F.col("date"))).cast("timestamp"),
            ).otherwise(F.col("commit_date")),
        )
    return df.withColumn("commit_month", utc_month("commit_date"))


def with_commit_time(raw: DataFrame) -> DataFrame:
    """Raw commits with ``commit_date`` only; what the reports need when
    they read the raw table directly."""
    if "commit_date" in raw.columns:
        return raw
    return _with_parse(raw)


def with_date_form(raw: DataFrame) -> DataFrame:
    """Raw commits with ``commit_date`` and the name of the date's form."""
    return _with_parse(raw, form=True)


def parse_failures(raw: DataFrame) -> DataFrame:
    """Rows whose date text is present but is not a valid time (the
    quarantine); NULL dates are not failures."""
    rows = _with_parse(raw.select("repo_name", "author", "date", "message"))
    return rows.where(F.col("date").isNotNull() & F.col("commit_date").isNull()).drop("commit_date")
