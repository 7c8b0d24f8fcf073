"""Commit-time parsing and display.

Commit times arrive as text in many shapes.  ``parse_commit_date`` turns the
text into a UTC instant with built-in expressions only, so the parse runs
inside whole-stage code generation.  Each form is recognised by a cheap
character test and one anchored regex, then read strictly: ISO texts by
Spark's timestamp cast (which rejects impossible dates and clock readings),
fixed-width digit forms rebuilt as ISO text with an explicit zone, and the
RFC 2822 and Git forms by a pattern parse.  A bare ``try_to_timestamp`` or
cast of the raw text would be too lenient (it reads ``'2025'`` as the first
of January and accepts ``'2025-3-14'``), so the shape test always comes first.

Accepted forms, judged after removing surrounding white space:

* ``iso8601``      ``yyyy-MM-dd`` or ``yyyy-MM-dd[T| ]HH:mm:ss[.fff][ ][Z|+hh:mm|+hhmm]``
* ``rfc2822``      ``Www, d Mmm yyyy HH:mm:ss +hhmm`` or ``... GMT``
* ``git``          ``Www Mmm d HH:mm:ss yyyy +hhmm`` (Git's default format)
* ``unix_seconds`` 9 or 10 digits
* ``compact``      ``yyyyMMddHHmmss`` or ``yyyyMMdd``
* ``day_first``    ``dd/MM/yyyy`` with optional `` HH:mm:ss``

Text without a zone is UTC, a bare date is midnight and fractions of a second
are dropped.  Anything else, impossible calendar dates included, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday and month abbreviations used by RFC 2822 and Git dates,
# in calendar order (January is month 1).
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_WD = "(?:" + "|".join(WEEKDAYS) + ")"
_MON = "(" + "|".join(MONTHS) + ")"
_CLOCK = r"(\d{2}:\d{2}:\d{2})"

# ISO 8601 texts Spark's timestamp cast reads as they are, once their shape
# is known to be exactly one of these (the cast alone is too lenient).
ISO_ZONED_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)? ?(Z|[+-]\d{2}:?\d{2})$"
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DIGITS_PATTERN = r"^\d+$"
DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/\d{4}( \d{2}:\d{2}:\d{2})?$"

# Anything the named pattern does not match falls through to this
# alternative, whose rewrite is text no parser accepts, so it yields NULL.
_NO_MATCH = r"|^[\s\S]*$"
# RFC 2822 (groups 1-5) or Git's default format (groups 6-10) -> d MMM yyyy HH:mm:ss zone
NAMED_PATTERN = (
    r"^" + _WD + r", (\d{1,2}) " + _MON + r" (\d{4}) " + _CLOCK + r" ([+-]\d{4}|GMT)$"
    r"|^" + _WD + r" " + _MON + r" (\d{1,2}) " + _CLOCK + r" (\d{4}) ([+-]\d{4})$"
)
NAMED_LAYOUT = "d MMM yyyy HH:mm:ss Z"

DATE_FORMS = ("iso8601", "rfc2822", "git", "unix_seconds", "compact", "day_first")

# Surrounding white space removed before matching: space, tab, line feed,
# carriage return, form feed and vertical tab.
_SPACE = " \t\n\r\f\u000b"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(_SPACE))


def _col(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _sub(t: Column, pos: int, length: int) -> Column:
    return F.substring(t, pos, length)


def _named_text(t: Column) -> Column:
    rewritten = F.regexp_replace(t, NAMED_PATTERN + _NO_MATCH, "$1$7 $2$6 $3$9 $4$8 $5$10")
    return F.replace(rewritten, F.lit("GMT"), F.lit("+0000"))


def _kinds(t: Column) -> list[tuple[str, Column, Column]]:
    """(form, test, parse) for each accepted form, cheapest tests first.

    Each test starts with a positional character check, so most rows run at
    most one regex; each parse is strict (Spark's cast or a pattern parse).
    """
    iso_like = _sub(t, 5, 1) == "-"
    digits = t.rlike(DIGITS_PATTERN)
    n = F.length(t)
    first = _sub(t, 1, 1)
    named = (first >= F.lit("A")) & (first <= F.lit("Z"))
    compact_day = F.concat(_sub(t, 1, 4), F.lit("-"), _sub(t, 5, 2), F.lit("-"), _sub(t, 7, 2))
    day_first_day = F.concat(_sub(t, 7, 4), F.lit("-"), _sub(t, 4, 2), F.lit("-"), _sub(t, 1, 2))
    day_first_clock = F.when(n == 19, _sub(t, 12, 8)).otherwise(F.lit("00:00:00"))
    return [
        ("iso8601", iso_like & t.rlike(ISO_ZONED_PATTERN), t.try_cast("timestamp")),
        ("iso8601", iso_like & t.rlike(ISO_LOCAL_PATTERN), F.concat(t, F.lit("Z")).try_cast("timestamp")),
        ("iso8601", iso_like & t.rlike(ISO_DATE_PATTERN), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp")),
        ("named", named, F.try_to_timestamp(_named_text(t), F.lit(NAMED_LAYOUT))),
        ("unix_seconds", n.isin(9, 10) & digits, F.timestamp_seconds(t.cast("bigint"))),
        (
            "compact",
            (n == 14) & digits,
            F.concat(compact_day, F.lit("T"), _sub(t, 9, 2), F.lit(":"), _sub(t, 11, 2), F.lit(":"), _sub(t, 13, 2), F.lit("Z")).try_cast("timestamp"),
        ),
        ("compact", (n == 8) & digits, F.concat(compact_day, F.lit("T00:00:00Z")).try_cast("timestamp")),
        (
            "day_first",
            (_sub(t, 3, 1) == "/") & t.rlike(DAY_FIRST_PATTERN),
            F.concat(day_first_day, F.lit("T"), day_first_clock, F.lit("Z")).try_cast("timestamp"),
        ),
    ]


def parse_trimmed(t: Column) -> Column:
    """``commit_date`` from the trimmed text ``t`` (a column reference: it
    is tested many times).  Fractions of a second are dropped."""
    expr = None
    for _, test, parsed in _kinds(t):
        expr = F.when(test, parsed) if expr is None else expr.when(test, parsed)
    return F.date_trunc("second", expr)


def parse_commit_date(text: Column | str) -> Column:
    """Parse commit-time text into a UTC ``TIMESTAMP`` (NULL when invalid).

    A self-contained expression, convenient in projections, but it repeats
    the trim inside every test.  ``operators.normalize.with_commit_time``
    trims once per row instead.
    """
    return parse_trimmed(strip_space(_col(text)))


def form_of(t: Column, parsed: Column, text: Column) -> Column:
    """The accepted form's name given the trimmed text and the parse result
    (see ``date_form``)."""
    form = None
    for name, test, _ in _kinds(t):
        if name == "named":
            name_col = F.when(_sub(t, 4, 1) == ",", F.lit("rfc2822")).otherwise(F.lit("git"))
        else:
            name_col = F.lit(name)
        form = F.when(test, name_col) if form is None else form.when(test, name_col)
    return F.when(text.isNull(), F.lit("null")).when(parsed.isNull(), F.lit("invalid")).otherwise(form)


def date_form(text: Column | str) -> Column:
    """Name of the accepted form that parses the text, ``'invalid'`` when
    the text is present but nothing parses it, ``'null'`` for NULL."""
    text = _col(text)
    t = strip_space(text)
    return form_of(t, parse_trimmed(t), text)


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``TIMESTAMP_NTZ``,
    whatever the session time zone is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_month(ts: Column | str) -> Column:
    """First day of the instant's UTC month (a ``DATE``)."""
    return F.trunc(F.to_date(utc_wall_clock(ts)), "month")


def utc_day(ts: Column | str) -> Column:
    """The instant's UTC calendar day (a ``DATE``)."""
    return F.to_date(utc_wall_clock(ts))


def local_time_text(ts: Column | str, zone: str | Column = "America/Sao_Paulo") -> Column:
    """Wall-clock text ``yyyy-MM-dd HH:mm:ss`` of an instant in ``zone``,
    following the zone's rules at that instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    zone = F.lit(zone) if isinstance(zone, str) else zone
    local = F.convert_timezone(F.current_timezone(), zone, ts.cast("timestamp_ntz"))
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")


def utc_instant(day: Column, clock: Column, zone: Column) -> Column:
    """The UTC instant of a calendar day at a ``HH:mm:ss`` clock time read in
    ``zone`` (NULL zone means UTC).  NULL when the clock text is not a valid
    time of day or the zone is unknown."""
    valid = clock.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$")
    parts = F.split(clock, ":")
    return F.when(
        valid,
        F.try_make_timestamp(
            F.year(day), F.month(day), F.dayofmonth(day),
            parts.getItem(0).cast("int"), parts.getItem(1).cast("int"), parts.getItem(2).cast("int"),
            F.coalesce(zone, F.lit("UTC")),
        ),
    )
