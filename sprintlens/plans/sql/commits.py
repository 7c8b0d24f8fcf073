"""Reference SQL: parsed commits and the default sprint's row sets.

``PARSED_COMMITS`` is a chain of common table expressions ending in
``parsed`` (raw columns plus ``commit_date``), ``kept``, ``scoped``,
``on_time``, ``active`` and ``after_rows`` for the default sprint
2025-03-05 00:00:00 .. 2025-03-15 04:59:59 UTC.  It parses dates with
DuckDB's own ``strptime`` after matching each accepted form, independently
of the Spark expressions.
"""

SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

ISO_OFFSET = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)? ?([+-])(\d{2}):?(\d{2})$"
ISO_UTC = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?( ?Z)?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
RFC_OFFSET = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4}) (\d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})$"
RFC_GMT = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4}) (\d{2}:\d{2}:\d{2}) GMT$"
GIT = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{1,2}) (\d{2}:\d{2}:\d{2}) (\d{4}) ([+-])(\d{2})(\d{2})$"
UNIX = r"^\d{9,10}$"
COMPACT_TIME = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$"
COMPACT_DATE = r"^(\d{4})(\d{2})(\d{2})$"
DAY_FIRST_TIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"
DAY_FIRST_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"


def _offset_minutes(pattern: str, sign: int, hours: int, minutes: int) -> str:
    s = f"regexp_extract(t, '{pattern}', {sign})"
    h = f"CAST(regexp_extract(t, '{pattern}', {hours}) AS INTEGER)"
    m = f"CAST(regexp_extract(t, '{pattern}', {minutes}) AS INTEGER)"
    return f"(CASE WHEN {m} > 59 OR {h} * 60 + {m} > 1080 THEN NULL WHEN {s} = '-' THEN -1 ELSE 1 END) * ({h} * 60 + {m})"


def _numeric(pattern: str, rewrite: str) -> str:
    return f"try_strptime(regexp_replace(t, '{pattern}', '{rewrite}'), '%Y-%m-%d %H:%M:%S')"


def _named(pattern: str, rewrite: str) -> str:
    return f"try_strptime(regexp_replace(t, '{pattern}', '{rewrite}'), '%d %b %Y %H:%M:%S')"


COMMIT_DATE = f"""CASE
    WHEN regexp_matches(t, '{UNIX}') THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(t AS BIGINT))
    WHEN regexp_matches(t, '{ISO_OFFSET}')
      THEN {_numeric(ISO_OFFSET, r"\1 \2")} - to_minutes({_offset_minutes(ISO_OFFSET, 4, 5, 6)})
    WHEN regexp_matches(t, '{ISO_UTC}') THEN {_numeric(ISO_UTC, r"\1 \2")}
    WHEN regexp_matches(t, '{ISO_DATE}') THEN try_strptime(t, '%Y-%m-%d')
    WHEN regexp_matches(t, '{RFC_OFFSET}')
      THEN {_named(RFC_OFFSET, r"\2 \3 \4 \5")} - to_minutes({_offset_minutes(RFC_OFFSET, 6, 7, 8)})
    WHEN regexp_matches(t, '{RFC_GMT}') THEN {_named(RFC_GMT, r"\2 \3 \4 \5")}
    WHEN regexp_matches(t, '{GIT}')
      THEN {_named(GIT, r"\3 \2 \5 \4")} - to_minutes({_offset_minutes(GIT, 6, 7, 8)})
    WHEN regexp_matches(t, '{COMPACT_TIME}') THEN {_numeric(COMPACT_TIME, r"\1-\2-\3 \4:\5:\6")}
    WHEN regexp_matches(t, '{COMPACT_DATE}') THEN {_numeric(COMPACT_DATE, r"\1-\2-\3 00:00:00")}
    WHEN regexp_matches(t, '{DAY_FIRST_TIME}') THEN {_numeric(DAY_FIRST_TIME, r"\3-\2-\1 \4")}
    WHEN regexp_matches(t, '{DAY_FIRST_DATE}') THEN {_numeric(DAY_FIRST_DATE, r"\3-\2-\1 00:00:00")}
  END"""

DATE_FORM = f"""CASE
    WHEN date IS NULL THEN 'null'
    WHEN commit_date IS NULL THEN 'invalid'
    WHEN regexp_matches(t, '{UNIX}') THEN 'unix_seconds'
    WHEN regexp_matches(t, '{ISO_OFFSET}') OR regexp_matches(t, '{ISO_UTC}') OR regexp_matches(t, '{ISO_DATE}') THEN 'iso8601'
    WHEN regexp_matches(t, '{RFC_OFFSET}') OR regexp_matches(t, '{RFC_GMT}') THEN 'rfc2822'
    WHEN regexp_matches(t, '{GIT}') THEN 'git'
    WHEN regexp_matches(t, '{COMPACT_TIME}') OR regexp_matches(t, '{COMPACT_DATE}') THEN 'compact'
    ELSE 'day_first'
  END"""

SPRINT_START = "TIMESTAMP '2025-03-05 00:00:00'"
SPRINT_DEADLINE = "TIMESTAMP '2025-03-15 04:59:59'"

PARSED_COMMITS = f"""WITH trimmed AS (
  SELECT repo_name, author, date, message, trim(date, {SPACE}) AS t FROM commits
), parsed AS (
  SELECT repo_name, author, date, message, t, {COMMIT_DATE} AS commit_date FROM trimmed
), kept AS (
  SELECT * FROM parsed WHERE author IS NOT NULL AND author NOT IN (SELECT author FROM excluded_authors)
), scoped AS (
  SELECT * FROM kept k
  WHERE repo_name IS NOT NULL AND EXISTS (SELECT 1 FROM repo_patterns p WHERE k.repo_name ILIKE p.pattern)
), on_time AS (
  SELECT * FROM scoped WHERE commit_date >= {SPRINT_START} AND commit_date <= {SPRINT_DEADLINE}
), active AS (
  SELECT * FROM scoped WHERE commit_date >= {SPRINT_START} AND commit_date < {SPRINT_DEADLINE}
), after_rows AS (
  SELECT * FROM scoped WHERE commit_date >= {SPRINT_DEADLINE}
), absent AS (
  SELECT DISTINCT author FROM after_rows WHERE author NOT IN (SELECT author FROM active)
), late AS (
  SELECT author, repo_name, commit_date, message FROM after_rows WHERE author IN (SELECT author FROM absent)
), late_repo_names AS (
  SELECT DISTINCT repo_name FROM late
), collaborators AS (
  SELECT DISTINCT repo_name, author FROM kept WHERE repo_name IN (SELECT repo_name FROM late_repo_names)
)"""
