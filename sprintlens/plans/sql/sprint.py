"""Reference SQL for the reports of the default sprint."""

from sprintlens.plans.sql.commits import PARSED_COMMITS, SPRINT_DEADLINE

KEPT_COMMITS = PARSED_COMMITS + " SELECT repo_name, author, date, message FROM kept"
SCOPED_COMMITS = PARSED_COMMITS + " SELECT repo_name, author, date, message FROM scoped"
ON_TIME_COMMITS = PARSED_COMMITS + " SELECT repo_name, author, commit_date, message FROM on_time"
ACTIVE_COMMITS = PARSED_COMMITS + " SELECT repo_name, author, commit_date, message FROM active"
AFTER_DEADLINE_COMMITS = PARSED_COMMITS + " SELECT repo_name, author, commit_date, message FROM after_rows"

LATEST_COMMIT_PER_REPO = PARSED_COMMITS + """
SELECT o.repo_name, o.author, o.commit_date, o.message
FROM on_time o
JOIN (SELECT repo_name, max(commit_date) AS max_date FROM on_time GROUP BY repo_name) m
  ON o.repo_name = m.repo_name AND o.commit_date = m.max_date
ORDER BY o.repo_name, o.commit_date, o.author, o.message NULLS FIRST"""

LATEST_COMMIT_PER_REPO_AUTHOR = PARSED_COMMITS + """
SELECT o.repo_name, o.author, o.commit_date, o.message
FROM on_time o
JOIN (SELECT repo_name, author, max(commit_date) AS max_date FROM on_time GROUP BY repo_name, author) m
  ON o.repo_name = m.repo_name AND o.author = m.author AND o.commit_date = m.max_date
ORDER BY o.repo_name, o.author, o.commit_date, o.message NULLS FIRST"""

REPO_LATEST_ON_TIME = PARSED_COMMITS + """
SELECT repo_name, max(commit_date) AS max_commit_date FROM on_time GROUP BY repo_name ORDER BY repo_name"""

REPO_COMMIT_COUNTS = PARSED_COMMITS + """
SELECT repo_name, count(*) AS num_commits FROM on_time GROUP BY repo_name ORDER BY num_commits DESC, repo_name"""

AUTHOR_COMMIT_COUNTS = PARSED_COMMITS + """
SELECT author, count(*) AS num_commits FROM on_time GROUP BY author ORDER BY num_commits DESC, author"""

TOP_REPOS = REPO_COMMIT_COUNTS + " LIMIT 10"
TOP_AUTHORS = AUTHOR_COMMIT_COUNTS + " LIMIT 10"

ACTIVE_AUTHORS = PARSED_COMMITS + " SELECT DISTINCT author FROM active ORDER BY author"
ABSENT_AUTHORS = PARSED_COMMITS + " SELECT author FROM absent ORDER BY author"
LATE_COMMITS = PARSED_COMMITS + """
SELECT author, repo_name, commit_date, message FROM late ORDER BY commit_date DESC, author, repo_name, message NULLS FIRST"""
LATE_REPOS = PARSED_COMMITS + " SELECT repo_name FROM late_repo_names ORDER BY repo_name"
LATE_REPO_COLLABORATORS = PARSED_COMMITS + " SELECT repo_name, author FROM collaborators ORDER BY repo_name, author"

REPO_ROSTERS = PARSED_COMMITS + """
SELECT repo_name, count(*) AS num_collaborators,
       array_to_string(list(author ORDER BY author), ', ') AS collaborators
FROM collaborators GROUP BY repo_name ORDER BY repo_name"""

SPRINT_SUMMARY = PARSED_COMMITS + """, latest AS (
  SELECT o.* FROM on_time o
  JOIN (SELECT repo_name, max(commit_date) AS max_date FROM on_time GROUP BY repo_name) m
    ON o.repo_name = m.repo_name AND o.commit_date = m.max_date
)
SELECT (SELECT count(*) FROM latest) AS num_latest_commits,
       (SELECT count(*) FROM absent) AS num_absent_authors,
       (SELECT count(*) FROM late_repo_names) AS num_late_repos"""

LATE_COMMIT_DELAYS = PARSED_COMMITS + f"""
SELECT author, repo_name, commit_date, message,
       CAST(epoch(commit_date) - epoch({SPRINT_DEADLINE}) AS BIGINT) AS delay_seconds
FROM late ORDER BY commit_date DESC, author, repo_name, message NULLS FIRST"""

ABSENT_AUTHOR_LATE_PROFILE = PARSED_COMMITS + """
SELECT author, min(commit_date) AS first_late_date, max(commit_date) AS last_late_date,
       count(*) AS num_late_commits, count(DISTINCT repo_name) AS num_late_repos
FROM late GROUP BY author ORDER BY author"""

ABSENT_AUTHOR_COLLABORATORS = PARSED_COMMITS + """
SELECT DISTINCT l.author, l.repo_name, c.author AS collaborator
FROM late l JOIN collaborators c ON l.repo_name = c.repo_name
WHERE c.author <> l.author
ORDER BY l.author, l.repo_name, collaborator"""

REPO_AUTHOR_PAIRS = PARSED_COMMITS + """
SELECT repo_name, author, count(*) AS num_commits FROM scoped GROUP BY repo_name, author ORDER BY repo_name, author"""

ALL_REPO_ROSTERS = PARSED_COMMITS + """
SELECT repo_name, count(DISTINCT author) AS num_collaborators, list(DISTINCT author ORDER BY author) AS collaborators
FROM scoped GROUP BY repo_name ORDER BY repo_name"""

REPO_AUTHORS = PARSED_COMMITS + """
SELECT DISTINCT author FROM kept WHERE repo_name = 'plataforma-monorepo-INTERNO' ORDER BY author"""

SCOPED_COMMIT_COUNT = PARSED_COMMITS + """
SELECT (SELECT count(*) FROM scoped) AS num_scoped, (SELECT count(*) FROM on_time) AS num_on_time,
       (SELECT count(*) FROM active) AS num_active, (SELECT count(*) FROM after_rows) AS num_after"""

SCOPED_REPO_COUNT = PARSED_COMMITS + """
SELECT (SELECT count(DISTINCT repo_name) FROM scoped) AS num_repos,
       (SELECT count(DISTINCT author) FROM scoped) AS num_authors,
       (SELECT count(DISTINCT repo_name) FROM on_time) AS num_on_time_repos,
       (SELECT count(DISTINCT author) FROM on_time) AS num_on_time_authors"""

LOCAL_ON_TIME_REPORT = PARSED_COMMITS + """
SELECT o.repo_name, o.author, o.commit_date,
       strftime(timezone('America/Sao_Paulo', timezone('UTC', o.commit_date)), '%Y-%m-%d %H:%M:%S') AS local_time,
       o.message
FROM on_time o
JOIN (SELECT repo_name, max(commit_date) AS max_date FROM on_time GROUP BY repo_name) m
  ON o.repo_name = m.repo_name AND o.commit_date = m.max_date
ORDER BY o.repo_name, o.commit_date, o.author, o.message NULLS FIRST"""

LOCAL_LATE_REPORT = PARSED_COMMITS + """
SELECT author, repo_name, commit_date,
       strftime(timezone('America/Sao_Paulo', timezone('UTC', commit_date)), '%Y-%m-%d %H:%M:%S') AS local_time,
       message
FROM late ORDER BY commit_date DESC, author, repo_name, message NULLS FIRST"""

REPORT_EXPORT_MANIFEST = PARSED_COMMITS + """, latest AS (
  SELECT o.* FROM on_time o
  JOIN (SELECT repo_name, max(commit_date) AS max_date FROM on_time GROUP BY repo_name) m
    ON o.repo_name = m.repo_name AND o.commit_date = m.max_date
), latest_author AS (
  SELECT o.* FROM on_time o
  JOIN (SELECT repo_name, author, max(commit_date) AS max_date FROM on_time GROUP BY repo_name, author) m
    ON o.repo_name = m.repo_name AND o.author = m.author AND o.commit_date = m.max_date
)
SELECT * FROM (VALUES
  ('latest_commit_per_repo', (SELECT count(*) FROM latest)),
  ('latest_commit_per_repo_author', (SELECT count(*) FROM latest_author)),
  ('top_repos', (SELECT least(count(DISTINCT repo_name), 10) FROM on_time)),
  ('top_authors', (SELECT least(count(DISTINCT author), 10) FROM on_time)),
  ('absent_authors', (SELECT count(*) FROM absent)),
  ('late_commits', (SELECT count(*) FROM late)),
  ('late_repos', (SELECT count(*) FROM late_repo_names)),
  ('late_repo_collaborators', (SELECT count(*) FROM collaborators)),
  ('repo_rosters', (SELECT count(*) FROM late_repo_names)),
  ('sprint_summary', 1)
) AS m(report_name, num_rows) ORDER BY report_name"""
