"""Reference SQL for the reports over every valid sprint of the calendar.

Written as brute force: every scoped commit is compared with every valid
sprint.  Fine for checking results; the Spark reports avoid it.
"""

from sprintlens.plans.sql.commits import PARSED_COMMITS

CLOCK = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"

CALENDAR = PARSED_COMMITS + f""", zoned AS (
  SELECT sprint_id, sprint_name, start_date, end_date, cutoff_time, coalesce(time_zone, 'UTC') AS zone,
         coalesce(time_zone, 'UTC') IN (SELECT name FROM pg_timezone_names())
           AND regexp_matches(cutoff_time, '{CLOCK}') AS usable
  FROM sprints
), instants AS (
  SELECT sprint_id, sprint_name, usable,
         CASE WHEN usable THEN timezone('UTC', timezone(zone, CAST(start_date AS TIMESTAMP))) END AS start_ts,
         CASE WHEN usable THEN timezone('UTC', timezone(zone, end_date + CAST(cutoff_time AS TIME))) END AS deadline_ts
  FROM zoned
), bounds AS (
  SELECT CAST(sprint_id AS BIGINT) AS sprint_id, sprint_name, start_ts, deadline_ts,
         coalesce(usable AND start_ts <= deadline_ts, false) AS is_valid
  FROM instants
), valid AS (
  SELECT sprint_id, start_ts, deadline_ts FROM bounds WHERE is_valid
), timed AS (
  SELECT repo_name, author, commit_date, message FROM scoped WHERE commit_date IS NOT NULL
), on_time_s AS (
  SELECT v.sprint_id, t.* FROM timed t JOIN valid v ON t.commit_date >= v.start_ts AND t.commit_date <= v.deadline_ts
), active_s AS (
  SELECT DISTINCT v.sprint_id, t.author FROM timed t
  JOIN valid v ON t.commit_date >= v.start_ts AND t.commit_date < v.deadline_ts
), after_s AS (
  SELECT v.sprint_id, t.* FROM timed t JOIN valid v ON t.commit_date >= v.deadline_ts
), absent_s AS (
  SELECT DISTINCT a.sprint_id, a.author FROM after_s a
  WHERE NOT EXISTS (SELECT 1 FROM active_s x WHERE x.sprint_id = a.sprint_id AND x.author = a.author)
), late_s AS (
  SELECT a.sprint_id, a.author, a.repo_name, a.commit_date, a.message
  FROM after_s a JOIN absent_s b ON a.sprint_id = b.sprint_id AND a.author = b.author
), late_repos_s AS (
  SELECT sprint_id, repo_name, count(*) AS num_late_commits FROM late_s GROUP BY sprint_id, repo_name
), all_rosters AS (
  SELECT repo_name, count(DISTINCT author) AS num_collaborators,
         array_to_string(list(DISTINCT author ORDER BY author), ', ') AS collaborators
  FROM kept WHERE repo_name IS NOT NULL GROUP BY repo_name
), latest_s AS (
  SELECT o.* FROM on_time_s o
  JOIN (SELECT sprint_id, repo_name, max(commit_date) AS m FROM on_time_s GROUP BY sprint_id, repo_name) x
    ON o.sprint_id = x.sprint_id AND o.repo_name = x.repo_name AND o.commit_date = x.m
)"""

SPRINT_BOUNDS = CALENDAR + " SELECT sprint_id, sprint_name, start_ts, deadline_ts, is_valid FROM bounds ORDER BY sprint_id"

LATEST_COMMIT_PER_REPO_BY_SPRINT = CALENDAR + """
SELECT sprint_id, repo_name, author, commit_date, message FROM latest_s
ORDER BY sprint_id, repo_name, commit_date, author, message NULLS FIRST"""

TOP_REPOS_BY_SPRINT = CALENDAR + """
SELECT sprint_id, CAST(position AS INTEGER) AS position, repo_name, num_commits FROM (
  SELECT sprint_id, repo_name, count(*) AS num_commits,
         row_number() OVER (PARTITION BY sprint_id ORDER BY count(*) DESC, repo_name) AS position
  FROM on_time_s GROUP BY sprint_id, repo_name
) WHERE position <= 10 ORDER BY sprint_id, position"""

TOP_AUTHORS_BY_SPRINT = CALENDAR + """
SELECT sprint_id, CAST(position AS INTEGER) AS position, author, num_commits FROM (
  SELECT sprint_id, author, count(*) AS num_commits,
         row_number() OVER (PARTITION BY sprint_id ORDER BY count(*) DESC, author) AS position
  FROM on_time_s GROUP BY sprint_id, author
) WHERE position <= 10 ORDER BY sprint_id, position"""

ABSENT_AUTHORS_BY_SPRINT = CALENDAR + " SELECT sprint_id, author FROM absent_s ORDER BY sprint_id, author"

LATE_COMMITS_BY_SPRINT = CALENDAR + """
SELECT sprint_id, author, repo_name, commit_date, message FROM late_s
ORDER BY sprint_id, commit_date DESC, author, repo_name, message NULLS FIRST"""

LATE_REPOS_BY_SPRINT = CALENDAR + """
SELECT l.sprint_id, l.repo_name, l.num_late_commits, r.num_collaborators
FROM late_repos_s l JOIN all_rosters r ON l.repo_name = r.repo_name ORDER BY l.sprint_id, l.repo_name"""

REPO_ROSTERS_BY_SPRINT = CALENDAR + """
SELECT l.sprint_id, l.repo_name, r.num_collaborators, r.collaborators
FROM late_repos_s l JOIN all_rosters r ON l.repo_name = r.repo_name ORDER BY l.sprint_id, l.repo_name"""

ABSENCE_COUNTS = CALENDAR + """
SELECT author, count(*) AS num_absent_sprints, list(sprint_id ORDER BY sprint_id) AS sprint_ids
FROM absent_s GROUP BY author ORDER BY num_absent_sprints DESC, author"""

ALL_SPRINTS_SUMMARY = CALENDAR + """
SELECT v.sprint_id,
       (SELECT count(*) FROM latest_s x WHERE x.sprint_id = v.sprint_id) AS num_latest_commits,
       (SELECT count(*) FROM absent_s x WHERE x.sprint_id = v.sprint_id) AS num_absent_authors,
       (SELECT count(*) FROM late_repos_s x WHERE x.sprint_id = v.sprint_id) AS num_late_repos
FROM valid v ORDER BY v.sprint_id"""

REPO_SPRINT_ACTIVITY = CALENDAR + """
SELECT sprint_id, repo_name, count(*) AS num_commits, count(DISTINCT author) AS num_authors,
       max(commit_date) AS last_commit_date
FROM on_time_s GROUP BY sprint_id, repo_name ORDER BY sprint_id, repo_name"""

AUTHOR_SPRINT_ACTIVITY = CALENDAR + """
SELECT sprint_id, author, on_time_commits, active, after_commits, (NOT active AND after_commits > 0) AS is_absent
FROM (
  SELECT v.sprint_id, t.author,
         count(*) FILTER (WHERE t.commit_date >= v.start_ts AND t.commit_date <= v.deadline_ts) AS on_time_commits,
         coalesce(bool_or(t.commit_date >= v.start_ts AND t.commit_date < v.deadline_ts), false) AS active,
         count(*) FILTER (WHERE t.commit_date >= v.deadline_ts) AS after_commits
  FROM timed t CROSS JOIN valid v GROUP BY v.sprint_id, t.author
) WHERE on_time_commits + after_commits > 0 ORDER BY sprint_id, author"""

DEADLINE_SECOND_COMMITS = CALENDAR + """
SELECT v.sprint_id, t.repo_name, t.author, t.commit_date, t.message
FROM timed t JOIN valid v ON t.commit_date = v.deadline_ts
ORDER BY v.sprint_id, t.repo_name, t.author, t.message NULLS FIRST"""

SPRINT_REPORT_BY_ID = CALENDAR + """
SELECT CAST(115 AS BIGINT) AS sprint_id,
       (SELECT count(*) FROM latest_s WHERE sprint_id = 115) AS num_latest_commits,
       (SELECT count(*) FROM absent_s WHERE sprint_id = 115) AS num_absent_authors,
       (SELECT count(*) FROM late_repos_s WHERE sprint_id = 115) AS num_late_repos"""

DEADLINE_RUSH_BY_SPRINT = CALENDAR + """
SELECT sprint_id, repo_name, count(*) AS num_on_time,
       count(*) FILTER (WHERE commit_date > deadline_ts - INTERVAL 24 HOUR) AS num_last_hours,
       count(*) FILTER (WHERE commit_date > deadline_ts - INTERVAL 24 HOUR) / count(*) AS last_hours_share
FROM on_time_s o JOIN valid v USING (sprint_id)
GROUP BY sprint_id, repo_name ORDER BY sprint_id, repo_name"""

DEADLINE_COUNTDOWN_BY_SPRINT = CALENDAR + """
SELECT sprint_id, CAST(floor((epoch(deadline_ts) - epoch(commit_date)) / 3600) AS BIGINT) AS hours_left,
       count(*) AS num_commits
FROM on_time_s o JOIN valid v USING (sprint_id)
GROUP BY ALL ORDER BY sprint_id, hours_left"""

LATE_RETURN_BY_SPRINT = CALENDAR + """, following AS (
  SELECT v.sprint_id, (SELECT n.sprint_id FROM valid n WHERE n.start_ts >= v.deadline_ts AND n.sprint_id <> v.sprint_id
                       ORDER BY n.start_ts, n.sprint_id LIMIT 1) AS next_sprint_id
  FROM valid v
)
SELECT f.sprint_id, f.next_sprint_id, count(a.author) AS num_absent,
       CASE WHEN f.next_sprint_id IS NOT NULL THEN count(x.author) END AS num_returned
FROM following f LEFT JOIN absent_s a ON a.sprint_id = f.sprint_id
LEFT JOIN active_s x ON x.sprint_id = f.next_sprint_id AND x.author = a.author
GROUP BY f.sprint_id, f.next_sprint_id ORDER BY f.sprint_id"""

REPO_INACTIVITY_BY_SPRINT = CALENDAR + """
SELECT v.sprint_id, t.repo_name, max(t.commit_date) AS last_commit_date
FROM timed t JOIN valid v ON t.commit_date < v.start_ts
WHERE NOT EXISTS (SELECT 1 FROM on_time_s o WHERE o.sprint_id = v.sprint_id AND o.repo_name = t.repo_name)
GROUP BY v.sprint_id, t.repo_name ORDER BY v.sprint_id, t.repo_name"""

DEADLINE_EXTENSION_EFFECTS = CALENDAR + """, moved AS (
  SELECT sprint_id, start_ts, extra_hours, deadline_ts + to_hours(CAST(extra_hours AS INTEGER)) AS moved_ts
  FROM valid CROSS JOIN range(73) AS h(extra_hours)
), after_m AS (
  SELECT DISTINCT m.sprint_id, m.extra_hours, t.author, t.repo_name FROM timed t JOIN moved m ON t.commit_date >= m.moved_ts
), active_m AS (
  SELECT DISTINCT m.sprint_id, m.extra_hours, t.author
  FROM timed t JOIN moved m ON t.commit_date >= m.start_ts AND t.commit_date < m.moved_ts
), late_m AS (
  SELECT * FROM after_m ANTI JOIN active_m USING (sprint_id, extra_hours, author)
)
SELECT m.sprint_id, m.extra_hours, count(DISTINCT l.author) AS num_absent_authors, count(DISTINCT l.repo_name) AS num_late_repos
FROM moved m LEFT JOIN late_m l USING (sprint_id, extra_hours)
GROUP BY m.sprint_id, m.extra_hours ORDER BY m.sprint_id, m.extra_hours"""
