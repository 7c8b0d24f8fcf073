"""Reference SQL for the data-quality views and the normalised table."""

from sprintlens.plans.sql.commits import DATE_FORM, PARSED_COMMITS

NORMALIZED_COMMITS = PARSED_COMMITS + """
SELECT repo_name, author, date, message, commit_date, CAST(date_trunc('month', commit_date) AS DATE) AS commit_month
FROM parsed"""

DATE_PARSE_FAILURES = PARSED_COMMITS + """
SELECT repo_name, author, date, message FROM parsed WHERE date IS NOT NULL AND commit_date IS NULL"""

DATE_FORMAT_PROFILE = PARSED_COMMITS + f"""
SELECT {DATE_FORM} AS date_form, count(*) AS num_rows FROM parsed GROUP BY 1 ORDER BY num_rows DESC, date_form"""

DUPLICATE_COMMITS = """
SELECT repo_name, author, date, message, count(*) AS num_copies FROM commits
GROUP BY repo_name, author, date, message HAVING count(*) >= 2
ORDER BY num_copies DESC, repo_name NULLS FIRST, author NULLS FIRST, date NULLS FIRST, message NULLS FIRST"""

SCOPE_AUDIT = PARSED_COMMITS + """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE author IS NULL) AS null_author,
       count(*) FILTER (WHERE author IN (SELECT author FROM excluded_authors)) AS excluded_author,
       count(*) FILTER (WHERE repo_name IS NULL) AS null_repo,
       count(*) FILTER (WHERE repo_name IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM repo_patterns p WHERE parsed.repo_name ILIKE p.pattern)) AS out_of_scope,
       count(*) FILTER (WHERE date IS NULL) AS null_date,
       count(*) FILTER (WHERE date IS NOT NULL AND commit_date IS NULL) AS bad_date,
       (SELECT count(*) FROM scoped) AS scoped_rows
FROM parsed"""

LOCAL_COMMIT_TIMES = PARSED_COMMITS + """
SELECT repo_name, author, commit_date,
       strftime(timezone('America/Sao_Paulo', timezone('UTC', commit_date)), '%Y-%m-%d %H:%M:%S') AS local_time, message
FROM parsed WHERE commit_date IS NOT NULL"""

AUTHOR_NAME_VARIANTS = """
WITH names AS (
  SELECT author, lower(nfc_normalize(trim(author))) AS folded_name, count(*) AS n
  FROM commits WHERE author IS NOT NULL GROUP BY author
)
SELECT folded_name, list(author ORDER BY author) AS variants, count(*) AS num_variants, sum(n) AS num_rows
FROM names GROUP BY folded_name HAVING count(*) >= 2 ORDER BY folded_name"""
