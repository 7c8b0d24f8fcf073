"""Reference SQL for the reports, written for DuckDB over the same tables.

Each constant states in plain SQL what one report returns.  The tests run
these statements with DuckDB on the same Parquet tables and compare their
rows with the Spark reports.  They read the views ``commits``,
``repo_patterns``, ``excluded_authors`` and ``sprints``.
"""
