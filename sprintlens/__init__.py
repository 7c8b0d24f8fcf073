"""Sprint commit analytics on Apache Spark.

The package turns a table of Git commits (repository, author, commit time as
text, message) into sprint reports: each repository's last on-time commit,
the busiest repositories and authors, the people who went silent during a
sprint and only committed after its deadline, their late commits, and the
collaborators of the repositories they touched.

Everything is expressed with DataFrame operations so Catalyst can push
filters into the Parquet scan, prune columns and pick join strategies, and
so the same code runs on a laptop or on a large cluster.

Layout:

* ``sources``   readers and writers (Parquet tables, JDBC extract, report sink)
* ``functions`` column expressions (commit-time parsing, display times, names)
* ``operators`` DataFrame-to-DataFrame building blocks (scope, windows, sketches)
* ``plans``     the reports and jobs built from those blocks
* ``streaming`` Structured Streaming versions of ingest and the live reports
"""

from sprintlens.params import DEFAULT_SCOPE, DEFAULT_SPRINT, Scope, Sprint

__all__ = ["DEFAULT_SCOPE", "DEFAULT_SPRINT", "Scope", "Sprint"]
