"""Column expressions used by the reports (all JVM-side, no Python UDF)."""
