"""Incremental and streaming ingest of raw commit files.

New raw files in a folder are read with the streaming file source, whose
checkpoint records every file already processed; the Parquet file sink
commits each micro-batch through its own metadata log.  Together they give
exactly-once output across stops and restarts: a restarted run resumes
after the last committed batch and never writes a file twice.

``run_incremental_load`` processes whatever has arrived and stops
(``availableNow``); ``start_stream_ingest`` keeps running on a processing-time
trigger.  Both write the normalised table partitioned by ``commit_month``
and a quarantine of unparseable rows, each with its own checkpoint.  No
watermark applies: a commit that arrives weeks late is still ingested.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sprintlens.operators.normalize import normalize_commits, parse_failures
from sprintlens.sources.tables import COMMITS_SCHEMA


# The source skips files this much older than the newest one it has seen.
NO_AGE_LIMIT = "100000d"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming ingest writes: the table, the quarantine and the
    checkpoint folder holding both queries' progress."""

    table: str
    quarantine: str
    checkpoint: str


def read_commit_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw commit files arriving in ``source_dir`` (matching ``file_glob``),
    in file order, as a stream of the four text columns.

    ``source_dir`` may also be a pattern for files or folders.  No file is too old to be read:
    backfills and copies keep their times."""
    reader = (
        spark.readStream.schema(COMMITS_SCHEMA).option("pathGlobFilter", file_glob).option("maxFileAge", NO_AGE_LIMIT)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(raw: DataFrame, paths: StreamPaths, trigger: dict) -> list[StreamingQuery]:
    table = (
        normalize_commits(raw)
        .writeStream.format("parquet")
        .partitionBy("commit_month")
        .option("path", paths.table)
        .option("checkpointLocation", os.path.join(paths.checkpoint, "table"))
        .trigger(**trigger)
        .start()
    )
    bad = parse_failures(raw)
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", os.path.join(paths.checkpoint, "quarantine"))
        .trigger(**trigger)
        .start()
    )
    return [table, quarantine]


def run_incremental_load(
    spark: SparkSession,
    source_dir: str,
    paths: StreamPaths,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every raw file not yet loaded, then stop; returns the table."""
    raw = read_commit_stream(spark, source_dir, file_glob, max_files_per_trigger)
    for query in _start(raw, paths, {"availableNow": True}):
        query.awaitTermination()
    return read_table(spark, paths.table)


def start_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    paths: StreamPaths,
    file_glob: str = "*.parquet",
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the continuous ingest; the caller owns the returned queries."""
    raw = read_commit_stream(spark, source_dir, file_glob, max_files_per_trigger)
    return _start(raw, paths, {"processingTime": interval})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The streamed table: only files committed by the sink are read."""
    return spark.read.schema(
        "repo_name string, author string, date string, message string, commit_date timestamp, commit_month date"
    ).parquet(path).select("repo_name", "author", "date", "message", "commit_date", "commit_month")
