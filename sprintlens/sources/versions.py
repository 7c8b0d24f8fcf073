"""Versions of a small table, each published in one step.

A version is a folder of its own.  Spark marks it as complete with its last file, so
readers see either the version before or all of the new one, and a run that was
stopped leaves nothing that anybody reads.  One run at a time may publish.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions under ``path``, oldest first."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "*", "_SUCCESS"))
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return sorted(f.getPath().getParent().getName() for f in files or ())


def next_name(spark: SparkSession, path: str) -> str:
    """A name that sorts behind all versions and that no other run uses."""
    done = versions(spark, path)
    return f"{int(done[-1].split('-')[0]) + 1 if done else 1:08d}-{uuid.uuid4().hex}"


def publish(rows: DataFrame, path: str, name: str) -> None:
    rows.write.parquet(os.path.join(path, name))


def read_version(spark: SparkSession, path: str, name: str | None, schema: str) -> DataFrame:
    """The rows of a version; none for ``None``."""
    if name is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(path, name))
