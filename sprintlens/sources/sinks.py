"""Writing reports as tables: one Parquet folder per report.

A report folder is replaced on every run.  An empty report still writes a
readable, typed, empty table, so readers never have to special-case a
missing folder.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_reports(reports: Mapping[str, DataFrame], out_dir: str, parallel: int = 4) -> dict[str, str]:
    """Write each report to ``out_dir/<name>``; returns the folders.

    The reports are independent, so up to ``parallel`` of them are written
    as concurrent Spark jobs; small reports then share the cluster instead
    of waiting for each other.  Any failure is raised after all finished.
    """
    paths = {name: os.path.join(out_dir, name) for name in reports}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_report, df, paths[name]) for name, df in reports.items()]
    for future in futures:
        future.result()
    return paths


def manifest(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """(report_name, num_rows) counted from what was written."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(name).alias("report_name"), "num_rows"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("report_name")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
