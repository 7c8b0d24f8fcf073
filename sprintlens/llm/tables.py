"""Reading document tables and keeping intermediate results.

``stored`` writes a result as Parquet under the session's shared checkpoint
folder and reads it back, so that a lost executor never causes the work
before it to be repeated, and every later step sees the same rows.
"""

from __future__ import annotations

import os

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sprintlens.session import configure, work_dir

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet``, one file or a folder of part files."""
    configure(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """The folders that ``stored`` writes inside the block, in order, so that the
    caller can remove them with ``remove_work_dir`` once nothing reads them."""
    token = _written.set(paths := [])
    try:
        yield paths
    finally:
        _written.reset(token)
