"""Session settings and the shared work folder.

``configure`` applies the settings the reports rely on to an existing
session: UTC session time (so collected timestamps read as UTC), adaptive
query execution with partition coalescing and skew-join splitting.

Jobs that cut lineage or write intermediate tables use ``work_dir``: the
cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.  The
library never falls back to a machine-local folder; a session without that
setting is an error.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Work folders handed out in this run.
_made: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``
    or the folder set with ``SparkContext.setCheckpointDir``)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write intermediate tables need a shared folder")
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    path = os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    _made.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run got from ``work_dir``, and refuses any other."""
    if path not in _made:
        raise ValueError(f"{path} is not a work folder of this run")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _made.discard(path)
