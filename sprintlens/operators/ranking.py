"""Counting and top-k helpers with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "num_commits") -> DataFrame:
    """Row counts per key (repeats counted); partial aggregation makes a hot
    key cheap because each map task ships one row per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranked(df: DataFrame, key: str, count_col: str = "num_commits") -> DataFrame:
    """Counts ordered by count descending, then key ascending."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc())


def top_k(df: DataFrame, key: str, k: int, count_col: str = "num_commits") -> DataFrame:
    """The first ``k`` rows of ``ranked``; planned as a single
    ``TakeOrderedAndProject`` (a per-task heap of ``k`` rows)."""
    return ranked(df, key, count_col).limit(k)


def top_k_per_group(
    df: DataFrame, group: str, key: str, k: int, count_col: str = "num_commits", position: str = "position"
) -> DataFrame:
    """Top ``k`` per group with a 1-based position; the ``position <= k``
    filter becomes a partial ``WindowGroupLimit`` before the shuffle."""
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
