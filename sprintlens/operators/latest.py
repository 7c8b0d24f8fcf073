"""Rows at the greatest value of an ordering column within each group.

Ties are kept (``rank``, not ``row_number``).  Catalyst plans a filter on
``rank == 1`` as a partial ``WindowGroupLimit`` before the shuffle and a
final one after it, so a hot group is reduced to its tied maxima inside
each map task and only those rows cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_at_group_max(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Every row whose ``order_col`` equals the maximum of its ``keys`` group."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def rows_at_group_max_by_join(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Same result as ``rows_at_group_max``, written as an aggregate joined
    back on the group keys and the maximum (two scans, one hash aggregate)."""
    maxima = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return df.join(maxima, [*keys, order_col], "left_semi").select(*df.columns)
