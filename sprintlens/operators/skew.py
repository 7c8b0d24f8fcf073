"""Joins of skewed rows with an aggregate.

Adaptive execution splits a hot key of a join over several tasks, but only if both
inputs come straight from a shuffle.  An aggregate on the join key is finished in the
same stage as the join, which rules the split out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_own_stage(aggregate: DataFrame, *key: str) -> DataFrame:
    """``aggregate``, shuffled once more by a hash of its ``key``.  A join on the key
    then shuffles it again, like any plain input.  That costs a row for each group."""
    return aggregate.repartition(F.xxhash64(*key))
