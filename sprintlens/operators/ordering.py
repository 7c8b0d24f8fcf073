"""Globally sorted report output.

A global sort range-partitions its input, and the range partitioner finds
its bounds by running the plan below it once more just to sample it.  When
that plan is a scan with the time parse and a broadcast join, the sample
pass repeats all of it.  Hash-partitioning the (much smaller) output rows
first puts a shuffle boundary there: adaptive execution materialises it,
and the sample pass reads those shuffled rows instead of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_output(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df.orderBy(*order)`` with a hash exchange on all columns first."""
    return df.repartition(*[F.col(c) for c in df.columns]).orderBy(*order)
