"""Approximate summaries with stated error bounds.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
input partition (vectorised with pandas inside ``mapInPandas``) and merges
the partition summaries with an ordinary grouped sum.  Each counter
underestimates its key's true count by at most ``N / (k + 1)`` in total,
where ``N`` is the number of rows summarised, and any key with more than
``N / (k + 1)`` rows is guaranteed a counter.  Only ``k`` rows per partition
cross the shuffle, however many distinct keys the data holds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(key: str, k: int):
    def summarize(batches):
        counters = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            counters = counters.add(pdf[key].value_counts(dropna=True), fill_value=0)
            if len(counters) > k:
                # Merge step of mergeable summaries: subtract the (k+1)-th
                # largest counter from all and keep the positive ones.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({key: counters.index.astype(object), "count": counters.values.astype("int64")})
        out["rows_seen"] = 0
        total = pd.DataFrame({key: [None], "count": [0], "rows_seen": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitters(df: DataFrame, key: str, k: int = 1000) -> tuple[DataFrame, DataFrame]:
    """(estimates, total): per-key lower-bound counts, and a one-row frame
    with the number of rows summarised.  ``key`` must be non-NULL."""
    summaries = df.select(key).mapInPandas(
        _misra_gries(key, k), f"{key} string, count long, rows_seen long"
    )
    merged = summaries.groupBy(key).agg(F.sum("count").alias("estimate"), F.sum("rows_seen").alias("rows_seen"))
    estimates = merged.where(F.col(key).isNotNull()).select(key, "estimate")
    total = merged.where(F.col(key).isNull()).select(F.col("rows_seen").alias("total_rows"))
    return estimates, total


def frequent_keys(
    df: DataFrame, key: str, report_share: float = 0.0075, k: int = 1000, name: str = "estimate"
) -> DataFrame:
    """Keys whose estimated share of the rows is at least ``report_share``.

    With ``k = 1000`` the estimate is at most 0.1% of the rows below the
    true count, so every key holding 1% or more is reported and no key under
    0.5% is, at the default threshold of 0.75%.
    """
    estimates, total = heavy_hitters(df, key, k)
    joined = estimates.join(F.broadcast(total), how="inner", on=F.lit(True))
    return joined.where(F.col("estimate") >= F.col("total_rows") * F.lit(report_share)).select(
        key, F.col("estimate").cast("double").alias(name)
    )
