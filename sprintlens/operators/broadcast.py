"""Broadcasting a derived set only after its size is known.

Sets such as the absent people of a sprint come out of an aggregation, so
the planner cannot estimate their size and plans a sort-merge join, which
shuffles the large side (every commit at or after a deadline) by author.
``checked_broadcast`` writes the set once with a reliable checkpoint (which
also cuts its lineage), counts it, and marks it for broadcast when it holds
at most ``max_rows`` rows; a larger set is joined with a shuffle as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a derived key set (author names, sprint and author pairs) that
# may be shipped to every task: about 50 MB of short keys.
MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    saved = df.checkpoint(eager=True)
    if saved.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(saved)
    return saved
