"""Mixing sources to target weights.

Every document gets a random key from a hash of its id and text.  Within a
source the documents stand in the order of their keys, the running total of
their words gives each its place, and the mix takes the words before the
source's budget.  A budget beyond the source's own size takes the source whole
as often as it fits and then the cut part once more.

The order is kept in key ranges: each range is sorted by itself and starts at
the total of the ranges before it.  A source that holds most of the corpus is
thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Key ranges of a source, as a power of two.
RANGE_BITS = 12
MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    The sources in order, NULL last, weigh ``weights`` in turn and share the
    sum of all sizes.  A target stops at ``max_epochs`` times its source's
    size, and the others share what it leaves.  The table has a row for each
    source, which one task sorts.
    """
    everything = W.partitionBy()
    turn = (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = totals.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"),
        (F.col("source_size") * max_epochs).cast("double").alias("most"),
    )
    # In order of most / weight, the sources that reach their limit come
    # first.  What the rest gets for each unit of weight peaks behind them.
    filling = everything.orderBy(F.col("most") / F.col("weight"), "source")
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return ranked.withColumn("share", left / heavy).select(
        "source",
        "source_size",
        F.least("most", F.max("share").over(everything) * F.col("weight")).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Each document with its part in the mix: ``document`` (its ``carried``
    columns, by default all), ``size`` (its words), ``source_size``, ``target`` and ``taken`` (the
    words the mix takes from it, repeats counted).

    The words taken from a source add up to its target, rounded.  NULL and
    empty texts have size 0 and give nothing.  A NULL source is a source of its
    own.  Rows repeated in full are separate documents.  An empty table gives
    no rows.  The same rows give the same mix in any order.
    """
    placed = documents.select(
        F.struct(*carried).alias("document"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    ).withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))

    by_range = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = by_range.select(
        "source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start")
    )
    totals = by_range.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(totals, weights, max_epochs)
    plan = ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select(
        "r.source", "range", "range_start", "source_size", "target"
    )

    so_far = W.partitionBy("d.source", "d.range").orderBy("key").rowsBetween(W.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(so_far), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.try_divide(budget, F.col("source_size")).cast("long"), F.lit(0))
    rest = budget - epochs * F.col("source_size")
    last = F.greatest(F.lit(0), F.least("size", rest - start))
    return (
        placed.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source and d.range = p.range"))
        .select("document", "size", "source_size", "target", (epochs * F.col("size") + last).alias("taken"))
    )


def mixed_documents(documents: DataFrame, **options: object) -> DataFrame:
    """The mix itself, with the columns of ``documents``: a document stands as
    often as it is taken whole, and the one at the budget's end also stands
    with its first words only."""
    mixed = mix_sources(documents, **options)
    whole = F.try_divide("taken", "size").cast("long")
    copies = mixed.where("taken > 0").select(
        "document",
        "size",
        "taken",
        whole.alias("whole"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))).alias("copy"),
    )
    words = F.regexp_extract_all("document.text", F.lit(f"{SPACE}*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(words, 1, (F.col("taken") - F.col("whole") * F.col("size")).cast("int")), "")
    text = F.when(F.col("copy") <= F.col("whole"), F.col("document.text")).otherwise(cut)
    return copies.select(
        *(text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns)
    )


def source_mix(documents: DataFrame) -> DataFrame:
    """Each document's size and the words the default mix takes from it."""
    return mix_sources(documents, carried=["doc_id"]).select(
        "document.doc_id", "size", "source_size", "target", "taken"
    )
