"""How far the sources of each language differ in their words.

Each source of a language has a share for every common term: its smoothed part
of a billion.  Two sources diverge by the sum of the differences of their shares.

All pairs of sources over all terms form a cube.  It is cut into cells of a block
of sources, another block of sources and a block of terms.  A slice of counts
(one block of sources, one block of terms) is sent to every cell that needs it, a
task compares the sources of its cell over the cell's terms alone, and the partial
sums are added up along the terms.  So no task holds more than one cell, however
many sources, terms and documents there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.llm.tables import stored
from sprintlens.operators.broadcast import checked_broadcast

MIN_DOCUMENTS = 30
SMOOTHING = 5
WHOLE = 1_000_000_000
TOP_TERMS = 50
# Sources and terms of a block: a cell's table of shares takes about 2 MB.
BLOCK_SOURCES = 64
BLOCK_TERMS = 2_048
# Terms that a task counts before it sends them on, and bytes of text split at a time.
HELD_TERMS = 300_000
SLICE_BYTES = 4_000_000

# Letters and all bytes of characters beyond ASCII stay, with A to Z in lower case.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
COUNTS = "lang string, source string, term string, n long, documents long"


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded length."""
    text = text.translate(LETTERS)
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + SLICE_BYTES)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def taken() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in found.items():
            terms = pa.array([None, *times], pa.binary()).cast(pa.string())
            names = [pa.array([name] * len(terms), pa.string()) for name in (lang, source)]
            counts = [pa.array([0, *c], pa.int64()) for c in (times.values(), map(documents.get, times))]
            yield pa.RecordBatch.from_arrays([*names, terms, *counts], names=[c.split()[0] for c in COUNTS.split(", ")])

    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            times, documents = found.setdefault((lang, source), (Counter(), Counter()))
            before, seen = len(times), set()
            for words in _words(text.as_py()):
                times.update(words)
                seen.update(words)
            documents.update(seen)
            held += len(times) - before
            if held > HELD_TERMS:
                yield from taken()
                found, held = {}, 0
    yield from taken()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): how often each term occurs and in how
    many documents.  Each group also has a row without a term."""
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInArrow(_count, COUNTS).groupBy("lang", "source", "term")
    return counted.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(count: Column, total: str, terms: str) -> Column:
    """The smoothed part of a billion.  Decimals keep it exact for any count."""
    part = (count.cast("decimal(20,0)") + SMOOTHING) * F.lit(WHOLE).cast("decimal(10,0)")
    whole = F.col(total).cast("decimal(20,0)") + F.col(terms).cast("decimal(18,0)") * SMOOTHING
    return F.when(F.col(terms) > 0, F.call_function("div", part, whole) + 1).otherwise(0).cast("long")


def _compared(cell: pd.DataFrame) -> pd.DataFrame:
    """Partial divergence of the cell's pairs of sources.  Rows without a term
    name the sources, with the share of a term that they don't have."""
    named = cell["term"].isna()
    heads, entries = cell[named], cell[~named]
    sources, absent = heads["source"].to_numpy(), heads["share"].to_numpy(np.int64)
    column, terms = pd.factorize(entries["term"])
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[pd.Index(sources).get_indexer(entries["source"]), column] = entries["share"]
    # Terms of the block that no source of the cell has.
    rest = int(heads["terms"].iloc[0]) - len(terms)
    first, second = (int(cell[c].iloc[0]) for c in ("first", "second"))
    block = heads["block"].to_numpy()
    found = []
    for a in np.flatnonzero(block == first):
        others = np.flatnonzero(block == second)
        others = others[others > a] if first == second else others
        apart = np.abs(shares[others] - shares[a]).sum(1) + rest * np.abs(absent[others] - absent[a])
        found.append(pd.DataFrame({"source": sources[a], "item": sources[others], "value": apart}))
    made = pd.concat(found) if found else pd.DataFrame({"source": [], "item": [], "value": []})
    return made.assign(lang=cell["lang"].iloc[0])[["lang", "source", "item", "value"]]


def _pairs(entries: DataFrame, kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for all ordered pairs of a language's sources."""
    term_block = F.pmod(F.xxhash64("term"), F.col("term_blocks")).alias("slice")
    per_lang = groups.select("lang", "term_blocks").distinct()
    sizes = kept.join(per_lang, "lang").groupBy("lang", term_block).agg(F.count(F.lit(1)).alias("terms"))
    heads = groups.select(
        "lang", "source", "block", "blocks", "absent", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("slice")
    )
    heads = heads.join(sizes, ["lang", "slice"], "left").select(
        "lang", "source", "block", "blocks", "slice",
        F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"), F.coalesce("terms", F.lit(0)).alias("terms"),
    )
    body = entries.select("lang", "source", "block", "blocks", term_block, "term", "share", F.lit(None).cast("long").alias("terms"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = heads.unionByName(body).select("*", other.alias("other")).select(
        "lang", "slice", "source", "block", "term", "share", "terms",
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
    )
    partial = cells.groupBy("lang", "first", "second", "slice").applyInPandas(
        _compared, "lang string, source string, item string, value long"
    )
    once = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return once.select("lang", "value", F.inline(both)).select("lang", "source", "item", "value")


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """One row for each pair of sources of a language and for each source's most
    typical terms: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    A term is a run of letters and other characters beyond ASCII, with A to Z in
    lower case.  A language keeps the terms of at least ``min_documents`` of its
    documents, and a source's share of a term is ``1 + floor(10^9 * (n + 5) / (N +
    5 V))`` for n of its N occurrences of V kept terms.

    * ``pair``: ``item`` is another source, ``value`` the sum of the differences of
      their shares, 0 if no term is kept.
    * ``term``: ``item`` is a term that the source has and uses more than the whole
      language, ``value`` the difference; the first ``top_terms`` only.

    ``rank`` counts from 1 by falling value, then by item.  NULL ``text``, ``lang``
    and ``source`` count as empty.  Repeated rows count as often as they stand, other
    columns are ignored, and an empty table gives no rows.
    """
    counts = stored(term_counts(documents), "term-counts")
    kept = stored(
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .drop("documents"),
        "kept-terms",
    )
    # Both sides are stored, so a term that very many sources have can be split.
    own = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "source-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    sums = own.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    everyone = counts.where("term is null").select("lang", "source")
    blocks = everyone.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).cast("int").alias("blocks"))
    groups = (
        everyone.join(sums, ["lang", "source"], "left")
        .join(blocks, "lang")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "kept", "lang_total"])
        .withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int"))
        .withColumn("term_blocks", F.greatest(F.lit(1), F.ceil(F.col("kept") / BLOCK_TERMS).cast("int")))
        .withColumn("absent", _share(F.lit(0), "total", "kept"))
    )
    groups = checked_broadcast(groups)
    shares = own.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), "total", "kept"))
    above = F.col("share") - _share(F.col("lang_n"), "lang_total", "kept")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = (
        shares.select("lang", "source", F.col("term").alias("item"), above.alias("value"))
        .where("value > 0")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_terms)
    )
    pairs = _pairs(shares, kept, groups).withColumn("rank", F.row_number().over(order))
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank")
    )
