"""I-Match fingerprints: hashes of a text's telling terms.

Terms that are neither too rare nor too common among all documents make up a
lexicon.  A text's distinct terms in the lexicon are sorted and hashed, once for
each of several random subsets of the lexicon.  Texts that differ in a few
words still agree on the subsets that those words are not in.

Subsets come in levels.  Those of the first level share out the whole lexicon,
and those of each further level a quarter of what the one before did.  A text uses the levels on
which its subsets hold two terms or fewer on average, since hashes over many
terms change with every edit.  So short and long texts alike have telling hashes.

Terms are counted by a hash of a fixed number of bits.  That bounds the lexicon,
however large the corpus, to a table of bits that every task can hold.  All of it
is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TERM_BITS = 18
BETWEEN_TERMS = r"[^\p{L}\p{N}]+"
# Shares of documents that a term of the lexicon is in.
RAREST, COMMONEST = 0.0005, 0.02
LEVELS, SUBSETS = 6, 16
# A hash's hexadecimal digits, and what stands for a subset without terms and
# for one of a level that the text doesn't use.
DIGITS, EMPTY, UNUSED = 4, "....", "----"


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text."""
    words = F.filter(F.split(F.lower(text), BETWEEN_TERMS), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 64 - TERM_BITS)))


def lexicon(documents: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """The terms of the band, as a table of bits in 64-bit numbers.

    Counts cover all documents.  A term in at least ``rarest`` of them counts
    as present in two at least.
    """
    counts = (
        documents.select(F.explode(_terms(F.coalesce("text", F.lit("")))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = documents.count()
    # At most 2 ** TERM_BITS rows.
    kept = counts.where(F.col("n").between(max(2.0, rarest * total), max(2.0, commonest * total))).select("term").toPandas()
    bits = np.zeros(1 << TERM_BITS, np.uint8)
    bits[kept["term"].to_numpy(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view("<i8")


def _hashes(terms: Column) -> Column:
    """The hash of each subset's terms; ``terms`` are sorted."""

    def level(own: Column, number: int) -> Column:
        def subset(k: Column) -> Column:
            chosen = F.filter(own, lambda t: t.bitwiseAND((SUBSETS - 1) << 2 * LEVELS) == k)
            digits = F.right(F.lpad(F.hex(F.xxhash64(chosen)), 16, "0"), F.lit(DIGITS))
            return F.when(F.size(chosen) > 0, digits).otherwise(EMPTY)

        here = F.transform(F.lit(np.arange(SUBSETS) << 2 * LEVELS), subset)
        if number == LEVELS - 1:
            return here
        here = F.when(F.size(own) <= 2 * SUBSETS, here).otherwise(F.array_repeat(F.lit(UNUSED), SUBSETS))
        # A level's terms are worked out once, for its subsets and the next level.
        rest = F.filter(own, lambda t: t.bitwiseAND((4 << 2 * number) - 1) == 0)
        return F.concat(here, _bound(rest, lambda r: level(r, number + 1)))

    return _bound(terms, lambda t: level(t, 0))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, table: np.ndarray) -> Column:
    """Hashes of a text's terms in each subset of the lexicon.

    All terms count in a text that has none in the lexicon, such as one whose own
    copies make its terms common.
    """
    bits = F.lit(table)

    def telling(terms: Column) -> Column:
        known = F.filter(
            terms,
            lambda t: F.getbit(F.get(bits, F.shiftright(t, 6).cast("int")), F.pmod(t, F.lit(64)).cast("int")) == 1,
        )
        return _bound(known, lambda k: F.when(F.size(k) > 0, k).otherwise(terms))

    return _hashes(F.array_sort(_bound(_terms(text), telling)))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes
    among the subsets that both texts use and either has terms in."""

    def same(x: Column, y: Column) -> Column:
        compared = (x != UNUSED) & (y != UNUSED) & ((x != EMPTY) | (y != EMPTY))
        return F.when(compared, (x == y).cast("int"))

    def share(known: Column) -> Column:
        equal = F.size(F.filter(known, lambda s: s == 1)) / F.size(known)
        return F.when(F.size(known) > 0, equal).otherwise((a == b).cast("double"))

    return _bound(F.array_compact(F.zip_with(a, b, same)), share)


def with_next(documents: DataFrame, parts: int) -> DataFrame:
    """Each row of ``doc_id``, ``text`` and others with ``next``, the row that
    follows in descending order of ``doc_id``; the first follows the last.

    Ids are cut into ``parts`` ranges at ids that occur.  The highest row of
    each range also goes to the range above it, as the one that follows there,
    so that ranges are sorted apart.  NULL ids stand below all others.
    """
    steps = [i / parts for i in range(1, parts)] + [1.0]
    cuts = documents.agg(F.percentile_approx("doc_id", steps, 100 * parts).alias("c"), F.max("doc_id").alias("m")).first()
    highest = sorted({*(cuts["c"] or ()), *((cuts["m"],) if cuts["m"] is not None else ())})
    row = F.struct("*")
    if not highest:
        highest = [0]
    ends = F.lit(np.array(highest, np.int64))
    own = F.size(F.filter(ends, lambda end: end < F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))))
    top = F.col("doc_id").cast("long") == F.get(ends, own)
    above = F.when(top, F.pmod(own + 1, F.lit(len(highest))))
    placed = documents.select(row.alias("row"), F.explode(F.array_compact(F.array(own, F.when(top, -above - 1)))).alias("to"))
    # A guest's range is kept below zero.
    guest = F.col("to") < 0
    order = W.partitionBy("range").orderBy("guest", F.col("row.doc_id").desc_nulls_last())
    return (
        placed.select("row", guest.alias("guest"), F.when(guest, -F.col("to") - 1).otherwise(F.col("to")).alias("range"))
        .withColumn("next", F.lead("row").over(order))
        .where("not guest")
        .select("row.*", F.coalesce("next", "row").alias("next"))
    )


def compared_fingerprints(documents: DataFrame) -> DataFrame:
    """How fingerprints react to edits, for every document.

    The edited text has its last half replaced by the beginning of the next
    document, in descending order of ``doc_id``.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, the likeness to the edited text and to the next document.

    A NULL text counts as empty.  Equal texts have equal fingerprints.  The only
    row of a table follows itself.  Rows that share an id stand in any order.
    """
    table = lexicon(documents)
    whole = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = whole.withColumn("print", fingerprint(F.col("text"), table))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substr("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substr("next.text", F.lit(1), half)
    )
    changed = with_next(known, parts).withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
    printed = changed.withColumn("edited_print", fingerprint(F.col("edited"), table))
    return printed.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("print", "").alias("fingerprint"),
        F.array_join("edited_print", "").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next.print")).alias("near_next"),
    )
