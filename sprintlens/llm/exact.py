"""Exact deduplication with cuckoo filters of live digests.

A cuckoo filter holds two bytes for a digest and answers "certainly new" or
"perhaps here".  It takes deletions as well, so it can follow a corpus that
changes.  When it overflows it is built anew, twice as large, from the keys
stored beside it.

``exact_duplicates`` deals the digests out by value and passes each share
through a filter.  Only digests that the filter has perhaps met before are
compared with the stored digests, which finds their groups exactly.  The rest,
most of a corpus, are settled without a comparison.

``DigestIndex`` keeps the same filters as a table, for corpora that grow and
shrink between runs.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.llm.tables import stored
from sprintlens.operators.skew import in_own_stage

SPACES = r"[\x20\x09-\x0D]+"


class CuckooFilter:
    """Approximate set of keys, 64 bits or longer, that can be deleted again.

    A key has a 16-bit mark and two possible buckets of four marks.  A key that
    was inserted is always found; another one is found by mistake about once in
    8,000 times.  Keys inserted twice are held twice.
    """

    SLOTS = 4
    MOVES = 256

    def __init__(self, expected: int = 64) -> None:
        self._keys: dict[int, int] = {}
        self._build(max(16, expected // 3))

    def _build(self, buckets: int) -> None:
        self._mask = (1 << (buckets - 1).bit_length()) - 1
        self._marks = array("H", bytes(2 * self.SLOTS * (self._mask + 1)))

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48 & 0xFFFF) or 1
        first = key & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._mask)

    def _slot(self, bucket: int, mark: int) -> int | None:
        start = bucket * self.SLOTS
        for i in range(start, start + self.SLOTS):
            if self._marks[i] == mark:
                return i
        return None

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return self._slot(first, mark) is not None or self._slot(second, mark) is not None

    def _put(self, key: int) -> bool:
        mark, first, second = self._places(key)
        for bucket in (first, second):
            if (free := self._slot(bucket, 0)) is not None:
                self._marks[free] = mark
                return True
        bucket = second
        for move in range(self.MOVES):
            at = bucket * self.SLOTS + move % self.SLOTS
            mark, self._marks[at] = self._marks[at], mark
            bucket = self._other(bucket, mark)
            if (free := self._slot(bucket, 0)) is not None:
                self._marks[free] = mark
                return True
        return False

    def insert(self, key: int) -> None:
        held = self._keys[key] = self._keys.get(key, 0) + 1
        # Beyond both buckets' slots, the count beside the key stands for more.
        if held > self.SLOTS or self._put(key):
            return
        buckets = self._mask + 1
        while True:
            buckets *= 2
            self._build(buckets)
            if all(self._put(k) for k, n in self._keys.items() for _ in range(min(n, self.SLOTS))):
                return

    def delete(self, key: int) -> bool:
        """Takes one copy of ``key`` out; False if it was never inserted."""
        held = self._keys.get(key, 0)
        if not held:
            return False
        if held > 1:
            self._keys[key] = held - 1
        else:
            del self._keys[key]
        if held <= self.SLOTS:
            mark, first, second = self._places(key)
            at = self._slot(first, mark)
            self._marks[self._slot(second, mark) if at is None else at] = 0
        return True

    def holds(self, key: int) -> bool:
        """Whether ``key`` is live, by the keys stored beside the marks."""
        return key in self and key in self._keys

    def keys(self) -> Iterable[tuple[int, int]]:
        """Stored keys with their number of copies."""
        return self._keys.items()


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text), 256))


def _key(sha: Column) -> Column:
    """The first eight bytes of a digest as a number."""
    return F.conv(F.hex(F.substring(sha, 1, 8)), 16, -10).cast("long")


def _once_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each key once, with whether the batch repeats it: however common a text
    is, few of its rows are sent on."""
    for batch in batches:
        keys, counts = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts > 1)], names=["key", "again"])


def _met_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    live = CuckooFilter()
    for batch in batches:
        met = []
        for key, again in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key in live:
                met.append(key)
            else:
                live.insert(key)
                if again:
                    met.append(key)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64())], names=["key"])


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the smallest id with an
    equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they match after each run of ASCII white space is
    replaced by one space; a NULL text equals an empty one.  Of rows that repeat
    an id as well, one is kept.  A NULL id sorts last.  Other columns are
    ignored, and an empty table gives no rows.
    """
    rows = stored(
        documents.select("doc_id", digest(F.col("text")).alias("sha")).withColumn("row", F.monotonically_increasing_id()),
        "digests",
    ).withColumn("key", _key(F.col("sha")))
    sent = rows.select("key").mapInArrow(_once_per_batch, "key long, again boolean")
    met = sent.repartition("key").mapInArrow(_met_before, "key long").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), "row"))
    groups = (
        rows.join(met, "key", "left_semi")
        .groupBy("sha")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
    )
    alone = F.col("size").isNull()
    return rows.join(in_own_stage(groups, "sha"), "sha", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def without_duplicates(documents: DataFrame) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns.

    Rows are matched by id and text together, which spreads the copies of one
    text over many tasks.
    """
    key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("sha"))
    kept = exact_duplicates(documents).where("kept").select(F.col("doc_id"), F.col("text_sha256").alias("sha"))
    rows = documents.select("doc_id", F.struct("*").alias("row"), F.lower(F.hex(digest(F.col("text")))).alias("sha"))
    return (
        rows.select("row", key.alias("key"))
        .join(kept.select(key.alias("key")), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


class DigestIndex:
    """Filters of a corpus's live digests, as a table of ``shard``, ``keys`` and
    ``copies``, for loads that come and go.  Keys are whole digests.

    ``change`` returns the next index; the caller writes ``table`` where it
    likes.  ``live`` tells which documents of a load are in the corpus already.  Choose ``shards`` so that a shard holds some million digests.
    """

    SCHEMA = "shard int, keys array<binary>, copies array<int>"

    def __init__(self, table: DataFrame, shards: int) -> None:
        self.table, self.shards = table, shards

    @classmethod
    def empty(cls, spark, shards: int = 256) -> DigestIndex:
        return cls(spark.createDataFrame([], cls.SCHEMA), shards)

    def _keys(self, documents: DataFrame, change: int) -> DataFrame:
        sha = digest(F.col("text")).alias("key")
        counted = documents.select(sha).groupBy("key").agg((F.count(F.lit(1)) * change).alias("change"))
        return counted.withColumn("shard", F.pmod(_key(F.col("key")), F.lit(self.shards)).cast("int"))

    @staticmethod
    def _filter(held: pd.DataFrame) -> CuckooFilter:
        live = CuckooFilter(sum(len(k) for k in held["keys"]))
        for keys, copies in zip(held["keys"], held["copies"]):
            for key, n in zip(keys, copies):
                for _ in range(n):
                    live.insert(int.from_bytes(key))
        return live

    def change(self, added: DataFrame | None = None, removed: DataFrame | None = None) -> DigestIndex:
        """The index after documents were added and others, by their text,
        removed.  Removing a text that is not live changes nothing."""
        changes = [self._keys(d, n) for d, n in ((added, 1), (removed, -1)) if d is not None]
        if not changes:
            return self
        load = self._filter

        def apply(held: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
            live = load(held)
            for key, n in sorted(zip(changed["key"], changed["change"]), key=lambda c: -c[1]):
                for _ in range(abs(n)):
                    live.insert(int.from_bytes(key)) if n > 0 else live.delete(int.from_bytes(key))
            shard = (held if len(held) else changed)["shard"].iloc[0]
            keys, copies = zip(*live.keys()) if live.keys() else ((), ())
            return pd.DataFrame({"shard": [shard], "keys": [[k.to_bytes(32) for k in keys]], "copies": [list(copies)]})

        both = changes[0] if len(changes) == 1 else changes[0].union(changes[1])
        merged = self.table.groupBy("shard").cogroup(both.groupBy("shard")).applyInPandas(apply, self.SCHEMA)
        return DigestIndex(merged, self.shards)

    def live(self, documents: DataFrame) -> DataFrame:
        """The rows of ``documents`` whose text is live, with all their columns."""
        load = self._filter

        def known(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            live = load(held)
            return pd.DataFrame({"key": [k for k in asked["key"] if live.holds(int.from_bytes(k))]})

        asked = self._keys(documents, 1).groupBy("shard")
        found = self.table.groupBy("shard").cogroup(asked).applyInPandas(known, "key binary")
        rows = documents.select(F.struct("*").alias("row"), digest(F.col("text")).alias("key"))
        return rows.join(found, "key", "left_semi").select("row.*")
