"""Removing passages that an earlier document has already.

A byte goes when some string of 50 bytes over it also starts in a document with
a smaller id.  Documents are parsed as in prefix-free parsing: hashes of eight
bytes act as triggers, and the least hash among the triggers of a 50-byte string
decides to which phrase the string belongs.  Wherever the same 50 bytes stand,
they have the same trigger at the same place.  So repeated text has equal
phrases, and only the dictionary of distinct phrases needs a closer look.

1. Phrases are dealt out by their trigger and sorted.  All copies of a phrase but
   those in its first document are repeats.
2. Phrases that are alike around the trigger but not equal may share some 50-byte
   strings, as at the ends of a copied passage.  Their suffixes of 50 bytes are
   dealt out and sorted in the same way.

Each task remembers the phrases that it sent last and sends them for its own first
document only, so few copies of a passage that most documents have come together.
The number of groups that phrases are dealt to follows from the size of the corpus,
so a group takes the same memory however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sprintlens.llm.tables import stored

LENGTH = 50
TRIGGER = 8
# Wherever the trigger stands in a string, the string holds one of these stretches:
# NEAR bytes that begin so many bytes before the trigger.
SHIFTS, NEAR = (0, 14, 28), 36
BLOCK_BYTES = 1_500_000
# Bytes of text for each group of phrases, and phrases that a task remembers.
GROUP_BYTES = 16_000_000
REMEMBERED = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SYMBOLS = np.random.default_rng(50).integers(1, 1 << 63, 256, np.uint64)

PIECES = "task int, hash binary, near0 binary, near1 binary, near2 binary, doc binary, start binary, size binary, done binary"
KINDS = {"hash": "<u8", "near0": "<u4", "near1": "<u4", "near2": "<u4", "doc": "<i8", "start": "<i4", "size": "u1"}
FOUND = "doc_id long, start long, stop long, open boolean"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


class Block:
    """Bytes of several documents, with hashes of any stretch of them."""

    def __init__(self, ids: list[int], texts: list[bytes]) -> None:
        self.ids = np.array(ids, np.int64)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begins = np.cumsum(self.sizes) - self.sizes
        # Room behind the last document for strings that would run over.
        self.data = np.frombuffer(b"".join(texts) + bytes(LENGTH), np.uint8)
        n = len(self.data)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, BASE)]))
        self._back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, INVERSE)]))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(SYMBOLS[self.data] * powers)])

    def hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Equal for equal stretches, wherever they stand."""
        found = (self._sums[starts + sizes] - self._sums[starts]) * self._back[starts]
        return _mixed(found + np.uint64(1) * np.asarray(sizes, np.uint64))

    def phrases(self) -> tuple[np.ndarray, ...]:
        """Document, start, number of 50-byte strings and trigger of each phrase."""
        n = len(self.data) - LENGTH
        grams = np.ndarray((n + LENGTH - TRIGGER + 1,), "<u8", self.data, strides=(1,))
        # The place in the low bits settles ties and tells where the least is.
        bits = np.uint64(max(1, int(len(grams)).bit_length()))
        least = _mixed(grams) >> bits << bits | np.arange(len(grams), dtype=np.uint64)
        width, window = 1, LENGTH - TRIGGER + 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        trigger = (least[:n] & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
        owner = np.repeat(np.arange(len(self.ids)), self.sizes)
        starts = np.flatnonzero(np.arange(n) + LENGTH <= (self.begins + self.sizes)[owner])
        trigger, owner = trigger[starts], owner[starts]
        new = np.flatnonzero(np.diff(trigger, prepend=-1))
        counts = np.diff(new, append=len(starts))
        return owner[new], starts[new], counts, trigger[new]


def _blocks(rows: Iterable[tuple]) -> Iterator[tuple[Block, list]]:
    """Blocks of (id, text, ...) rows, with what else the rows hold."""
    ids, texts, rest, size = [], [], [], 0
    for doc_id, text, *more in rows:
        if doc_id is None or not text or len(text) < LENGTH:
            continue
        ids.append(doc_id)
        texts.append(text)
        rest.append(more)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield Block(ids, texts), rest
            ids, texts, rest, size = [], [], [], 0
    if ids:
        yield Block(ids, texts), rest


def _repeats(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which pieces are also in a document with a smaller id."""
    order = np.lexsort((ids, hashes))
    ordered = hashes[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    least = ids[order[np.flatnonzero(first)]][np.cumsum(first) - 1]
    found = np.zeros(len(ids), bool)
    found[order] = ids[order] > least
    return found


class Memory:
    """The phrases that a task sent last, with their documents.  A later phrase takes
    the place of an earlier one, which is then sent once more if it comes again."""

    def __init__(self) -> None:
        self._hashes = np.zeros(REMEMBERED, np.uint64)
        self._ids = np.full(REMEMBERED, np.iinfo(np.int64).max)

    def repeats(self, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which pieces were sent for a document with a smaller id."""
        place = hashes % np.uint64(REMEMBERED)
        return (self._hashes[place] == hashes) & (self._ids[place] < ids)

    def add(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        place = hashes % np.uint64(REMEMBERED)
        # Of pieces with one place, the last in order is written to both tables.
        last = len(place) - 1 - np.unique(place[::-1], return_index=True)[1]
        self._hashes[place[last]], self._ids[place[last]] = hashes[last], ids[last]


def _joined(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Overlapping and touching stretches of a document as one."""
    if not len(ids):
        return np.zeros((0, 3), np.int64)
    order = np.lexsort((starts, ids))
    ids, starts, stops = ids[order], starts[order], stops[order]
    # Documents are set apart, so that one running maximum serves them all.
    apart = np.cumsum(np.diff(ids, prepend=ids[0]) != 0) * (int(stops.max()) + 1)
    reach = np.maximum.accumulate(stops + apart)
    new = np.concatenate([[True], (starts + apart)[1:] > reach[:-1]]) | (np.diff(apart, prepend=-1) > 0)
    at = np.flatnonzero(new)
    return np.stack([ids[at], starts[at], np.maximum.reduceat(stops, at)], 1)


def _dealt(block: Block, owner, start, count, place, near: list[np.ndarray], tasks: int, sent: Memory) -> pa.RecordBatch:
    """Pieces by group.  What this task alone shows to be a repeat is done."""
    ids, start_in = block.ids[owner], start - block.begins[owner]
    hashes = block.hashes(start, count + LENGTH - 1)
    done = _repeats(hashes, ids) | sent.repeats(hashes, ids)
    sent.add(hashes[~done], ids[~done])
    finished = _joined(ids[done], start_in[done], (start_in + count)[done] + LENGTH - 1)
    kept = np.flatnonzero(~done)
    task = (place[kept] % np.uint64(tasks)).astype(np.int32)
    order = np.argsort(task, kind="stable")
    kept, task = kept[order], task[order]
    numbers, cuts = np.unique(task, return_index=True)
    if not len(numbers):
        numbers, cuts = np.array([int(ids[0]) % tasks if len(ids) else 0], np.int32), np.array([0])
    columns = [hashes, *near, ids, start_in, count]
    rows: list[list] = [[] for _ in range(len(columns) + 2)]
    for i, (number, a, b) in enumerate(zip(numbers.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(kept)])):
        rows[0].append(number)
        for row, column, kind in zip(rows[1:], columns, KINDS.values()):
            own = column[kept[a:b]]
            # Ids are sent as steps, mostly zero, which the shuffle compresses.
            row.append((np.diff(own, prepend=0) if column is ids else own).astype(kind).tobytes())
        rows[-1].append(finished[i :: len(numbers)].astype("<i8").tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[0], pa.int32()), *(pa.array(r, pa.binary()) for r in rows[1:])],
        names=[c.split()[0] for c in PIECES.split(", ")],
    )


def _alike(near: np.ndarray, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Pieces whose neighbourhood another phrase of another document shares."""
    order = np.lexsort((hashes, near))
    ordered = near[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    mixed = [np.maximum.reduceat(v[order], starts) != np.minimum.reduceat(v[order], starts) for v in (hashes, ids)]
    group = np.repeat(mixed[0] & mixed[1], np.diff(starts, append=len(order)))
    found = np.zeros(len(near), bool)
    found[order] = group & (ordered != 0)
    return found


def _sorted_out(group: pd.DataFrame) -> pd.DataFrame:
    """Repeats among a task's pieces, and the phrases to look into (``open``)."""
    hashes, *near, _, start, size = (np.frombuffer(b"".join(group[c]), k) for c, k in KINDS.items())
    ids = np.concatenate([np.cumsum(np.frombuffer(steps, KINDS["doc"])) for steps in group["doc"]])
    done = np.frombuffer(b"".join(group["done"]), "<i8").reshape(-1, 3)
    open_ = np.zeros((0, 3), np.int64)
    if len(ids):
        start = start.astype(np.int64)
        stop = start + size
        again = _repeats(hashes, ids)
        done = np.concatenate([done, np.stack([ids[again], start[again], stop[again] + LENGTH - 1], 1)])
        left = np.flatnonzero(~again)
        if len(left):
            look = left[np.any([_alike(n[left], hashes[left], ids[left]) for n in near], axis=0)]
            open_ = np.stack([ids[look], start[look], stop[look]], 1)
    done = _joined(*done.T)
    rows = np.concatenate([done, open_])
    return pd.DataFrame(
        {"doc_id": rows[:, 0], "start": rows[:, 1], "stop": rows[:, 2], "open": np.arange(len(rows)) >= len(done)}
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(i).cast(pa.binary()) if i == 1 else batch.column(i) for i in range(batch.num_columns)))


def repeated_stretches(documents: DataFrame, tasks: int) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of bytes that an earlier document has.
    Stretches of a document may overlap."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sent = ((i.as_py(), t.as_py()) for i, t in _rows(batches)), Memory()
        for block, _ in _blocks(rows):
            owner, start, count, trigger = block.phrases()
            begin, end = block.begins[owner], (block.begins + block.sizes)[owner]
            near = []
            for shift in SHIFTS:
                at = trigger - shift
                inside = (at >= begin) & (at + NEAR <= end)
                hashes = block.hashes(np.where(inside, at, 0), NEAR) >> np.uint64(32)
                near.append(np.where(inside, hashes, np.uint64(0)))
            yield _dealt(block, owner, start, count, block.hashes(trigger, TRIGGER), near, tasks, sent)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sent = ((i.as_py(), t.as_py(), p.as_py()) for i, t, p in _rows(batches)), Memory()
        for block, phrases in _blocks(rows):
            owner = np.repeat(np.arange(len(phrases)), [len(p[0]) for p in phrases])
            bounds = np.array([(x["start"], x["stop"]) for p in phrases for x in p[0]], np.int64)
            size = bounds[:, 1] - bounds[:, 0]
            owner, first = np.repeat(owner, size), np.repeat(bounds[:, 0] - np.cumsum(size) + size, size)
            start = first + np.arange(size.sum()) + block.begins[owner]
            nothing = np.zeros(len(start), np.uint32)
            place = block.hashes(start, LENGTH) >> np.uint64(20)
            yield _dealt(block, owner, start, np.ones(len(start), np.int64), place, [nothing] * len(SHIFTS), tasks, sent)

    found = stored(
        documents.select("doc_id", "text").mapInArrow(parse, PIECES).repartition(tasks, "task").groupBy("task").applyInPandas(_sorted_out, FOUND),
        "phrases",
    )
    phrases = found.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("phrases"))
    again = (
        documents.select("doc_id", "text")
        .join(phrases, "doc_id")
        .mapInArrow(suffixes, PIECES)
        .repartition(tasks, "task")
        .groupBy("task")
        .applyInPandas(_sorted_out, FOUND)
    )
    return found.where("not open").union(again).select("doc_id", "start", "stop")


def deduplicated_passages(documents: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` of its text in UTF-8,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the bytes that
    remain).

    ``doc_id`` is a whole number and unique; rows that repeat it with their text
    get the same result.  A row with a NULL id is compared with nothing.  NULL
    texts count as empty.  Other columns are ignored, and an empty table gives no
    rows.  ``tasks`` is the number of groups that phrases are dealt to, by
    default one for each 16 MB of text and the session's shuffle partitions at least.
    """
    documents = documents.select("doc_id", "text")
    if tasks is None:
        size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        tasks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    if documents.schema["doc_id"].dataType != LongType():
        documents = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    # Both joins read the same rows with an id, so that texts are shuffled once.
    known = documents.where("doc_id is not null")
    stretches = repeated_stretches(known, tasks)
    gone = stretches.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("gone"))

    def cut(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, gone):
            data = (text or "").encode()
            kept, at, removed, runs = [], 0, 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in (() if spans is None else spans)):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs += 1
                    at = start
                removed += max(0, stop - at)
                at = max(at, stop)
            kept.append(data[at:])
            rows.append((len(data), removed, runs, b"".join(kept)))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    result = F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")("text", "gone")
    rest = documents.where("doc_id is null").withColumn("gone", F.lit(None).cast(gone.schema["gone"].dataType))
    return known.join(gone, "doc_id", "left").union(rest).select("doc_id", result.alias("r")).select("doc_id", "r.*")


def passage_removals(documents: DataFrame) -> DataFrame:
    """What removing repeated passages leaves of each document, as a digest."""
    return deduplicated_passages(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
