"""Hashed character and word-form n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters worked on at a time, unless one text is longer.
BLOCK_CHARS = 1_000_000
PAD = 4
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == 0


def within_budget(rows: DataFrame, label: str, budget: int) -> DataFrame:
    """For each value of ``label``, the rows of least ``place`` whose ``features``
    take ``budget`` bytes together.  Meant for samples: one task adds up a label's sizes."""
    held = F.sum("bytes").over(Window.partitionBy(label).orderBy("place"))
    sizes = rows.select(label, "place", F.length("features").cast("long").alias("bytes")).withColumn("held", held)
    last = sizes.where(F.col("held") <= budget).groupBy(label).agg(F.max("place").alias("last"))
    # One row for each label.
    return rows.join(F.broadcast(last), label).where("place <= last").drop("last")


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of consecutive texts, each followed by ``PAD`` zeros, with
    the texts' starts and lengths."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= BLOCK_CHARS:
            yield _codes(part)
            part, size = [], 0
    if part:
        yield _codes(part)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    gap = "\0" * PAD
    codes = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return codes, np.cumsum(lengths + PAD) - lengths - PAD, lengths


def _spread(values: np.ndarray, bits: int) -> np.ndarray:
    values = (values ^ values >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    values = (values ^ values >> np.uint32(12)) * np.uint32(0x297A2D39)
    return values >> np.uint32(32 - bits)


def grams(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The hashed n-gram that starts at each place; ``n`` is at most ``PAD + 1``."""
    mixed = np.full(len(codes), n, np.uint32)
    for i in range(n):
        mixed[: len(codes) - i] = mixed[: len(codes) - i] * np.uint32(0x01000193) ^ codes[i:]
    return _spread(mixed, bits)


@lru_cache(maxsize=1)
def _upper() -> np.ndarray:
    """0 for no letter, 1 for a letter that is not a capital, 2 for a capital."""
    return np.array([(chr(c).isalpha() + chr(c).isupper()) for c in range(1 << 16)], np.uint8)


def word_forms(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all words, and a number for the form of each: how much of it is
    in capitals, its last character if that is no letter, and whether it
    repeats the word before."""
    inside = np.concatenate([[False], codes > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint32)
    case = _upper()[np.minimum(codes, 0xFFFF)]
    letters = np.add.reduceat(case > 0, starts, dtype=np.int64)
    capitals = np.add.reduceat(case == 2, starts, dtype=np.int64)
    style = np.select([letters == 0, capitals == 0, (capitals == letters) & (letters > 1), capitals == 1], [0, 1, 2, 3], 4)
    last = np.where(case[ends - 1] > 0, 0, codes[ends - 1])
    # Characters weighed by their place in the word, so that sums tell words apart.
    lengths = ends - starts
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weighed = codes[inside[1:-1]] * _spread(places.astype(np.uint32) + np.uint32(1), 32)
    names = np.add.reduceat(weighed, np.cumsum(lengths) - lengths, dtype=np.uint32)
    again = np.concatenate([[False], (names[1:] == names[:-1]) & (starts[1:] - ends[:-1] < PAD)])
    return starts, (last * 16 + style * 2 + again).astype(np.uint32)
