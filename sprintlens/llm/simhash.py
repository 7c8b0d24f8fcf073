"""Near duplicates by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in at most four bits have a common variant within
two bits of each.  So every fingerprint stands for all its variants within half
the allowed distance, and fingerprints that share a variant are near.

There are 2,081 variants of a 64-bit fingerprint.  They are dealt out to tasks
by parity bits, each over a block of the fingerprint.  A change of two bits turns
at most two parities, so the variants lead to few tasks.  Only the fingerprint
itself is sent, once to each of them, and its variants for that task are made
there.  The number of tasks grows with the corpus, so that what one of them holds
stays bounded, and it works through its variants in passes of bounded size.
Fingerprints around one variant are near each other, so each is linked to one of
them and no pairs within a group are listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.llm.tables import stored
from sprintlens.operators.components import connected_components
from sprintlens.operators.skew import in_own_stage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Least number of tasks that variants are dealt to, as a power of two, and the
# fingerprints that a task holds on average before there are more tasks.
TASK_BITS = 5
TASK_FINGERPRINTS = 16_000_000
# Variants that a task makes at a time: 8 bytes each, held three times.
PASS_VARIANTS = 4_000_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the XXH64 hashes of a text's shingles.

    A to Z are lowered, words stand between ASCII white space, and repeated
    shingles count.  A shorter text is one shingle, and one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle_words, len(words))
    starts = [0, *ends[:-size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], dtype="<u8"
    )
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, *carried: Column) -> DataFrame:
    """``doc_id``, ``carried`` columns and the text's ``fingerprint`` as a signed number."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return documents.select("doc_id", *carried, F.pandas_udf(of, "long")("text").alias("fingerprint"))


class Parity:
    """Parities of a fingerprint: ``task_bits`` over blocks of its bits, then
    ``pass_bits`` over random halves of them.

    They are linear: the parities of a fingerprint with some bits changed are
    its own, XOR those of the change.
    """

    def __init__(self, task_bits: int, pass_bits: int = 0) -> None:
        halves = np.random.default_rng(64).integers(0, 1 << pass_bits, 64)
        columns = (1 << np.arange(64) % task_bits | halves << task_bits).astype(np.uint32)
        self._tables = np.zeros((8, 256), np.uint32)
        for byte in range(8):
            for bit in range(8):
                self._tables[byte, np.arange(256) >> bit & 1 == 1] ^= columns[8 * byte + bit]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        octets = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
        found = self._tables[0][octets[:, 0]]
        for byte in range(1, 8):
            found = found ^ self._tables[byte][octets[:, byte]]
        return found


def changes_within(bits: int) -> np.ndarray:
    """All 64-bit masks with at most ``bits`` ones."""
    ones = [sum(1 << b for b in c) for n in range(bits + 1) for c in combinations(range(64), n)]
    return np.array(ones, np.uint64)


def task_bits_for(fingerprints: int, max_bits: int = MAX_BITS) -> int:
    """How many tasks, as a power of two, keep each one's share bounded."""
    bits = TASK_BITS
    while fingerprints * sum(comb(bits, n) for n in range((max_bits + 1) // 2 + 1)) > TASK_FINGERPRINTS << bits:
        bits += 1
    return bits


def _by_parity(values: np.ndarray, parity: Parity) -> tuple[np.ndarray, np.ndarray]:
    """Values in order of their parities, and these."""
    found = parity(values)
    order = np.argsort(found, kind="stable")
    return values[order], found[order]


def _least_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value with the least value that its links lead to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def near_links(values: np.ndarray, task: int, task_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints that share a variant of this task."""
    masks = changes_within((max_bits + 1) // 2)
    pass_bits = max(0, int(np.ceil(np.log2(max(1, len(values) * len(masks) / (PASS_VARIANTS << task_bits))))))
    parity = Parity(task_bits, pass_bits)
    values, own = _by_parity(np.unique(values), parity)
    masks, turned = _by_parity(masks, parity)
    turns, cuts = np.unique(turned, return_index=True)
    changes = np.split(masks, cuts[1:])
    links = [np.zeros((0, 2), np.uint64)]
    for step in range(1 << pass_bits):
        # Fingerprints that each kind of change leads to this pass.
        sources = turns ^ np.uint32(task | step << task_bits)
        bounds = (np.searchsorted(own, sources, side).tolist() for side in ("left", "right"))
        made, owners = [], []
        for start, stop, change in zip(*bounds, changes):
            if stop > start:
                made.append((values[start:stop, None] ^ change).ravel())
                owners.append(np.repeat(np.arange(start, stop, dtype=np.uint32), len(change)))
        if not made:
            continue
        variants = np.concatenate(made)
        made.clear()
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        if not len(shared):
            continue
        # A small table of low bits rules nearly all variants out.
        size = np.uint64((1 << 22) - 1)
        perhaps = np.zeros(1 << 22, bool)
        perhaps[(shared ^ shared >> np.uint64(29)) & size] = True
        hits = np.flatnonzero(perhaps[(variants ^ variants >> np.uint64(29)) & size])
        at = np.minimum(np.searchsorted(shared, variants[hits]), len(shared) - 1)
        right = shared[at] == variants[hits]
        group, near = at[right], values[np.concatenate(owners)[hits[right]]]
        # For an odd distance, two members may both be too far from the variant to
        # be near each other, but one within half the distance is near all others.
        far = np.bitwise_count(near ^ variants[hits[right]]) > max_bits // 2
        order = np.lexsort((near, far, group))
        group, near = group[order], near[order]
        first = near[np.searchsorted(group, group)]
        pairs = np.stack([first, near], 1)[first != near]
        links.append(np.unique(pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= max_bits], axis=0))
    found = np.concatenate(links)
    return _least_linked(found[:, 0], found[:, 1])


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, task_bits: int = TASK_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of
    each other, directly or through others.  ``distinct`` has one column."""
    reached = np.unique(Parity(task_bits)(changes_within((max_bits + 1) // 2)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parity = Parity(task_bits)
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            task = (parity(values)[:, None] ^ reached).ravel()
            order = np.argsort(task, kind="stable")
            tasks, cuts = np.unique(task[order], return_index=True)
            sent = np.split(np.repeat(values, len(reached))[order], cuts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(tasks.astype(np.int32)), pa.array([v.tobytes() for v in sent], pa.binary())],
                names=["task", "values"],
            )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(group["values"]), np.uint64)
        node, least = near_links(values, int(group["task"].iloc[0]), task_bits, max_bits)
        apart = node != least
        return pd.DataFrame({"a": node[apart].view(np.int64), "b": least[apart].view(np.int64)})

    dealt = distinct.mapInArrow(deal, "task int, values binary")
    return dealt.groupBy("task").applyInPandas(link, "a long, b long")


def _least_in_component(rows: DataFrame, value: Column, max_bits: int) -> DataFrame:
    """Each ``fingerprint`` of ``rows`` with the least ``value`` of its component."""
    distinct = rows.groupBy("fingerprint").agg(F.min(value).alias("least"))
    links = fingerprint_links(distinct.select("fingerprint"), max_bits, task_bits_for(rows.count(), max_bits))
    linked = connected_components(links, "a", "b").select(F.col("node").alias("fingerprint"), "component")
    labelled = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = labelled.groupBy("component").agg(F.min("least").alias("smallest"))
    return labelled.join(in_own_stage(smallest, "component"), "component").select("fingerprint", "smallest")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over fingerprints that differ in
    at most ``max_bits`` bits.

    NULL, empty and blank texts have fingerprint zero and are linked like any
    other.  Repeated rows give repeated rows.  A NULL id belongs to its
    component and is never its smallest id unless alone.  Other columns are
    ignored, and an empty table gives no rows.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    return rows.join(_least_in_component(rows, F.col("doc_id"), max_bits), "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("smallest").alias("component_id"),
    )


def without_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One document of each component, the one with the smallest id, with all columns.

    Rows are told apart by id and text: of different texts that share the smallest
    id, one stays, and a text's id never removes another component's text.  Rows
    that repeat both stay or go together; ``exact.without_duplicates`` leaves one
    of them.  Rows without an id stay.
    """
    rows = stored(fingerprints(documents, shingle_words, F.xxhash64("text").alias("text_hash")), "fingerprints")
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    dropped = (
        rows.join(_least_in_component(rows, row, max_bits), "fingerprint")
        .where(row != F.col("smallest"))
        .select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
        .distinct()
    )
    same = (documents["doc_id"] == dropped["dropped_id"]) & (F.xxhash64(documents["text"]) == dropped["dropped_hash"])
    return documents.join(dropped, same, "left_anti")
