"""Token ids of documents as ORC files, in the order of the documents' ids.

ORC keeps whole numbers in run-length encoded stripes.  Least and greatest ids of
each stripe and of each group of rows, with Bloom filters on ``doc_id``, let a
search for documents skip nearly all data.  Spark reads stripes side by side, so
even one large file serves many tasks.

Each task writes its own range of ids and notes how many tokens of its file stand
before a document.  The place in the whole corpus follows from that and the
files' totals, so nothing is numbered in one task.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.session import work_dir

END_TOKEN = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes of text encoded at a time, and pieces of text remembered per Python worker.
SLICE_BYTES = 2_000_000
KNOWN_PIECES = 1_000_000
NEW_PIECES = 20_000

# A stripe is held in memory whole, by its writer and by its readers.
FILE_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": 32 << 20,
    "orc.rows.between.memory.checks": 100,
    "orc.row.index.stride": 1000,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
}
# First bytes of characters that are certainly no white space.
SOLID = np.zeros(256, bool)
SOLID[0x21:0x7F] = SOLID[0xC3:] = True
SOLID[0xE1:0xE4] = False
# ASCII letters, digits and marks.  An apostrophe may belong to the letters behind it.
KINDS = np.array(
    [(c.isalpha() + 2 * c.isdigit() or 3) if c > " " and c not in "'\x7f" else 0 for c in map(chr, range(128))] + [0] * 128,
    np.uint8,
)
PLAIN = re.compile(rb" ?(?:[A-Za-z]+|[0-9]+)")


def _packed(ids: Iterable[int]) -> bytes:
    return array("i", list(ids)).tobytes()


class PieceEncoder:
    """Ids of many texts at once.

    The tokenizer always parts a text before a space that a character other than
    white space follows, and between ASCII letters, digits and marks.  It never merges
    across such places.  So each distinct piece between them is encoded once, and the
    result equals encoding every text as a whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # Strings with an id of their own, which may mix letters and marks.
        self._whole = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Ids as packed 32-bit numbers, which take a quarter of a list's memory.
        self._known: dict[bytes, bytes] = {}

    def _learn(self, pieces: Iterable[bytes]) -> None:
        new = [p for p in pieces if p not in self._known]
        if len(self._known) + len(new) > KNOWN_PIECES:
            self._known.clear()
            new = list(pieces)
        mixed = []
        for piece in new:
            if PLAIN.fullmatch(piece):
                # The model writes a space as this letter.
                self._known[piece] = _packed(t.id for t in self._model.tokenize(piece.decode().replace(" ", "Ġ")))
            else:
                mixed.append(piece)
        for start in range(0, len(mixed), NEW_PIECES):
            part = mixed[start : start + NEW_PIECES]
            found = self._tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)
            self._known.update(zip(part, (_packed(f.ids) for f in found)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and each text's number of ids."""
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first, size = int(bounds[0]), int(bounds[-1] - bounds[0])
        if not size:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        bounds = bounds - first
        data = np.frombuffer(texts.buffers()[2], np.uint8)[first : first + size]
        parted = np.zeros(size + 1, bool)
        parted[: size - 1] = (data[:-1] == 32) & SOLID[data[1:]]
        if not any(w in memoryview(data).tobytes() for w in self._whole):
            kinds = KINDS[data]
            parted[1:size] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
        # A text's last space has nothing behind it.
        last = bounds[1:][data[bounds[1:] - 1] == 32] - 1
        parted[last] = False
        parted[bounds] = True
        starts = np.flatnonzero(parted)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        self._learn(distinct)
        ids = [self._known[p] for p in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool = np.frombuffer(b"".join(ids), np.int32)
        index = pieces.indices.to_numpy(zero_copy_only=False)
        per_piece = sizes[index]
        ends = np.concatenate([[0], np.cumsum(per_piece)])
        flat = pool[np.repeat((np.cumsum(sizes) - sizes)[index] - ends[:-1], per_piece) + np.arange(ends[-1])]
        return flat, np.diff(ends[np.searchsorted(starts, bounds)])


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, so that tasks share its known pieces."""
    return PieceEncoder(path)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with a bounded size of text, unless one text is longer."""
    group = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_token: int = END_TOKEN) -> None:
    """Writes ``doc_id`` and ``tokens``, each document's ids and ``end_token``.

    Files and their rows follow ascending ``doc_id``, NULL first, then the text.
    ``shard`` numbers the files and ``shard_start`` counts the tokens before a document
    in its file.  NULL and empty texts have the end token alone, repeated rows are
    written as often as they stand, and other columns are ignored.  ``path`` must not
    exist yet.  There are as many files as shuffle partitions at most; each task
    sorts on disk if need be and encodes a bounded slice at a time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = piece_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in _slices(whole):
                flat, sizes = encoder.encode(batch.column(1))
                ends = np.cumsum(sizes + 1)
                tokens = np.full(ends[-1], end_token, np.int32)
                own = np.ones(len(tokens), bool)
                own[ends - 1] = False
                tokens[own] = flat
                bounds = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.full(batch.num_rows, shard, np.int32)),
                        pa.array(before + bounds[:-1]),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens)),
                    ],
                    names=["doc_id", "shard", "shard_start", "tokens"],
                )
                before += int(ends[-1])

    kind = documents.schema["doc_id"].dataType.simpleString()
    # Texts are sorted before they are encoded: finding the ranges reads ids alone.
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(encode, f"doc_id {kind}, shard int, shard_start long, tokens array<int>")
    encoded.write.options(**FILE_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable | None = None) -> DataFrame:
    """The rows of ``write_token_files``.  With ``doc_ids``, only these documents:
    stripes and groups of rows whose statistics or Bloom filters rule them out are
    not read."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` of its ids as little-endian
    unsigned 32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            data = memoryview(lists.flatten().to_numpy().astype("<u4")).cast("B")
            sizes = lists.value_lengths().to_numpy().astype(np.int64)
            ends = 4 * np.cumsum(sizes)
            sums = [zlib.crc32(data[a:b]) for a, b in zip((ends - 4 * sizes).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes), pa.array(sums, pa.int64())],
                names=["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"],
            )

    rows = read_token_files(spark, path).select("doc_id", "shard", "shard_start", "tokens")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(check, f"doc_id {kind}, shard int, shard_start long, n_tokens long, ids_crc32 long")
    # The last document of a file tells the file's total.
    last = rows.groupBy("shard").agg(F.max_by(F.col("shard_start") + F.size("tokens"), "shard_start").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = last.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    # One row for each file.
    return found.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenised_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Writes token files to the shared checkpoint folder and reads each document's
    place and checksum back from them.  An empty table gives no rows."""
    spark = documents.sparkSession
    path = work_dir(spark, "token-files")
    write_token_files(documents, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_positions(spark, path)
