"""Packing documents into training sequences by power-of-two pieces.

Each document is tokenised, closed with an end token, and cut into pieces
whose lengths are the binary digits of its token count: as many full-length
pieces as fit, then one piece for each further power of two, longest first.
A piece is a whole training sequence.  No sequence crosses documents and none
needs padding; sequences of equal length share a bucket, from which batches of
one shape are drawn.

Nothing is shuffled: a document's pieces depend on that document alone.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LENGTH = 4096
END_TOKEN = 2
TOKENIZER_FILE = "word_bpe_49k.json"

# Words remembered per Python worker, up to about 80 MB.
CACHED_WORDS = 400_000
# Bytes of text tokenised at a time, so that long texts do not add up.
SLICE_CHARS = 6_000_000

# Latin letters, then ASCII marks other than the apostrophe: the tokenizer
# always parts the two, so each is encoded once however they are combined.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

PIECES_SCHEMA = "doc_id {id}, start long, length long, doc_tokens long, tokens binary"


class WordEncoder:
    """Token ids of many texts at once.

    The tokenizer drops white space and never merges across it, so each
    distinct word is encoded once and the ids are put together with array
    operations.  The result equals encoding every text as a whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # The model reads each UTF-8 byte as one character.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self._known: dict[str, tuple[int, ...]] = {}

    def _encode(self, word: str) -> tuple[int, ...]:
        """Ids of a lower-case run of Latin letters or of marks."""
        ids = self._known.get(word)
        if ids is None:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            text = word if word.isascii() else word.translate(self._bytes)
            ids = self._known[word] = tuple(t.id for t in self._model.tokenize(text))
        return ids

    def _word_ids(self, word: str) -> tuple[int, ...]:
        parts = WORD_AND_MARKS.fullmatch(word)
        if parts is None:
            return tuple(self._tokenizer.encode(word, add_special_tokens=False).ids)
        letters, marks = parts.groups()
        ids = self._encode(letters.lower())
        return ids + self._encode(marks) if marks else ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and each text's number of ids."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = [self._word_ids(w) for w in words.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        pool = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        index = words.indices.to_numpy(zero_copy_only=False)
        per_word = sizes[index]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        first = (np.cumsum(sizes) - sizes)[index]
        flat = pool[np.repeat(first - ends[:-1], per_word) + np.arange(ends[-1])]
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())])
        return flat, np.diff(ends[bounds])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that tasks share its known words."""
    return WordEncoder(path)


def piece_lengths(n: int, max_length: int = MAX_LENGTH) -> list[int]:
    """``n`` as full-length pieces and falling powers of two."""
    rest = n % max_length
    return [max_length] * (n // max_length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
    group = np.cumsum(sizes) // SLICE_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH, end_token: int = END_TOKEN
) -> DataFrame:
    """One row per training sequence: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``doc_tokens``, ``tokens`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` (always 0).

    ``max_length`` is a power of two.  Ids of one length are grouped, so
    sorting by ``sequence_id`` puts equal lengths together.  A NULL or empty
    text gives one sequence with the end token alone.  Repeated rows and
    repeated or NULL ids are packed row by row.  Columns other than ``doc_id``
    and ``text`` are ignored, and an empty table gives no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for whole in batches:
            for batch in _slices(whole):
                flat, sizes = encoder.encode(batch.column(1))
                ends = np.cumsum(sizes)
                rows, starts, lengths, totals, tokens = [], [], [], [], []
                for row, (a, b) in enumerate(zip((ends - sizes).tolist(), ends.tolist())):
                    data = flat[a:b].astype("<u4").tobytes() + end_token.to_bytes(4, "little")
                    start = 0
                    for length in piece_lengths(b - a + 1, max_length):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(b - a + 1)
                        tokens.append(data[4 * start : 4 * (start + length)])
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array(tokens, pa.binary()),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "tokens"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = documents.select("doc_id", "text").mapInArrow(cut, PIECES_SCHEMA.format(id=kind))
    # The bucket stands above the row number: 4 bits for it, 59 for the number.
    bucket = F.log2("length").cast("long")
    return pieces.select(
        "*",
        (F.shiftleft(bucket, 58) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The packing plan: every sequence with a checksum in place of its ids."""
    packed = pack_documents(documents, tokenizer_path or default_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
