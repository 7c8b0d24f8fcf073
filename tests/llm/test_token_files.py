"""Token files as an exact round trip of small made-up documents."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sprintlens.llm import token_files

SCHEMA = "doc_id long, text string, tokens string, shard string"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path)


def _texts(count):
    rng = random.Random(6)
    parts = ["a", "Big", "é", "日本", " ", " ", "  ", "\n", "\t", " ", "　", "1", "23", "'s", "'", "!", "),", "😀", "\x1c"]
    return ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(count)]


@pytest.mark.parametrize("extra", ["", " it's<|endoftext|> x"])
def test_pieces_encode_like_whole_texts(tokenizer, tokenizer_path, extra):
    texts = [t + extra for t in _texts(5000)]
    ids, sizes = token_files.PieceEncoder(tokenizer_path).encode(pa.array(["skipped", *texts]).slice(1))
    ends = np.cumsum(sizes)
    for end, size, whole in zip(ends, sizes, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert ids[end - size : end].tolist() == whole.ids


def test_known_pieces_take_little_memory(tokenizer_path):
    encoder = token_files.PieceEncoder(tokenizer_path)
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(50_000))
    tracemalloc.start()
    encoder.encode(pa.array([text]))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held / 50_000 < 200


def test_files_give_every_document_back(spark, scratch, tokenizer, tokenizer_path):
    texts = [None, "", " ", "long text " * 20_000, *_texts(300)]
    rows = [(7 * i - 50, t, "clash", "clash") for i, t in enumerate(texts)]
    rows += [rows[20], rows[20]]
    documents = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(5)
    path = f"{scratch}/tokens"
    token_files.write_token_files(documents, path, tokenizer_path)
    want, start = [], 0
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.token_positions(spark, path)
    assert sorted(map(tuple, got.collect())) == want

    some = token_files.read_token_files(spark, path, [rows[9][0], 10**9])
    assert [r.tokens for r in some.collect()] == [[*tokenizer.encode(texts[9], add_special_tokens=False).ids, 2]]
    # The search reaches the files' statistics and Bloom filters.
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(doc_id" in plan


def test_token_files_of_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert token_files.tokenised_documents(nothing).agg(F.count("*")).first()[0] == 0
