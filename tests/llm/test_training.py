"""Classifiers on made-up corpora of very long texts, and the bounds of their samples."""

import random

from pyspark.sql import functions as F

from sprintlens.llm import language, quality
from sprintlens.llm.features import within_budget

LETTERS = {"aa": "aeiostrn", "bb": "uykgvzjp", "cc": "aeuylmdb"}


def _long(rng, letters, words=12_000):
    own = ["".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(300)]
    return " ".join(rng.choices(own, k=words))


def _share(rows, right):
    held = [r for r in rows if r.held_out]
    return sum(map(right, held)) / len(held)


def test_long_texts_train_both_classifiers(spark):
    rng = random.Random(2)
    rows = [(i, _long(rng, LETTERS[lang]), lang) for i in range(90) for lang in [rng.choice(list(LETTERS))]]
    assert min(len(t) for _, t, _ in rows) > 50_000
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8).cache()
    langs = {i: lang for i, _, lang in rows}
    got = language.predicted_languages(documents).collect()
    assert _share(got, lambda r: r.lang_pred == langs[r.doc_id]) > 0.9
    labels = documents.select("doc_id", (F.col("lang") != "bb").cast("int").alias("quality"))
    got = quality.scored_documents(documents, labels).collect()
    assert _share(got, lambda r: r.predicted == (langs[r.doc_id] != "bb")) > 0.9


def test_samples_stay_within_their_budget(spark):
    rows = [("a", p, b"12345") for p in range(10)] + [("b", 3, b"1" * 20), ("b", 7, b"1"), ("c", 1, b"1" * 40)]
    table = spark.createDataFrame(rows, "label string, place long, features binary")
    got = sorted((r.label, r.place) for r in within_budget(table, "label", 20).collect())
    assert got == [("a", 0), ("a", 1), ("a", 2), ("a", 3), ("b", 3)]
