"""Language identification by sparse multinomial logistic regression.

A text's features are its character n-grams, hashed, each weighted by how often
it occurs in the text and by how rare it is among all labelled documents
(TF-IDF).  Follow-the-regularised-leader with an elastic net trains one weight
for each language and feature, most of them exactly zero.  A temperature fitted
on documents apart makes the probabilities match the rate of right answers.

The document counts cover the whole training fold.  The weights are learned from
a bounded number of documents for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.llm.features import blocks, grams, held_out, within_budget
from sprintlens.llm.tables import stored

BITS = 16
SIZES = (1, 2, 3)
# Training documents for each language, bytes of the features of all of them, and
# languages, the most frequent ones.  A text of any length takes 0.4 MB at most.
PER_LANGUAGE = 1500
TRAINING_BYTES = 100_000_000
LANGUAGES = 200
UNKNOWN = "und"


def _features(codes: np.ndarray) -> list[np.ndarray]:
    return [grams(codes, n, BITS) for n in SIZES]


def _lowered(texts: pd.Series) -> list[str]:
    return [(t or "").lower() for t in texts]


def document_counts(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows, seen = np.zeros(1 << BITS, np.int64), 0, np.zeros(1 << BITS, bool)
        for batch in batches:
            rows += batch.num_rows
            for codes, starts, lengths in blocks(_lowered(batch.column(0).to_pylist())):
                features = _features(codes)
                for a, b in zip(starts.tolist(), (starts + lengths).tolist()):
                    for f in features:
                        seen[f[a:b]] = True
                    here = np.flatnonzero(seen)
                    found[here] += 1
                    seen[here] = False
        here = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *here.tolist()], pa.int32()), pa.array([rows, *found[here].tolist()], pa.int64())],
            names=["feature", "n"],
        )

    sums = documents.select("text").mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    counted = dict(sums.toPandas().itertuples(index=False))
    total = counted.pop(-1, 0)
    found = np.zeros(1 << BITS)
    found[list(counted)] = list(counted.values())
    return found, total


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    temperature: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scaled = scores / self.temperature
        odds = np.exp(scaled - scaled.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row for each text: the sum over its n-grams, by their share."""
        found = [np.zeros((0, len(self.languages)))]
        for codes, starts, lengths in blocks(texts):
            part = np.zeros((len(starts), len(self.languages)))
            bounds = np.stack([starts, starts + lengths], 1).ravel()
            for features in _features(codes):
                for k, weights in enumerate(self.weights):
                    sums = np.add.reduceat(weights[features], bounds, dtype=np.float64)[::2]
                    part[:, k] += np.where(lengths > 0, sums, 0) / np.maximum(lengths, 1)
            found.append(part)
        return np.concatenate(found)


def _follow_leader(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    epochs: int = 3,
    rate: float = 0.5,
    sparse: float = 0.02,
    ridge: float = 0.05,
) -> np.ndarray:
    """FTRL-proximal weights (classes by features) with both penalties."""
    drift, squares = np.zeros((2, classes, 1 << BITS))
    goal = np.eye(classes)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= sparse, 0, (np.sign(z) * sparse - z) / ((1 + np.sqrt(n)) / rate + ridge))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            index, values = rows[i]
            z, n = drift[:, index], squares[:, index]
            now = weights(z, n)
            odds = now @ values
            odds = np.exp(odds - odds.max())
            slope = np.outer(odds / odds.sum() - goal[labels[i]], values)
            more = n + slope**2
            drift[:, index] = z + slope - (np.sqrt(more) - np.sqrt(n)) / rate * now
            squares[:, index] = more
    return weights(drift, squares)


def train_languages(
    documents: DataFrame, per_language: int = PER_LANGUAGE, training_bytes: int = TRAINING_BYTES, most: int = LANGUAGES
) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of the rows that have a language.
    ``doc_id`` only spreads the choice of rows, so that copies are chosen one by one.

    Whole texts are used.  The driver's memory is bounded by the parameters: about
    ``per_language`` documents of each language, fewer if the features of all exceed
    ``training_bytes``, and the ``most`` frequent languages."""
    labelled = documents.where("lang is not null").select("doc_id", "text", "lang")
    counts, total = document_counts(labelled)
    rarity = np.log((total + 1) / (counts + 1)) + 1
    frequent = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "lang").limit(most)
    known = {r["lang"]: r["n"] for r in frequent.collect()}
    if not known:
        return LanguageModel([UNKNOWN], np.zeros((1, 1 << BITS), np.float32), 1.0)

    # A hash picks about as many documents of each language, without a sort.
    share = F.create_map(*(F.lit(v) for k, n in sorted(known.items()) for v in (k, min(1.0, per_language / n))))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.withColumn("place", chance).where(F.col("place") < share[F.col("lang")])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, values = [], []
            for codes, starts, lengths in blocks(_lowered(batch.column(0).to_pylist())):
                features = _features(codes)
                for a, n in zip(starts.tolist(), lengths.tolist()):
                    found, times = np.unique(np.concatenate([f[a : a + n] for f in features]), return_counts=True)
                    index.append(found.astype("<u2").tobytes())
                    values.append((times / max(n, 1)).astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array(index, pa.binary()), pa.array(values, pa.binary())],
                names=["lang", "place", "i", "features"],
            )

    profiled = stored(
        sample.select("text", "lang", "place").mapInArrow(profile, "lang string, place double, i binary, features binary"),
        "language-features",
    )
    # The indices take half as many bytes again as the values.
    chosen = within_budget(profiled, "lang", training_bytes * 2 // 3 // len(known))
    got = chosen.toPandas().sort_values(["lang", "i", "features"])
    languages = sorted(known)
    rows = []
    for i, v in zip(got["i"], got["features"]):
        index = np.frombuffer(i, "<u2").astype(np.int64)
        rows.append((index, np.frombuffer(v, "<f4") * rarity[index]))
    labels = got["lang"].map({k: n for n, k in enumerate(languages)}).to_numpy()
    apart = np.arange(len(rows)) % 5 == 0
    weights = _follow_leader([r for r, a in zip(rows, apart) if not a], labels[~apart], len(languages))
    model = LanguageModel(languages, (weights * rarity).astype(np.float32), 1.0)
    model.temperature = _temperature(
        model, np.array([weights[:, i] @ v for (i, v), a in zip(rows, apart) if a]), labels[apart]
    )
    return model


def _temperature(model: LanguageModel, scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the right answers are likeliest."""
    if not len(scores):
        return 1.0

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(scores)[np.arange(len(labels)), labels] + 1e-12).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and its
    ``score``, the calibrated probability.

    A NULL text, or one without a letter, is ``und`` with score 0.  Whole texts
    are read.  Repeated rows and NULL ids are treated row by row.
    """

    def predict(texts: pd.Series) -> pd.DataFrame:
        found = model.probabilities(model.scores(_lowered(texts)))
        best = found.argmax(1)
        return pd.DataFrame({"lang": np.array(model.languages, object)[best], "score": found[np.arange(len(best)), best]})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = F.pandas_udf(predict, "lang string, score double")("text")
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), letters.alias("letters"), guess.alias("g")).select(
        "doc_id",
        "held_out",
        F.when(F.col("letters"), F.col("g.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("g.score")).otherwise(0.0).alias("score"),
    )


def predicted_languages(documents: DataFrame) -> DataFrame:
    """Trains on four fifths of the documents and predicts all of them."""
    return identify_languages(documents, train_languages(documents.where(~held_out(F.col("doc_id")))))
