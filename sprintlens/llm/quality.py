"""A quality classifier: naive Bayes support vectors.

A text's features are hashed n-grams that it has or lacks: of characters, and of
word forms (capitals, closing marks, repetition).  Each is scaled by the
logarithm of its ratio between good and poor documents, as in naive Bayes, and
a linear hinge-loss model is fitted to the scaled features by dual coordinate
descent.  A logistic curve fitted on documents apart turns margins into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.llm.features import blocks, grams, held_out, within_budget, word_forms
from sprintlens.llm.tables import stored

BITS = 18
# Training documents for each label, and bytes of their features.  A text of any
# length takes 1 MB at most.
PER_LABEL = 3000
BYTES_PER_LABEL = 50_000_000
THRESHOLD = 0.3


def indicators(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    place = np.zeros(1 << BITS, np.int32)
    for codes, starts, lengths in blocks(texts):
        letters = [grams(codes, n, BITS) for n in (2, 3)]
        at, forms = word_forms(codes)
        padded = np.append(forms, np.zeros(3, np.uint32))
        shapes = [grams(padded, n, BITS) ^ np.uint32(n << 8) for n in (1, 2, 3, 4)]
        words = np.searchsorted(at, np.stack([starts, starts + lengths]))
        for a, n, first, last in zip(starts.tolist(), lengths.tolist(), *words.tolist()):
            own = [f[a : a + n] for f in letters]
            own += [f[first : max(first, last - k)] for k, f in enumerate(shapes)]
            found = np.concatenate(own)
            # The last place written for a feature marks one of its occurrences.
            order = np.arange(len(found), dtype=np.int32)
            place[found] = order
            yield found[place[found] == order]


@dataclass
class QualityModel:
    ratio: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        """Distance from the boundary, with the scaled features at unit length."""
        scaled = self.ratio[features]
        length = float(np.sqrt(scaled @ scaled))
        return self.bias + (float(scaled @ self.weights[features]) / length if length else 0.0)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        margins = np.array([self.margin(f) for f in indicators(texts)])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _count_ratio(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """log of how much likelier each feature is in good documents."""
    shares = []
    for label in (True, False):
        counts = np.ones(1 << BITS)
        for features in (r for r, g in zip(rows, good) if g == label):
            counts[features] += 1
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1]).astype(np.float32)


def _descend(model: QualityModel, rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 8) -> None:
    """Dual coordinate descent for the hinge loss with an L2 penalty.  Both
    labels weigh the same in total."""
    signs = np.where(good, 1.0, -1.0)
    limit = np.where(good, cost * len(good) / (2 * good.sum()), cost * len(good) / (2 * (~good).sum()))
    dual = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            features = rows[i]
            scaled = model.ratio[features]
            length = np.sqrt(scaled @ scaled)
            if not length:
                continue
            margin = scaled @ model.weights[features] / length + model.bias
            # The bias is one more feature of value 1, so a row's square is 2.
            new = min(max(dual[i] - (signs[i] * margin - 1) / 2, 0.0), limit[i])
            step = (new - dual[i]) * signs[i]
            if step:
                model.weights[features] += (step / length) * scaled
                model.bias += step
                dual[i] = new


def _calibrate(model: QualityModel, rows: list[np.ndarray], good: np.ndarray) -> None:
    """A logistic curve from margin to probability, by Newton's method."""
    margins = np.array([model.margin(f) for f in rows])
    if len(set(good.tolist())) < 2:
        return
    inputs = np.stack([margins, np.ones_like(margins)], 1)
    # Targets short of 0 and 1 keep the curve finite when the labels part cleanly.
    goal = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, inputs.T @ (goal - chance)), -5, 5)
    model.slope, model.shift = map(float, curve)


def train_quality(
    documents: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, bytes_per_label: int = BYTES_PER_LABEL
) -> QualityModel:
    """Learns from whole texts of labelled documents.  For each of the labels 0 and
    1 it takes ``per_label`` documents at most, and fewer if their features exceed
    ``bytes_per_label``, which bounds the memory of the driver.  Of texts that share
    an id, one is used.  Without both labels every text scores 0.5."""
    known = labels.where("doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    # Each task keeps its first rows by a hash, however many a label has.
    some = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for q in (0, 1)]
    chosen = some[0].union(some[1])
    # At most 2 * per_label rows of two numbers.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.sort(f).astype("<u4").tobytes() for f in indicators(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array(found, pa.binary())], names=["quality", "place", "features"]
            )

    profiled = stored(
        sample.select("text", "quality", F.xxhash64("doc_id").alias("place")).mapInArrow(
            profile, "quality int, place long, features binary"
        )
        # One row for each id: the features are far smaller than the texts.
        .groupBy("quality", "place")
        .agg(F.min("features").alias("features")),
        "quality-features",
    )
    rows = within_budget(profiled, "quality", bytes_per_label).toPandas().sort_values(["features", "quality"])
    good = rows["quality"].to_numpy() == 1
    features = [np.frombuffer(f, "<u4").astype(np.int64) for f in rows["features"]]
    model = QualityModel(np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32))
    apart = np.arange(len(good)) % 5 == 0
    train = good[~apart]
    if not train.any() or train.all():
        return model
    fitted = [f for f, a in zip(features, apart) if not a]
    model.ratio = _count_ratio(fitted, train)
    _descend(model, fitted, train)
    _calibrate(model, [f for f, a in zip(features, apart) if a], good[apart])
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """How good a text is, from 0 to 1."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return F.pandas_udf(score, "double")(text)


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (higher for
    better texts) and ``predicted``, 1 from ``threshold`` on.

    NULL and empty texts get the score of a text without features.  Whole texts
    are read; repeated rows and NULL ids are treated row by row.
    """
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Trains on four fifths of the labelled documents and scores all documents."""
    return score_quality(documents, train_quality(documents, labels.where(~held_out(F.col("doc_id")))))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose score reaches ``threshold``, with all columns."""
    model = train_quality(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.where(quality_score(F.col("text"), model) >= threshold)
