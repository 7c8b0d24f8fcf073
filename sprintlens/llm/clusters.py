"""Centroid clustering of embeddings with scalar lookup tables.

Components become whole numbers, so each dimension takes few values.  In every
round a task tabulates the squared difference between each value that occurs in a
dimension and each centroid.  A vector's distances are then gathered from the
tables and added up, without a multiplication.

Vectors are coded once, in blocks: the values that occur in each dimension, and
two bytes a component that point to them.  Rounds read the coded blocks.  A task
sends only sums and counts for each centroid, so a cluster may hold any part of
the vectors.  All arithmetic is on whole numbers: results don't depend on how the
vectors are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.llm.tables import stored

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
# Greatest scaled component, up to which a squared distance fits 64 bits.
LARGEST = 1 << 27
# Vectors of a block; codes of two bytes allow 65,536.
BLOCK = 16_384

CODED = "ids array<{id}>, codes binary, values binary, sizes array<int>"
SUMS = "cluster int, dimension int, total long"


def _usable(embedding: Column, dimensions: int) -> Column:
    """Whether all components are there and finite.  NaN exceeds every number."""
    sound = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return (F.size(embedding) == dimensions) & sound


def _coded(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of vectors: ids, codes by dimension and the values they stand for."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                table = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
                pairs = [np.unique(column, return_inverse=True) for column in table.T]
                codes = np.stack([c for _, c in pairs]).astype("<u2").tobytes()
                values = np.concatenate([v for v, _ in pairs]).astype("<i4").tobytes()
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), pa.concat_arrays([batch.column(0)]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([codes]), pa.array([values]), pa.array([[len(v) for v, _ in pairs]], pa.list_(pa.int32()))],
                    names=["ids", "codes", "values", "sizes"],
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(code, CODED.format(id=kind))


def _nearest(codes: np.ndarray, values: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its
    squared distance."""
    apart = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for dimension, own in enumerate(values):
        table = (own[:, None] - centroids[:, dimension]) ** 2
        apart += table[codes[dimension]]
    cluster = apart.argmin(1)
    return cluster, apart[np.arange(len(apart)), cluster]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for ids, codes, values, sizes in zip(*batch.columns):
            found = np.frombuffer(values.as_py(), "<i4").astype(np.int64)
            parts = np.split(found, np.cumsum(sizes.as_py())[:-1])
            yield ids.values, np.frombuffer(codes.as_py(), "<u2").reshape(len(parts), -1), parts


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""
    count, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The number of vectors stands behind the sums of their components.
        sums = np.zeros((count, dimensions + 1), np.int64)
        for _, codes, values in _blocks(batches):
            cluster, _ = _nearest(codes, values, centroids)
            sums[:, -1] += np.bincount(cluster, minlength=count)
            for dimension, own in enumerate(values):
                times = np.bincount(cluster * len(own) + codes[dimension], minlength=count * len(own))
                sums[:, dimension] += times.reshape(count, -1) @ own
        at = np.indices(sums.shape, np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[0].ravel()), pa.array(at[1].ravel()), pa.array(sums.ravel())], names=["cluster", "dimension", "total"]
        )

    total = F.sum(F.col("total").cast("decimal(20,0)")).alias("total")
    # One number for each centroid and dimension.
    rows = blocks.mapInArrow(add_up, SUMS).groupBy("cluster", "dimension").agg(total).collect()
    totals = {(r.cluster, r.dimension): int(r.total) for r in rows}
    moved = centroids.copy()
    for cluster in range(count):
        if members := totals.get((cluster, dimensions), 0):
            moved[cluster] = [totals[cluster, d] // members for d in range(dimensions)]
    return moved


def cluster_vectors(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED
) -> DataFrame:
    """One row per vector: ``vec_id``, ``cluster``, squared ``distance`` to its
    centroid, ``cluster_inertia`` and ``inertia`` (distances summed over the cluster
    and over all) and ``centroid_sha256``.

    Components are ``floor(1024 * x)``.  The first centroids are the vectors with the
    least SHA-256 of ``<seed>:<vec_id>``.  Each round assigns all vectors to the
    nearest centroid and moves it to their mean, rounded down.

    Vectors of another length are left out, and so are those with a component that is
    NULL, not finite or beyond 131,072, whose squares could exceed 64 bits.  Repeated
    rows and ids count as vectors of their own; fewer vectors than ``clusters`` give
    fewer clusters.  Other columns are ignored, and an empty table gives no rows.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    vectors = embeddings.where(_usable(F.col("embedding"), dimensions)).select("vec_id", scaled.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    blocks = stored(_coded(vectors, dimensions), "coded-vectors")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, values in _blocks(batches):
            cluster, distance = _nearest(codes, values, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    assigned = stored(blocks.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "assigned-vectors")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = assigned.sparkSession.createDataFrame(
        [(r.cluster, r.inertia, sum(s.inertia for s in sums), digests[r.cluster]) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row for each cluster.
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
