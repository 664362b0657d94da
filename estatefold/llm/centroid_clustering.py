"""Cluster vectors around centroids (Lloyd's algorithm), with bounds that spare most distances.

Each vector carries a lower bound on its distance to all centroids but its own. When the centroids
have moved, the bound shrinks by less than their full drift: all vectors of a cluster lie in a
sphere, and planar geometry bounds how much nearer a moving centroid can come to any point in that
sphere. Only vectors that are not surely nearest to their own centroid are then compared with all
centroids, in exact integer arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatefold.llm.workspace import Workspace

WIDTH = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
LARGEST = 1 << 27
"""Scaled components are cut to this size, so that squared distances fit into 64 bits."""
_EXACT_IN_DOUBLES = 1 << 21
_SLACK = 1e-9
"""Relative error allowed for in bounds; they are doubles, but decide exact comparisons."""

_ASSIGNED = "vec_id long, vector array<int>, cluster int, distance long, lower double"
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors (rows) to integer centroids (columns)."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest <= _EXACT_IN_DOUBLES else np.int64
    x, c = vectors.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def sphere_drift(center: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How much nearer any point of a sphere can come to each centroid that moves from old to new.

    For a point x, |x-old| - |x-new| is at most the drift times the cosine of the angle at the
    middle of the move between its direction and x. Seen from there the sphere fills a cone, so
    the smallest such angle is the one to its center less half of the cone's.
    """
    move = new - old
    drift = np.sqrt((move * move).sum(axis=1))
    sight = center - (old + new) / 2
    away = np.sqrt((sight * sight).sum(axis=1))
    outside = (away > radius) & (drift > 0)
    away, length = np.where(outside, away, 1.0), np.where(outside, drift, 1.0)
    to_center = np.arccos(np.clip((sight * move).sum(axis=1) / (away * length), -1, 1))
    angle = to_center - np.arcsin(np.clip(radius / away, 0, 1))
    return np.where(outside, drift * np.cos(np.clip(angle, 0, np.pi / 2)), drift)


def bound_losses(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """By how much each cluster's lower bounds shrink; ``radii`` are those around the old centroids."""
    old, new, losses = old.astype(float), new.astype(float), np.zeros(len(old))
    for i in range(len(old)):
        nearer = sphere_drift(old[i], radii[i] * (1 + _SLACK), old, new)
        losses[i] = np.delete(nearer, i).max(initial=0.0)
    return losses


def _column(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, WIDTH), pa.int32()), pa.array(values.ravel(), pa.int32()))


def assign(
    vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, lower: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (ties: the smaller number), its distance and lower bound.

    ``lower`` must hold for the given centroids. The last value counts the vectors that were
    compared with all of them.
    """
    own = vectors - centroids[cluster]
    distance = (own * own).sum(axis=1)
    unsure = np.flatnonzero(np.sqrt(distance.astype(float)) * (1 + _SLACK) + _SLACK >= lower * (1 - _SLACK))
    cluster, lower = cluster.copy(), lower.copy()
    if len(unsure):
        found = squared_distances(vectors[unsure], centroids)
        rows = np.arange(len(unsure))
        cluster[unsure] = best = found.argmin(axis=1)
        distance[unsure] = found[rows, best]
        found[rows, best] = np.iinfo(np.int64).max
        lower[unsure] = np.sqrt(found.min(axis=1).astype(float))
    return cluster, distance, lower, len(unsure)


def _assigned(batch: pa.RecordBatch, vectors: np.ndarray, cluster: np.ndarray, distance: np.ndarray, lower: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("vec_id"), _column(vectors), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(lower)],
        ["vec_id", "vector", "cluster", "distance", "lower"],
    )


def _first_round(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = scaled(np.asarray(batch.column("embedding").flatten()).reshape(-1, WIDTH))
        no_bound = np.zeros(len(vectors))
        yield _assigned(batch, vectors, *assign(vectors, centroids, np.zeros(len(vectors), np.int64), no_bound)[:3])


def _next_round(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, losses: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = np.asarray(batch.column("vector").flatten()).reshape(-1, WIDTH).astype(np.int64)
        cluster = batch.column("cluster").to_numpy().astype(np.int64)
        lower = batch.column("lower").to_numpy() - losses[cluster]
        yield _assigned(batch, vectors, *assign(vectors, centroids, cluster, lower)[:3])


def scaled(components: np.ndarray) -> np.ndarray:
    """Components as integers: 256 times their value, rounded down."""
    return np.clip(np.floor(SCALE * components.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)


def _first_centroids(kept: DataFrame) -> np.ndarray:
    """The vectors with the smallest hashes of their ids, in that order."""
    place = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(place.asc_nulls_last(), "embedding").limit(CLUSTERS).select("embedding").collect()
    return scaled(np.array([r[0] for r in rows], np.float64).reshape(-1, WIDTH))


def _means(assigned: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rounded-down means and the radii of the clusters; an empty cluster keeps its centroid."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(WIDTH)]
    new, radii = centroids.copy(), np.zeros(len(centroids))
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("farthest"), *sums).collect():
        new[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(WIDTH)]
        radii[row["cluster"]] = row["farthest"] ** 0.5
    return new, radii


def cluster_vectors(embeddings: DataFrame) -> DataFrame:
    """Cluster the vectors of ``embeddings`` (vec_id, embedding) around 40 centroids in 5 rounds.

    Components become integers, 256 times their value rounded down. Returns vec_id, cluster,
    distance (squared, to the final centroid), cluster_inertia and inertia (its sums over the
    cluster and over all vectors) and centroid_sha256 (of the centroid's components, joined by
    commas). Vectors that don't have exactly 64 components, or have NULL or non-finite ones, are
    left out; without any others the result is empty. Each row of a repeated or NULL vec_id is
    clustered. Fewer than 40 vectors make fewer clusters. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.where((F.size("embedding") == WIDTH) & finite)
    centroids = _first_centroids(kept)
    if not len(centroids):
        return spark.createDataFrame([], _RESULT)

    work = Workspace(spark, "centroids")
    start = centroids
    assigned = work.write(kept.mapInArrow(lambda b: _first_round(b, start), _ASSIGNED), "round-0")
    for number in range(1, ROUNDS + 1):
        moved, radii = _means(assigned, centroids)
        losses = bound_losses(centroids, moved, radii)
        before, centroids = assigned, moved
        assigned = work.write(
            before.mapInArrow(lambda b, to=moved, by=losses: _next_round(b, to, by), _ASSIGNED), f"round-{number}"
        )
        work.drop(before)

    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertia.values() else sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, sums, total, digests[c]) for c, sums in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
