"""Centroid clustering of 64-component vectors by bit planes.

Bit ``b`` of all 64 components of a vector is packed into one 64-bit word, its plane ``b``. The dot product of two vectors
is then a weighted sum of the number of common bits of their planes, and squared distances follow from it exactly. The
highest plane holds the sign and has a negative weight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.llm.vectors import first_rows, grid_vectors, group_sums
from kalends.session import shared_dir

COMPONENTS = 64


def plane_weights(count: int) -> np.ndarray:
    """What a set bit of each plane adds to a component."""
    weights = np.left_shift(1, np.arange(count, dtype=np.int64))
    weights[-1] *= -1
    return weights


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Planes (vectors x planes, 64-bit words) of whole-number vectors; as many planes as the largest component needs."""
    largest = int(np.maximum(vectors, ~vectors).max(initial=0))
    planes = [np.packbits((vectors >> b) & 1, axis=1, bitorder="little") for b in range(largest.bit_length() + 1)]
    return np.stack(planes, axis=1).view("<u8")[:, :, 0]


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact dot products of all vectors of ``planes`` with those of ``others`` (a few)."""
    weights, other_weights = plane_weights(planes.shape[1]), plane_weights(others.shape[1])
    out = np.zeros((len(planes), len(others)), np.int64)
    for column, other in enumerate(others):
        for plane, weight in zip(other, other_weights, strict=True):
            out[:, column] += weight * (np.bitwise_count(planes & plane) @ weights)
    return out


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; the smaller number on ties."""
    squares = np.einsum("ij,ij->i", vectors, vectors)[:, None] + np.einsum("ij,ij->i", centroids, centroids)
    distances = squares - 2 * dot_products(bit_planes(vectors), bit_planes(centroids))
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def _cluster_sums(df: DataFrame, vector: str, centroids: np.ndarray) -> list:
    """Row counts and component sums of each cluster (one row per cluster in use)."""
    names = ["cluster", "rows", *[f"c{i}" for i in range(COMPONENTS)]]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            _, values = grid_vectors(batch.column(0), COMPONENTS)
            more, rows = group_sums(values, nearest_centroids(values, centroids)[0], len(centroids))
            sums += more
            counts += rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, counts[used], *sums[used].T)], names=names)

    schema = ", ".join(f"{n} long" for n in names)
    return df.select(vector).mapInArrow(tally, schema).groupBy("cluster").agg(*[F.sum(n) for n in names[1:]]).collect()


def learn_centroids(df: DataFrame, vector: str, order: str, clusters: int = 8, rounds: int = 10) -> np.ndarray:
    """Centroids of all vectors by exact whole-number k-means.

    They start as the first vectors by the SQL expression ``order``; with fewer vectors there are fewer clusters. A
    centroid without vectors stays. Only one row per cluster reaches the driver in a round.
    """
    narrow = df.select(F.expr(order).alias("place"), df[vector].alias("vector"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(grid_vectors(batch.column(1), COMPONENTS)[0]))

    starts = first_rows(narrow.mapInArrow(whole, narrow.schema), F.struct("place", "vector"), clusters).toArrow()
    centroids = grid_vectors(starts.column(1).combine_chunks(), COMPONENTS)[1]
    for _ in range(rounds if len(centroids) else 0):
        for cluster, rows, *sums in _cluster_sums(df, vector, centroids):
            centroids[cluster] = np.array(sums) // rows
    return centroids


def assign_clusters(df: DataFrame, vector: str, centroids: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep``, ``cluster`` and ``distance`` (squared) of every vector.

    Vectors that are null, don't have 64 components or hold one that is null, not finite or beyond 2^17 in size are left
    out. Columns named ``cluster`` and ``distance`` in ``keep`` are replaced. Equal vectors share a cluster.
    """
    kept = [name for name in keep if name not in ("cluster", "distance")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(centroids) else ():
            rows, values = grid_vectors(batch.column(len(kept)), COMPONENTS)
            cluster, distance = nearest_centroids(values, centroids)
            columns = [batch.column(i).take(pa.array(rows)) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=[*kept, "cluster", "distance"])

    source = df.select(*[df[name].alias(f"kept{i}") for i, name in enumerate(kept)], df[vector].alias("vector"))
    schema = df.select(*kept).withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}).schema
    return source.mapInArrow(assign, schema)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings, with the squared distances of each cluster and of all summed.

    No usable vector gives an empty result.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    centroids = learn_centroids(vectors, "embedding", "sha2(concat('3:', vec_id), 256)")
    shared_dir(spark)
    assigned = assign_clusters(vectors, "embedding", centroids, ["vec_id"]).checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
