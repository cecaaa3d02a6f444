"""Exact k-means in integers, with most centroids ruled out by a rotated sketch.

Vectors become integers, so sums, means and distances are exact and the result
does not depend on how the rows are spread. To compare a vector with few
centroids, all vectors are rotated once onto the principal axes of the corpus.
Each is stored with its leading coordinates and the norm of the rest. By the
triangle inequality the squared distance of two vectors is at least that of
their leading coordinates plus the squared difference of their residual norms.
Only centroids whose bound does not exceed the distance to the most promising
one are compared, in integers.

Vectors of another length, or with a null or non-finite component, are left out,
as are null vectors and those with a component beyond ``LARGEST`` (its distances
would not fit 64 bits). Fewer vectors than centroids start one centroid each, in
which case there are fewer centroids. Repeated rows count as often as they occur;
a row without ``vec_id`` is clustered, but never starts a centroid. Other columns
are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_batches, stored_rows, table

DIMENSIONS, CLUSTERS, ROUNDS, SEED = 64, 8, 10, 3
SCALE = 1024
#: Principal axes kept as coordinates; the others only count through their norm.
LEADING = 12
#: Scaled components beyond this are not clustered: 64 squared differences must fit 63 bits.
LARGEST = 1 << 27
#: Rounding errors of the rotation stay far below this share of a squared distance.
_SLACK = 1e-6


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    """The equally long lists of a column as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(dtype).reshape(len(column), -1) if len(column) else np.zeros((0, 1), dtype)


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``x``, the components times 1024, rounded down."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    # A comparison with NaN or infinity is false here, one with null is null.
    fits = F.forall("embedding", lambda v: F.coalesce(
        F.abs(v.cast("double") * SCALE) < F.lit(float(LARGEST)), F.lit(False)))
    kept = vectors.where((F.size("embedding") == dimensions) & fits)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<int>").alias("x"))


def first_centroids(whole: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the least hashes."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.where("vec_id IS NOT NULL").select("x", key.alias("key")).orderBy("key", "x").limit(clusters).collect()
    return np.array([r.x for r in rows], dtype=np.int64)


def principal_axes(whole: DataFrame, dimensions: int = DIMENSIONS) -> np.ndarray:
    """An orthonormal basis, most spread direction first, from the products of all vectors."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            x = _matrix(batch.column("x"), np.float64)
            x = np.hstack([np.ones((len(x), 1)), x]) if len(x) else np.zeros((0, dimensions + 1))
            products += x.T @ x
        at, other = np.triu_indices(dimensions + 1)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(other, pa.int32()),
                                          pa.array(products[at, other])], names=["i", "j", "p"])
    sums = map_batches(whole.select("x"), step, "i int, j int, p double").groupBy("i", "j").agg(F.sum("p").alias("p"))
    products = np.zeros((dimensions + 1, dimensions + 1))
    for i, j, p in sums.collect():  # a fixed number: pairs of dimensions
        products[i, j] = products[j, i] = p
    count = max(products[0, 0], 1)
    mean = products[0, 1:] / count
    return np.linalg.eigh(products[1:, 1:] / count - np.outer(mean, mean))[1][:, ::-1]


def sketch(x: np.ndarray, axes: np.ndarray, leading: int = LEADING) -> np.ndarray:
    """Leading rotated coordinates and, last, the norm of the others."""
    turned = x @ axes
    return np.hstack([turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1, keepdims=True)])


def nearest(x: np.ndarray, sketches: np.ndarray, centroids: np.ndarray,
            centroid_sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid (of equally near ones the first)."""
    bound = (np.square(sketches).sum(1)[:, None] - 2 * sketches @ centroid_sketches.T
             + np.square(centroid_sketches).sum(1))
    slack = _SLACK * (np.square(sketches).sum(1)[:, None] + np.square(centroid_sketches).sum(1) + 1)
    hopeful = bound.argmin(1)
    reach = np.square(x - centroids[hopeful]).sum(1)
    row, number = np.nonzero(bound - slack <= reach[:, None])
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[row, number] = np.square(x[row] - centroids[number]).sum(1)
    number = distance.argmin(1)
    return number, distance[np.arange(len(x)), number]


def _with_sketches(whole: DataFrame, axes: np.ndarray) -> DataFrame:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = sketch(_matrix(batch.column("x"), np.int64), axes) if batch.num_rows else np.zeros((0, 1))
            yield batch.append_column("sketch", pa.FixedSizeListArray.from_arrays(
                pa.array(s.ravel()), s.shape[1]).cast(pa.list_(pa.float64())))
    return map_batches(whole, step, "vec_id long, x array<int>, sketch array<double>")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray):
    sketches = sketch(centroids, axes)
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("x"), np.int64)
            yield batch, x, *nearest(x, _matrix(batch.column("sketch"), np.float64), centroids, sketches)


def _moved(rows: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each centroid's vectors averaged, rounded down; centroids without vectors stay."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, x, number, _ in _assigned(batches, centroids, axes):
            for k in np.unique(number):
                own = x[number == k]
                sums[k] += np.append(own.sum(0), len(own))
        cluster, column = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel(), pa.int32()), pa.array(column.ravel(), pa.int32()),
                                          pa.array(sums.ravel())], names=["cluster", "i", "n"])
    total = (map_batches(rows.select("x", "sketch"), step, "cluster int, i int, n long")
             .groupBy("cluster", "i").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect())
    sums = {(k, i): int(n) for k, i, n in total}  # one number for each component of each centroid
    width = centroids.shape[1]
    return np.array([[sums[k, i] // sums[k, width] for i in range(width)] if sums.get((k, width)) else old
                     for k, old in enumerate(centroids.tolist())], dtype=np.int64)


RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """Each vector's ``cluster`` and squared ``distance``, sums of the distances, and a digest of the centroid."""
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    axes = principal_axes(whole, dimensions)
    rows = stored_rows(_with_sketches(whole, axes), "sketched_vectors")
    for _ in range(rounds):
        before, centroids = centroids, _moved(rows, centroids, axes)
        if np.array_equal(before, centroids):
            break  # every further round would give the same centroids

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, number, distance in _assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])
    found = stored_rows(map_batches(rows, step, "vec_id long, cluster int, distance long"), "clustered_vectors")
    spread = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}  # a row for each centroid
    about = spark.createDataFrame(
        [(k, total, sum(spread.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
         for k, total in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(*(c.split()[0] for c in RESULT.split(", ")))


def cluster_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters all stored embeddings."""
    return cluster_vectors(table(spark, source_dir, "embeddings"))
