"""Clusters of vectors around centroids, with exact distances from bit planes.

Vectors of 64 components are turned into whole numbers and stored as bit planes: bit
p of all components makes one 64-bit integer.  The dot product of two vectors is then
a sum over pairs of their planes, the set bits that both have weighted by the planes'
values.  With the squared lengths it gives exact squared distances, so results do not
depend on the order in which tasks add anything up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.store import read_columns, write_and_reread

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
#: Steps into which a unit of a component is cut.
SCALE = 256
#: Components from this size on could give squared distances beyond 64 bits.
TOO_LARGE = float(2 ** 27 / SCALE)
#: Vectors compared at once, so that intermediate results stay in a core's cache.
BLOCK = 1024


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes (n, planes) of whole numbers (n, 64) from 0 to 2**planes - 1."""
    bits = values[:, None, :] >> np.arange(planes)[:, None] & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little").view("<u8")[..., 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The bits (n, planes, 64) of bit planes."""
    return np.unpackbits(planes[..., None].view(np.uint8), axis=2, bitorder="little")


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of vectors given as bit planes; leading axes are broadcast."""
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.int64)
    count = a.shape[-1]
    for weight in range(2 * count - 1):
        common = np.zeros(total.shape, np.uint16)
        for i in range(max(0, weight - count + 1), min(weight + 1, count)):
            common += np.bitwise_count(a[..., i] & b[..., weight - i])
        total += common.astype(np.int64) << weight
    return total


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it, of vectors given as bit planes."""
    lengths = dot_products(centroids, centroids)
    number, distance = np.empty(len(vectors), np.int32), np.empty(len(vectors), np.int64)
    for at in range(0, len(vectors), BLOCK):
        own = vectors[at:at + BLOCK]
        apart = lengths - 2 * dot_products(own[:, None], centroids[None])
        number[at:at + BLOCK] = best = apart.argmin(axis=1)
        distance[at:at + BLOCK] = apart[np.arange(len(own)), best] + dot_products(own, own)
    return number, distance


def cluster_vectors(df: DataFrame, first: Column, centroids: int = CENTROIDS, rounds: int = ROUNDS,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for every vector that can be placed.

    The vectors that are smallest by ``first`` are the first centroids; repeated
    vectors may give equal ones, of which the first takes all.  Left out are vectors
    without exactly 64 components and those with a null, non-finite or huge component.
    A row without id is placed like any other.  ``centroid`` lists whole numbers.
    """
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < TOO_LARGE, F.lit(False)))  # NaN is above all numbers
    df = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                   first.alias("first")).filter((F.size("vector") == DIMENSIONS) & usable)
    low, high = df.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = (int(np.floor(SCALE * (x or 0.0))) for x in (low, high))
    planes = max(1, (high - low).bit_length())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
            made = to_planes(np.floor(SCALE * values).astype(np.int64) - low, planes)
            yield pa.record_batch([batch["vec_id"], batch["first"], pa.array([x.tobytes() for x in made], pa.binary())],
                                  names=["vec_id", "first", "planes"])

    def vectors(column) -> np.ndarray:
        return np.frombuffer(b"".join(column), "<u8").reshape(-1, planes)

    rows = write_and_reread(df.mapInArrow(
        packed, f"vec_id long, first {df.schema['first'].dataType.simpleString()}, planes binary"), "bit-planes")
    start = rows.orderBy(F.col("first").asc_nulls_last(), "planes").limit(centroids).select("planes").collect()
    now = vectors(bytes(r.planes) for r in start)
    weights = 1 << np.arange(planes, dtype=np.int64)[:, None]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(now), np.int64), np.zeros((len(now), DIMENSIONS), np.int64)
        for batch in batches:
            own = vectors(batch["planes"].to_pylist())
            number, _ = nearest(own, now)
            count += np.bincount(number, minlength=len(now))
            member = (number == np.arange(len(now))[:, None]).astype(np.float32)  # counts below 2**24 are exact
            bits = from_planes(own).reshape(len(own), -1).astype(np.float32)
            total += ((member @ bits).astype(np.int64).reshape(len(now), planes, DIMENSIONS) * weights).sum(axis=1)
        yield pa.record_batch([pa.array(np.arange(len(now))), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
                              names=["cluster", "n", "total"])

    for _ in range(rounds if len(now) else 0):
        parts = rows.select("planes").mapInArrow(summed, "cluster long, n long, total array<long>")
        sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
            F.sum(F.col("total")[i]) for i in range(DIMENSIONS)]).alias("total")).filter("n > 0").collect()
        moved = now.copy()
        for r in sums:
            moved[r.cluster] = to_planes(np.array([[t // r.n for t in r.total]]), planes)[0]
        now = moved

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(vectors(batch["planes"].to_pylist()), now)
            yield pa.record_batch([batch["vec_id"], pa.array(number), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])

    found = write_and_reread(rows.select("vec_id", "planes").mapInArrow(
        placed, "vec_id long, cluster int, distance long"), "placed-vectors")
    spread = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    final = ((from_planes(now) * weights).sum(axis=1) + low).tolist()
    about = [(c, t, sum(spread.values()), final[c]) for c, t in spread.items()]
    about = df.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and distance of all embeddings, with a digest of each final centroid."""
    vectors = read_columns(spark, root, "embeddings", ["vec_id", "embedding"])
    found = cluster_vectors(vectors, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
