"""Centroid clustering of vectors in integers, by a tournament of bisectors.

Whether a vector is nearer to one centroid than to another is the sign of a linear
function: on which side of the plane between the two it lies.  Normals and
thresholds of all planes are computed once for each round.  A vector's nearest
centroid then stands after one test less than there are centroids.  All
arithmetic is in whole numbers, so results never depend on how rows are laid out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwise.sources.storage import checkpoint_dir

LARGEST = 1 << 27  # components up to this size keep all sums of 64 products within 64 bits
BLOCK = 4096


class Tournament:
    """Finds the nearest of some centroids for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Numbers of the nearest centroids; the smaller number wins a tie."""
        best = np.zeros(len(vectors), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("rd,rd->r", vectors, self.normals[best, other]) - self.thresholds[best, other]
            best[side > 0] = other
        return best

    def distances(self, vectors: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[nearest]) ** 2).sum(axis=1)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            some = batch.slice(at, BLOCK)
            packed = b"".join(some.column("vector").to_pylist())
            yield some.column("vec_id"), np.frombuffer(packed, "<i4").reshape(-1, dimensions).astype(np.int64)


def as_integers(vectors: DataFrame, dimensions: int, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) with each component as floor(scale * x), 32 bits each."""
    vector = F.col(vector_column).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST / scale))  # not so for NaN either
    kept = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")).where(
        (F.size(vector) == dimensions) & whole
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(scale * batch.column("vector").flatten().to_numpy(zero_copy_only=False)).astype("<i4")
            rows = [row.tobytes() for row in values.reshape(-1, dimensions)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    return kept.mapInArrow(pack, "vec_id long, vector binary")


def next_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster keeps its centroid.

    Tasks send sums only, and the result has as many numbers as the centroids.
    """
    count, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for _, vectors in _blocks(batches, dimensions):
            nearest = tournament.nearest(vectors)
            order = np.argsort(nearest, kind="stable")
            present, first = np.unique(nearest[order], return_index=True)
            # A last component of ones counts the members.
            sums = np.add.reduceat(np.column_stack([vectors, np.ones(len(vectors), np.int64)])[order], first, axis=0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(present, dimensions + 1)),
                    pa.array(np.tile(np.arange(dimensions + 1), len(present))),
                    pa.array(sums.ravel()),
                ],
                ["cluster", "component", "total"],
            )

    totals = rows.mapInArrow(add_up, "cluster long, component long, total long")
    found = totals.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    sums = {(r["cluster"], r["component"]): int(r["total"]) for r in found}
    moved = centroids.copy()
    for cluster in range(count):
        members = sums.get((cluster, dimensions), 0)
        if members:
            moved[cluster] = [sums[cluster, component] // members for component in range(dimensions)]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Every vector's cluster and squared distance, and the clusters themselves.

    The first result has vec_id, cluster and distance.  The second has one row for
    each cluster: cluster, centroid, members and inertia (its summed distances).
    Components become floor(scale * x).  The first centroids are the vectors
    whose seeded SHA-256 of the id is smallest, and ``rounds`` times they move to
    the floor of their vectors' mean.

    Vectors take no part if null, of another length, with a null or non-finite
    component, or with one so large (2**27 after scaling) that distances would not
    fit 64 bits.  Repeated rows count each time, also as first centroids; a null id
    counts as an empty one.  With fewer vectors than ``clusters`` there are as
    many clusters as vectors, and an empty table gives two empty results.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = as_integers(vectors, dimensions, scale, id_column, vector_column).checkpoint()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([np.frombuffer(r["vector"], "<i4") for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = next_centroids(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for ids, block in _blocks(batches, dimensions):
            nearest = tournament.nearest(block)
            distance = tournament.distances(block, nearest)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = rows.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    sums = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.col("distance").cast("decimal(38,0)")).cast("long").alias("inertia")
    )
    places = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    none = F.lit(0).cast("long")
    described = places.join(sums, "cluster", "left").select(
        "cluster", "centroid", F.coalesce("members", none).alias("members"), F.coalesce("inertia", none).alias("inertia")
    )
    return assigned, described
