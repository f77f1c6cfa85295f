"""Clusters vectors around centroids, with nearest centroids found by the threshold algorithm.

For every dimension the centroids are listed in order of that component.  A vector
walks all lists outward from its own values and measures each centroid that it meets
in full.  It stops when a centroid that it has not met yet must be farther away than
the nearest one so far.  Vectors are whole numbers, so every step is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.tables import stored

#: Components are held within this distance of 0, so that squared distances fit 64 bits.
LIMIT = 1 << 27

_ROWS = 2048
_FAR = np.int64(2 * LIMIT)


def whole_vectors(rows: DataFrame, size: int = 64, scale: int = 1024) -> DataFrame:
    """(vec_id, vector): ``scale`` times each component, rounded down to a whole number.

    Only vectors of ``size`` components, all of them finite numbers, are kept.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int")
    return rows.where((F.size("embedding") == size) & finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", whole).alias("vector")
    )


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the centroid nearest to each vector; ties go to the smaller number."""
    rows, dims = vectors.shape
    count = len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    # Both ends of a list are out of reach.
    edge = np.full((1, dims), _FAR)
    lists = np.concatenate([-2 * edge, np.take_along_axis(centroids, order, axis=0), 2 * edge])
    columns = np.arange(dims)
    after = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in columns], axis=1)
    before = after - 1
    distances = np.full((rows, count), np.iinfo(np.int64).max)
    seen = np.zeros((rows, count), dtype=bool)
    left = np.arange(rows)
    while len(left):
        own, low, high = vectors[left], before[left], after[left]
        down, up = own - lists[low, columns], lists[high, columns] - own
        frontier = np.minimum(np.minimum(down, up), _FAR)
        going = (frontier**2).sum(axis=1) <= distances[left].min(axis=1)
        going &= ~seen[left].all(axis=1)
        left, low, high, lower = left[going], low[going], high[going], (down <= up)[going]
        met = np.where(lower, low, high) - 1
        new = np.zeros((len(left), count), dtype=bool)
        inside = (met >= 0) & (met < count)
        new[np.nonzero(inside)[0], order[np.clip(met, 0, count - 1), columns][inside]] = True
        at, which = np.nonzero(new & ~seen[left])
        distances[left[at], which] = ((vectors[left[at]] - centroids[which]) ** 2).sum(axis=1)
        seen[left] |= new
        before[left], after[left] = np.maximum(low - lower, 0), np.minimum(high + ~lower, count + 1)
    return distances.argmin(axis=1), distances.min(axis=1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            flat = part.column(1).flatten().to_numpy(zero_copy_only=False)
            yield part.column(0), flat.astype(np.int64).reshape(part.num_rows, -1)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """``centroids`` moved to the mean of the vectors nearest to them, rounded down; unused ones stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, block in _blocks(batches):
            cluster, _ = nearest_centroids(block, centroids)
            np.add.at(sums, cluster, block)
            counts += np.bincount(cluster, minlength=len(centroids))
        clusters, dims = np.indices(sums.shape).reshape(2, -1)
        totals = [clusters, dims, sums.reshape(-1), np.repeat(counts, sums.shape[1])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in totals], names=["cluster", "dim", "total", "n"])

    sums = vectors.mapInArrow(add, "cluster long, dim long, total long, n long")
    moved = centroids.copy()
    # One row for each component of each centroid.
    for r in sums.groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        moved[r["cluster"], r["dim"]] = r["total"] // r["n"]
    return moved


def cluster_vectors(vectors: DataFrame, starts: DataFrame, rounds: int = 10) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every row of ``vectors``.

    ``vectors`` has ``vec_id`` and an array ``vector`` of whole numbers, all of one length.
    The rows of ``starts``, a few in the order of their column ``place``, hold the first
    centroids.  Each round moves every centroid to the mean of its vectors, rounded down.
    Distances are squared, and inertia is their sum.  Rows that repeat a vec_id count each;
    without rows the result is empty.
    """
    vectors = vectors.select("vec_id", "vector")
    first = [r["vector"] for r in starts.orderBy("place").collect()]
    centroids = np.array(first, dtype=np.int64)
    for _ in range(rounds if first else 0):
        moved = _means(vectors, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches):
            cluster, distance = nearest_centroids(block, centroids)
            columns = [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    table = vectors.sparkSession.createDataFrame(
        [(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>"
    )
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row a centroid.
    summed = F.broadcast(table.join(sums, "cluster"))
    return assigned.join(summed, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", assigned.agg(F.sum("distance")).scalar().alias("inertia"), "centroid"
    )


def chosen_starts(vectors: DataFrame, count: int = 8, seed: int = 3) -> DataFrame:
    """(place, vector) of the ``count`` vectors whose SHA-256 of ``seed:vec_id`` comes first; null ids come last."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    order = F.struct(place.isNull().alias("unnamed"), place.alias("hash"), F.col("vector").alias("then"))
    return vectors.select(order.alias("place"), "vector").orderBy("place").limit(count)
