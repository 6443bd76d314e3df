"""Centroid clustering of vectors in blocks along a space-filling curve.

Vectors are sorted along a Hilbert curve through all their components and
packed into blocks, each with the smallest and largest value of every
component.  A centroid that is farther than another one everywhere in this
box can be nearest to no vector of the block.  Only the others are compared
with the block's vectors, exactly.

Components become whole numbers first, so sums, distances and ties don't
depend on how rows are dealt to tasks.  Only the centroids and one sum per
centroid reach the driver.  Equal vectors lie side by side on the curve and
are split among tasks by their ids.

Rows without id, and vectors that are NULL, have another number of
components, or hold NULL or non-finite ones take no part.  With fewer
vectors than centroids, each starts a cluster.  Repeated rows count each
time; other columns are ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import prepare, written
from shoplake.llm.vectors import complete, matrix, totals, whole

BLOCK_ROWS = 64
# Bits of every component that place a vector on the curve.
CURVE_BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Places on the Hilbert curve of grid cells with ``bits`` bits for each component.

    Each level of the curve turns and mirrors what lies below it, so that
    neighbours on the curve are neighbours in the grid.
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            mirrored = axis & bit != 0
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(mirrored, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turned
    levels = [(axes >> level) & 1 for level in range(bits - 1, -1, -1)]
    return [key.tobytes() for key in np.packbits(np.concatenate(levels).T.astype(bool), axis=1)]


def blocks_along_curve(rows: DataFrame, dims: int, scale: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of neighbouring vectors: ids, points, and the box (low, high) around them."""
    ends = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = ends if ends[0] is not None else (0.0, 0.0)
    cells = (1 << CURVE_BITS) - 1

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), dims)
            grid = ((vectors - low) / max(high - low, 1e-300) * cells).astype(np.int64)
            points = whole(vectors, scale).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hilbert_keys(grid), pa.binary()), batch.column(0), pa.array(list(points))],
                names=["key", "id", "point"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points, blocks = batch.column(0).to_numpy(), matrix(batch.column(1), dims), []
            for at in range(0, len(ids), block_rows):
                some = points[at:at + block_rows]
                blocks.append((ids[at:at + block_rows], some.ravel(), some.min(0), some.max(0)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)],
                                             names=["ids", "points", "low", "high"])

    curve = (rows.mapInArrow(keyed, "key binary, id long, point array<int>")
             .repartitionByRange("key", "id").sortWithinPartitions("key", "id"))
    return curve.select("id", "point").mapInArrow(
        packed, "ids array<long>, points array<int>, low array<int>, high array<int>")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to some point of the box."""
    middle, half = (low + high) / 2, (high - low) / 2
    far = ((centroids - middle) ** 2).sum(axis=1)
    best = far.argmin()
    # Across the box, the difference of two distances changes by this much at most.
    change = 2 * np.abs(centroids - centroids[best]) @ half
    return np.flatnonzero(far - far[best] <= change)


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """For each block: ids, points, nearest centroids and squared distances."""
    lengths = (centroids ** 2).sum(axis=1)
    for batch in batches:
        for ids, points, low, high in zip(*batch.columns):
            low, high = (np.asarray(side.values) for side in (low, high))
            points = np.asarray(points.values).reshape(len(ids), -1).astype(np.float64)
            some = candidates(low, high, centroids)
            gaps = lengths[some] - 2 * points @ centroids[some].T
            best = gaps.argmin(axis=1)
            distance = gaps[np.arange(len(ids)), best] + (points ** 2).sum(axis=1)
            yield ids.values, points, some[best], distance


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
            seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of each vector: id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    The first centroids are the ``k`` vectors whose ids come first in a hash
    order that ``seed`` sets.  Each round assigns all vectors to the nearest
    centroid (ties: the smaller number) and moves every centroid to the mean
    of its vectors, rounded down; a centroid without vectors stays.
    """
    spark = prepare(vectors.sparkSession)
    rows = complete(vectors, dims, id_col, vector_col)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order, "vector").limit(k).collect()
    centroids = whole(np.array([r["vector"] for r in first]).reshape(-1, dims), scale).astype(np.float64)
    blocks = written(blocks_along_curve(rows, dims, scale), "vector-blocks")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, points, own, _ in assigned(batches, centroids):
            n += np.bincount(own, minlength=len(n))
            np.add.at(total, own, points.astype(np.int64))
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(n[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            names=["cluster", "n", "total"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, own, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(own.astype(np.int32)), pa.array(distance.astype(np.int64))],
                names=["id", "cluster", "distance"])

    for _ in range(rounds):
        groups = blocks.mapInArrow(summed, "cluster long, n long, total array<long>")
        for own, n, *total in totals(groups, ["cluster"], dims):
            centroids[own] = [t // n for t in total]
    result = written(blocks.mapInArrow(placed, "id long, cluster int, distance long"), "clusters")

    inertia = {r[0]: r[1] for r in result.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame(
        [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(about), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
