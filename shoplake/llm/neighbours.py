"""Approximate nearest neighbours by inner product, from pruned graphs.

Vectors are dealt to shards by a hash of their values.  Each shard builds a
directed graph: a greedy search proposes neighbours for every vector, and
pruning keeps a neighbour only if no kept one is clearly nearer to it, so
that edges lead into different directions.  Edges follow the directions of
vectors, whatever their lengths.  A query walks the graph of every shard from
a few places and its longest vectors, with a beam of best inner products, and
the best of all shards remain.

A shard's rows arrive sorted, vectors before queries, so a task holds one
shard and a batch of queries.  A vector shared by many rows enters the
graph once, with only as many of its smallest ids as a result can show.

Rows without id, and vectors that are NULL, empty, zero or hold NULL or
non-finite components take no part.  Only vectors of the same number of
components are compared.  Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import prepare

# Vectors of a shard, neighbours per vector, and best vectors kept by a walk.
SHARD_ROWS = 10_000
DEGREE = 32
BEAM = 96
# Longest vectors of a shard where each walk begins besides a few random ones.
LONGEST = 32
# A neighbour is dropped if a kept one is nearer to it by this factor.
RELAXED = 1.2
# Vectors or queries that walk a graph side by side.
TOGETHER = 256


class Graph:
    """A pruned neighbour graph over the rows of ``points``, all of equal length."""

    def __init__(self, points: np.ndarray, degree: int = DEGREE, beam: int = BEAM):
        self.points, self.beam, self.degree = points, beam, degree
        n = len(points)
        self.edges = np.full((n, degree), -1, np.int64)
        order = np.random.default_rng(7).permutation(n)
        # The first vectors see each other; all others walk what is there.
        first = order[:max(2 * degree, beam)]
        self.entry = order[:8]
        self._connect(first, np.tile(first, (len(first), 1)))
        done = len(first)
        while done < n:
            batch = order[done:done + min(TOGETHER, done)]
            self._connect(batch, self.walk(points[batch])[0])
            done += len(batch)

    def measure_by(self, vectors: np.ndarray) -> None:
        """Let walks look for the largest inner product with ``vectors`` instead of the points."""
        self.points = vectors.astype(np.float32)
        longest = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=1), kind="stable")[:LONGEST]
        self.entry = np.union1d(self.entry, longest)

    def walk(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the best vectors met by each query (-1: none)."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.points) + 1), bool)
        seen[:, -1] = True
        ids = np.tile(self.entry, (n, 1))
        seen[rows, ids] = True
        near = queries @ self.points[self.entry].T
        open_ = np.ones(ids.shape, bool)
        while open_.any():
            # Each query goes on from its two best vectors not yet looked at.
            at = np.argsort(np.where(open_, -near, np.inf), axis=1, kind="stable")[:, :2]
            live = np.take_along_axis(open_, at, 1)
            np.put_along_axis(open_, at, False, 1)
            new = self.edges[np.take_along_axis(ids, at, 1)]
            new = np.where(live[:, :, None], new, -1).reshape(n, -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new = np.where(seen[rows, new], -1, new)
            seen[rows, new] = True
            score = np.einsum("qed,qd->qe", self.points[new], queries)
            score[new < 0] = -np.inf
            ids, near = np.hstack([ids, new]), np.hstack([near, score])
            open_ = np.hstack([open_, new >= 0])
            if ids.shape[1] > self.beam:
                best = np.argpartition(-near, self.beam - 1, axis=1)[:, :self.beam]
                ids, near, open_ = (np.take_along_axis(a, best, 1) for a in (ids, near, open_))
        return np.where(np.isfinite(near), ids, -1), near

    def _connect(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Choose neighbours of ``nodes`` and give those an edge back."""
        self.edges[nodes] = self._prune(nodes, candidates)
        source = np.repeat(nodes, self.degree)
        target = self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        gains, start, count = np.unique(target, return_index=True, return_counts=True)
        for at in range(0, len(gains), TOGETHER):
            some, many = gains[at:at + TOGETHER], count[at:at + TOGETHER]
            back = np.full((len(some), many.max()), -1, np.int64)
            for i, (s, c) in enumerate(zip(start[at:at + TOGETHER], many)):
                back[i, :c] = source[s:s + c]
            self.edges[some] = self._prune(some, np.hstack([self.edges[some], back]))

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Relaxed pruning: nearest first, each kept neighbour rules out those behind it."""
        points, rows = self.points, np.arange(len(nodes))
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        candidates[candidates == nodes[:, None]] = -1
        gap = _gaps(np.einsum("ncd,nd->nc", points[candidates], points[nodes]), points)
        gap[candidates < 0] = np.inf
        order = np.argsort(gap, axis=1, kind="stable")[:, :2 * self.beam]
        candidates, gap = np.take_along_axis(candidates, order, 1), np.take_along_axis(gap, order, 1)
        there = points[candidates]
        between = _gaps(there @ there.transpose(0, 2, 1), points)
        kept = np.full((len(nodes), self.degree), -1, np.int64)
        left = np.isfinite(gap)
        for k in range(self.degree):
            pick = left.argmax(axis=1)
            some = left[rows, pick]
            if not some.any():
                break
            kept[some, k] = candidates[rows, pick][some]
            left &= ~(RELAXED ** 2 * between[rows, pick] <= gap) | ~some[:, None]
            left[rows, pick] = False
        return kept


def _gaps(products: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of points that all have the length of the first."""
    return np.maximum(2 * (points[0] @ points[0]) - 2 * products, 0)


class Shard:
    """The distinct vectors of a shard, their ids, and the graph over them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.vectors, group = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, group.ravel()))
        self.ids, self.count = ids[order], np.bincount(group.ravel())
        self.start = np.cumsum(self.count) - self.count
        lengths = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1))
        self.graph = Graph((self.vectors / lengths[:, None]).astype(np.float32))
        self.graph.measure_by(self.vectors)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """(query id, vector id, score) of up to ``k`` nearest vectors for each query."""
        found, _ = self.graph.walk(queries.astype(np.float32))
        scores = np.einsum("qkd,qd->qk", self.vectors[found].astype(np.float64),
                           queries.astype(np.float64))
        scores[found < 0] = -np.inf
        for q, own, score in zip(ids, found, scores):
            best = np.argsort(-score, kind="stable")[:k + 1]
            best = best[own[best] >= 0]
            near = own[best]
            members = np.concatenate([self.ids[s:s + c] for s, c in
                                      zip(self.start[near], self.count[near])])
            score = np.repeat(score[best], self.count[near])
            score, members = score[members != q], members[members != q]
            for i in np.lexsort((members, -score))[:k]:
                yield q, members[i], score[i]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank, vec_id and score.

    A query is not its own neighbour: rows of its id are left out.
    """
    prepare(vectors.sparkSession)

    def rows(df: DataFrame) -> DataFrame:
        return (df.select(df[id_col].cast("long").alias("id"),
                          df[vector_col].cast("array<float>").alias("vector"))
                .where(F.col("id").isNotNull() & usable(F.col("vector"))))

    shards = max(1, -(-vectors.count() // shard_rows))
    first = Window.partitionBy("vector").orderBy("id")
    size = F.size("vector") * F.lit(shards).cast("long")
    stored = (rows(vectors).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
              .select((size + F.pmod(F.xxhash64("vector"), F.lit(shards))).alias("shard"),
                      F.lit(0).alias("query"), "id", "vector"))
    asked = rows(queries).select(
        F.explode(F.sequence(size, size + shards - 1)).alias("shard"), F.lit(1).alias("query"),
        "id", "vector")
    dealt = (stored.unionByName(asked).repartitionByRange(shards, "shard")
             .sortWithinPartitions("shard", "query", "id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, shard = None, [], None
        for batch in batches:
            keys, kinds, ids = (batch.column(i).to_numpy() for i in range(3))
            values, ends = batch.column(3).flatten().to_numpy(), np.cumsum(batch.column(3).value_lengths())
            changes = np.flatnonzero((np.diff(keys) != 0) | (np.diff(kinds) != 0)) + 1
            for start, end in zip([0, *changes], [*changes, len(ids)]):
                if end == start:
                    continue
                if keys[start] != at:
                    at, held, shard = keys[start], [], None
                block = values[ends[start - 1] if start else 0:ends[end - 1]].reshape(end - start, -1)
                if not kinds[start]:
                    held.append((ids[start:end], block))
                    continue
                if held:
                    shard = Shard(*map(np.concatenate, zip(*held)))
                    held = []
                if shard is None:
                    continue
                for some in range(0, len(block), TOGETHER):
                    part = slice(some, some + TOGETHER)
                    found = list(shard.search(ids[start:end][part], block[part], k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f[0] for f in found], pa.int64()),
                         pa.array([f[1] for f in found], pa.int64()),
                         pa.array([f[2] for f in found], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
