"""Clusters and codes of vectors against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplake.llm import clusters, codes, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, id string"


def digest(numbers):
    return hashlib.sha256(",".join(str(int(x)) for x in numbers).encode()).hexdigest()


@pytest.fixture(scope="module")
def vectors(spark, tmp_path_factory):
    """Rows with ids, some groups of near and equal vectors, and rows that take no part."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(900, 64)) / 8
    points[:300] = points[0] + rng.normal(size=(300, 64)) / 100
    points[300:420] = points[300]
    points[-1] *= 40
    rows = [(3 * i, p.tolist(), [None, 1, 2][i % 3], "c", "x") for i, p in enumerate(points.astype(np.float32))]
    rows += [rows[5], (5000, None, 1, None, None), (5001, [], 1, None, None), (5002, [0.5] * 63, 1, None, None),
             (5003, [0.1] * 63 + [None], 1, None, None), (5004, [float("nan")] * 64, 1, None, None),
             (5005, [float("inf")] * 64, None, None, None), (None, [0.1] * 64, 1, None, None)]
    path = str(tmp_path_factory.mktemp("vectors") / "embeddings")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def plain(vectors):
    rows = [r for r in vectors.collect() if r["vec_id"] is not None and len(r["embedding"] or []) == 64
            and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    return ([r["vec_id"] for r in rows], [r["label"] for r in rows],
            np.array([r["embedding"] for r in rows], float))


def nearest(points, entries):
    gaps = ((points[:, None] - entries) ** 2).sum(axis=2)
    return gaps.argmin(axis=1), gaps.min(axis=1)


def moved(points, own, entries):
    return np.array([points[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else e
                     for k, e in enumerate(entries)])


def test_clusters_equal_plain_rounds(vectors):
    ids, _, points = plain(vectors)
    points = np.floor(points * 64).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = points[order[:16]]
    for _ in range(3):
        centroids = moved(points, nearest(points, centroids)[0], centroids)
    own, gap = nearest(points, centroids)
    sums = np.bincount(own, gap, 16)
    assert Counter(tuple(r) for r in clusters.cluster(vectors).collect()) == Counter(
        (i, c, d, sums[c], gap.sum(), digest(centroids[c])) for i, c, d in zip(ids, own, gap))


def test_boxes_leave_out_far_centroids_only():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-50, 50, (40, 3)).astype(float)
    for _ in range(50):
        low = rng.integers(-50, 50, 3)
        high = low + rng.integers(0, 12, 3)
        inside = rng.integers(low, high + 1, (500, 3))
        some = clusters.candidates(low, high, centroids)
        assert set(nearest(inside, centroids)[0]) <= set(some) and len(some) < 30


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.array(np.unravel_index(np.arange(1 << dims * bits), [1 << bits] * dims)).T
    keys = clusters.hilbert_keys(cells, bits)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(keys) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_codes_equal_plain_rounds(vectors):
    ids, labels, points = plain(vectors)
    parts = np.floor(points * 1024).astype(np.int64).reshape(-1, 4, 16)
    first = np.argsort(ids, kind="stable")[:256]
    found, books = [], []
    for p in range(4):
        part, book = parts[:, p], parts[first, p]
        for _ in range(4):
            book = moved(part, nearest(part, book)[0], book)
        found.append(nearest(part, book))
        books += book.ravel().tolist()
    code = ["".join(f"{f[0][i]:02x}" for f in found) for i in range(len(ids))]
    error, by_label = sum(f[1] for f in found), defaultdict(int)
    for label, e in zip(labels, error):
        by_label[label] += e
    assert Counter(tuple(r) for r in codes.compress(vectors).collect()) == Counter(
        (i, label, c, e, by_label[label], digest(books)) for i, label, c, e in zip(ids, labels, code, error))


def test_codebooks_forget_cells_without_losing_entries(monkeypatch):
    monkeypatch.setattr(codes, "REMEMBERED", 10)
    monkeypatch.setattr(codes, "TOGETHER", 16)
    rng = np.random.default_rng(2)
    entries, parts = rng.integers(-300, 300, (50, 4)), rng.integers(-400, 400, (400, 4))
    got = codes.Codebook(entries, 128).nearest(parts)
    assert all((g == w).all() for g, w in zip(got, nearest(parts, entries)))


def test_tables_without_vectors(spark, vectors):
    for rows in (vectors.where("false"), vectors.where("embedding is null")):
        assert clusters.cluster(rows).isEmpty() and codes.compress(rows).isEmpty()
    few = spark.createDataFrame([(1, [0.5] * 64, 3), (2, [0.25] * 64, None)], "vec_id long, embedding array<double>, label long")
    assert {r["distance"] for r in clusters.cluster(few).collect()} == {0}
    assert {r["error"] for r in codes.compress(few).collect()} == {0}


def test_vectors_too_large_for_exact_sums_are_refused(spark):
    rows = spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="too large"):
        clusters.cluster(rows)


@pytest.mark.parametrize("spread", [0.0, 0.05, 0.3])
def test_nearest_of_uneven_lengths(spread):
    # Random directions are the hardest case: no vector is clearly nearer than the others.
    rng = np.random.default_rng(8)
    points = rng.normal(size=(4000, 64))
    points *= np.maximum(1 + spread * rng.normal(size=(4000, 1)), 0.05) / np.linalg.norm(points, axis=1)[:, None]
    points = points.astype(np.float32)
    hits, queries = 0, np.arange(0, 4000, 40)
    found = defaultdict(set)
    for q, i, _ in neighbours.Shard(np.arange(4000), points).search(queries, points[queries], 20):
        found[q].add(i)
    for q in queries:
        score = points.astype(float) @ points[q].astype(float)
        score[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-score)[:20]))
    assert hits >= 0.93 * 20 * len(queries)
