"""Quantiles and price distributions against NumPy on inputs built here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplake.operators import distribution
from shoplake.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def frame(spark, values, kind="double"):
    """A one-column frame of made-up values."""
    cast = float if kind == "double" else int
    return spark.createDataFrame([(None if v is None else cast(v),) for v in values], f"v {kind}")


def quantiles(spark, values, kind="double", buckets=4096, max_rows=2_000_000):
    out = exact_quantiles(frame(spark, values, kind), ["v"], PROBS, buckets, max_rows=max_rows)
    return {r["p"]: r["value"] for r in out.collect()}


@pytest.mark.parametrize("buckets,max_rows", [(1, 2_000_000), (3, 50), (4096, 10), (2, 1)])
def test_exact_quantiles_match_numpy(spark, buckets, max_rows):
    rng = np.random.default_rng(7)
    values = list(np.round(rng.lognormal(3, 1.5, 2000), 2)) + [5.0] * 700 + [None] * 5
    got = quantiles(spark, values, buckets=buckets, max_rows=max_rows)
    data = np.array([v for v in values if v is not None])
    for p in PROBS:
        assert got[p] == pytest.approx(float(np.quantile(data, p)), rel=1e-12)


def test_exact_quantiles_on_large_identifiers(spark):
    values = [2053788956491298986 + i * 7919 for i in range(500)] + [2053000000000000000] * 3
    got = quantiles(spark, values, "long")
    data = np.array(values, dtype=np.float64)
    for p in PROBS:
        assert got[p] == pytest.approx(float(np.quantile(data, p)), rel=1e-15)


def test_clustered_values_with_a_far_outlier_are_narrowed_down(spark):
    values = [500_000_000 + i % 997 for i in range(3000)] + [9_000_000_000_000_000_000 // 1000]
    got = quantiles(spark, values, "long", buckets=16, max_rows=40)
    data = np.array(values, dtype=np.float64)
    for p in PROBS:
        assert got[p] == pytest.approx(float(np.quantile(data, p)), rel=1e-12)


def test_quantiles_of_constant_single_and_empty_input(spark):
    assert set(quantiles(spark, [4.5] * 9).values()) == {4.5}
    assert set(quantiles(spark, [2.0]).values()) == {2.0}
    assert set(quantiles(spark, [None, None]).values()) == {None}


def test_histogram_matches_numpy_counts(spark):
    rng = np.random.default_rng(3)
    values = list(np.round(rng.gamma(2, 30, 3000), 2))
    rows = distribution.histogram(frame(spark, values), "v", 50).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=50)
    assert [r["n"] for r in rows] == list(counts)
    assert rows[0]["lo"] == pytest.approx(edges[0]) and rows[-1]["hi"] == pytest.approx(edges[-1])
    assert sum(r["n"] for r in rows) == len(values)


def test_histogram_of_constant_and_empty_prices(spark):
    rows = distribution.histogram(frame(spark, [7.0] * 4), "v", 50).collect()
    assert len(rows) == 50 and sum(r["n"] for r in rows) == 4
    assert min(r["lo"] for r in rows) == 6.5 and max(r["hi"] for r in rows) == 7.5
    assert distribution.histogram(frame(spark, [None]), "v", 50).count() == 0


def test_density_matches_a_direct_sum(spark):
    values = [1.0, 2.0, 2.0, 3.5, 10.0, 11.25]
    rows = distribution.density(frame(spark, values), "v", 200).orderBy("point").collect()
    data = np.array(values)
    h = data.std(ddof=1) * len(data) ** (-1 / 5)
    xs = np.linspace(data.min(), data.max(), 200)
    expected = np.exp(-((xs[:, None] - data[None, :]) / h) ** 2 / 2).sum(axis=1) / (
        len(data) * h * math.sqrt(2 * math.pi))
    assert len(rows) == 200
    assert [r["x"] for r in rows] == pytest.approx(list(xs))
    assert [r["density"] for r in rows] == pytest.approx(list(expected), rel=1e-9)


def test_density_needs_spread(spark):
    assert distribution.density(frame(spark, [3.0, 3.0]), "v").count() == 0
    assert distribution.density(frame(spark, [3.0]), "v").count() == 0


def test_box_stats_match_numpy(spark):
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 40.0, 41.0, 1000.0] * 20
    row = distribution.box_stats(frame(spark, values), "v").first()
    data = np.array(values)
    kept = data[data < np.quantile(data, 0.99)]
    q1, med, q3 = np.quantile(kept, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    low = kept[kept >= q1 - 1.5 * iqr].min()
    high = kept[kept <= q3 + 1.5 * iqr].max()
    assert (row["q1"], row["median"], row["q3"], row["low"], row["high"]) == pytest.approx(
        (q1, med, q3, low, high))
    assert row["outliers"] == int(((kept < low) | (kept > high)).sum())


def test_box_stats_without_prices(spark):
    row = distribution.box_stats(frame(spark, [None]), "v").first()
    assert row["q1"] is None and row["outliers"] == 0


def test_approx_quantiles_stay_within_the_rank_error(spark):
    rng = np.random.default_rng(11)
    values = list(np.round(rng.exponential(50, 20000), 2))
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    rows = {r["p"]: r["value"] for r in distribution.approx_quantiles(
        frame(spark, values), "v", probs, 0.001).collect()}
    data = np.sort(np.array(values))
    n, e = len(data), 0.001
    previous = -math.inf
    for p in probs:
        v = rows[p]
        assert v in set(data)
        lo_rank = np.searchsorted(data, v, side="left") + 1
        hi_rank = np.searchsorted(data, v, side="right")
        assert hi_rank >= math.floor(p * n - e * n) and lo_rank <= math.ceil(p * n + e * n)
        assert v >= previous
        previous = v


def test_approx_quantiles_without_prices(spark):
    rows = distribution.approx_quantiles(frame(spark, [None]), "v").collect()
    assert len(rows) == 5 and all(r["value"] is None for r in rows)
