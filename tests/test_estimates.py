"""Estimates on the shipped tables stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import table_dir
from shoplake.plans import raw_reports, silver_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return table_dir(request.param)


def test_distinct_user_estimates_are_close(spark, folder):
    est = silver_reports.approx_unique_users(spark, folder)
    silver = spark.read.parquet(f"{folder}/silver_events.parquet")
    exact = silver.groupBy(F.to_date("event_time").alias("event_date"), "product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("exact"))
    on = (est["event_date"] == exact["event_date"]) & est["product_id"].eqNullSafe(exact["product_id"])
    joined = est.join(exact, on, "full").collect()
    assert all(r["events"] == r["rows"] for r in joined)
    assert all(r["approx_users"] >= 1 for r in joined)
    assert all(abs(r["approx_users"] - r["exact"]) <= max(1, 0.2 * r["exact"]) for r in joined)


def test_price_quantiles_are_within_the_rank_error(spark, folder):
    rows = {r["p"]: r["value"] for r in silver_reports.approx_price_quantiles(spark, folder).collect()}
    prices = np.sort(np.array([r[0] for r in spark.read.parquet(
        f"{folder}/silver_events.parquet").where("price IS NOT NULL").select("price").collect()]))
    n, e = len(prices), 0.001
    for p, v in rows.items():
        lo = np.searchsorted(prices, v, side="left") + 1
        hi = np.searchsorted(prices, v, side="right")
        assert hi >= math.floor(p * n - e * n) and lo <= math.ceil(p * n + e * n)
    assert list(rows.values()) == sorted(rows.values())


def test_heavy_hitters_meet_their_bounds(spark, folder):
    got = {r["product_id"]: r["views_estimate"]
           for r in raw_reports.approx_top_products(spark, folder).collect()}
    views = spark.read.parquet(f"{folder}/shop_events.parquet").where("event_type = 'view'")
    n = views.count()
    counts = {r["product_id"]: r["count"] for r in views.groupBy("product_id").count().collect()}
    for product, c in counts.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.009 * n:
            assert product not in got
    for product, estimate in got.items():
        assert abs(estimate - counts[product]) <= 0.001 * n
