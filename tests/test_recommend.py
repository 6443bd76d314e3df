"""Recommendations and price response against direct Python computations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from shoplake.operators.elasticity import price_response
from shoplake.operators.recommend import EVENT_WEIGHTS, recommend_products

SCHEMA = "user_id long, product_id long, category_code string, event_type string, price double"


def make_events(seed=9, n=3000):
    """Random made-up events for the test."""
    rng = random.Random(seed)
    cats = ["tv.big", "tv.small", "phone", "kitchen.kettle", None]
    rows = []
    for _ in range(n):
        p = rng.randint(1, 60)
        rows.append((rng.randint(1, 80), p, cats[p % len(cats)],
                     rng.choice(["view"] * 6 + ["cart", "purchase", "remove_from_cart"]),
                     float(rng.choice([9.99, 10.99, 12.49]) + p)))
    return rows


def brute_force(rows, k=10):
    """Score every product for every user, without leaving any out."""
    user_product, product_cat, bought = defaultdict(float), defaultdict(float), set()
    for u, p, code, t, _ in rows:
        if t not in EVENT_WEIGHTS or code is None:
            continue
        user_product[u, p] += EVENT_WEIGHTS[t]
        product_cat[p, code.split(".")[0]] += EVENT_WEIGHTS[t]
        if t == "purchase":
            bought.add((u, p))
    category, weight = {}, defaultdict(float)
    for (p, c), w in product_cat.items():
        weight[p] += w
        category[p] = max(category.get(p, (0, "")), (w, c))
    category = {p: c for p, (_, c) in category.items()}
    cat_total, user_total, user_cat = defaultdict(float), defaultdict(float), defaultdict(float)
    for p, w in weight.items():
        cat_total[category[p]] += w
    for (u, p), w in user_product.items():
        user_total[u] += w
        user_cat[u, category[p]] += w
    out = {}
    for u in user_total:
        scores = [(user_cat[u, category[p]] / user_total[u] * (w / cat_total[category[p]]), p)
                  for p, w in weight.items() if (u, category[p]) in user_cat and (u, p) not in bought]
        for r, (score, p) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1]))[:k], start=1):
            out[(u, r)] = (p, score)
    return out


def test_recommendations_match_brute_force(spark):
    rows = make_events()
    # A made-up user who bought the best products of a category.
    rows += [(999, p, "phone", "purchase", 10.0) for p in range(2, 60, 5)] + [(999, 1, "tv.small", "view", 9.0)]
    got = {(r["user_id"], r["rank"]): (r["product_id"], r["score"])
           for r in recommend_products(spark.createDataFrame(rows, SCHEMA), k=3).collect()}
    expected = brute_force(rows, k=3)
    assert got.keys() == expected.keys()
    for key, (_, score) in expected.items():
        assert got[key][1] == pytest.approx(score)
    assert sum(got[key][0] == p for key, (p, _) in expected.items()) >= 0.99 * len(expected)


def test_price_response_matches_weighted_least_squares(spark):
    rows = make_events(seed=4, n=4000)
    got = {r["product_id"]: r for r in price_response(spark.createDataFrame(rows, SCHEMA)).collect()}
    points = defaultdict(lambda: [0, 0])
    for _, p, _, t, price in rows:
        if t == "view":
            points[(p, price)][0] += 1
        elif t == "purchase":
            points[(p, price)][1] += 1
    per_product = defaultdict(list)
    for (p, price), (v, b) in points.items():
        if v > 0:
            per_product[p].append((price, v, b))
    checked = 0
    for p, pts in per_product.items():
        if len(pts) < 2:
            assert p not in got
            continue
        x = np.array([a for a, _, _ in pts])
        v = np.array([b for _, b, _ in pts], dtype=float)
        c = np.array([b / vv for (_, vv, b) in pts])
        mx, mc = np.average(x, weights=v), np.average(c, weights=v)
        slope = np.sum(v * (x - mx) * (c - mc)) / np.sum(v * (x - mx) ** 2)
        assert got[p]["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
        if mc > 0:
            assert got[p]["elasticity"] == pytest.approx(slope * mx / mc, rel=1e-6, abs=1e-9)
        checked += 1
    assert checked > 10
