"""Product pairs against a brute-force count over baskets built here."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from shoplake.operators.baskets import market_basket_pairs

SCHEMA = "event_type string, product_id long, user_session string"


def brute_force(rows, min_sessions):
    baskets = {}
    for event_type, product, session in rows:
        if event_type == "purchase" and session is not None and product is not None:
            baskets.setdefault(session, set()).add(product)
    holding = Counter(p for items in baskets.values() for p in items)
    pairs = Counter(pair for items in baskets.values()
                    for pair in itertools.combinations(sorted(items), 2))
    b = len(baskets)
    return {pair: (n, n / b, n / holding[pair[0]], n / holding[pair[1]])
            for pair, n in pairs.items() if n >= min_sessions}


@pytest.mark.parametrize("chunk_size", [500, 3])
def test_pairs_match_brute_force(spark, chunk_size):
    # Random made-up baskets for the test.
    rng = random.Random(5)
    rows = []
    for s in range(60):
        for _ in range(rng.randint(1, 12)):
            rows.append((rng.choice(["purchase", "purchase", "view", "cart"]), rng.randint(1, 15),
                         f"s{s}"))
    # One crawler-sized basket and rows without a session or product.
    rows += [("purchase", p, "big") for p in range(1, 40)] * 2
    rows += [("purchase", 3, None), ("purchase", None, "s1"), ("Purchase", 4, "s2")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["product_a"], r["product_b"]): (r["sessions"], r["support"], r["confidence_ab"],
                                              r["confidence_ba"])
           for r in market_basket_pairs(df, 2, chunk_size).collect()}
    expected = brute_force(rows, 2)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value)


def test_no_baskets_gives_no_pairs(spark):
    df = spark.createDataFrame([("view", 1, "s")], SCHEMA)
    assert market_basket_pairs(df).count() == 0
