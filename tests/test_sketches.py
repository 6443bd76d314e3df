"""Frequent values from small summaries, against exact counts of made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shoplake.operators.sketches import frequent_values


@pytest.mark.parametrize("error", [0.05, 0.01])
def test_frequent_values_meet_the_bounds(spark, error):
    rng = random.Random(3)
    # Made-up skewed values: one value with a third of the rows, a few
    # frequent ones, a long tail, NULLs and identifiers above 2^53.
    values = [2053788956491298986] * 3000 + [None] * 1200
    values += [rng.choice([11, 12, 13]) for _ in range(1500)]
    values += [rng.randint(1000, 100000) for _ in range(4100)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "product_id long").repartition(6)
    threshold = 0.1
    got = {r["product_id"]: r["n"] for r in frequent_values(df, "product_id", threshold, error)
           .collect()}
    exact = Counter(values)
    n = len(values)
    for value, c in exact.items():
        if c >= threshold * n:
            assert value in got
        if c < (threshold - error) * n:
            assert value not in got
    for value, estimate in got.items():
        assert exact[value] - error * n <= estimate <= exact[value]
    assert got[2053788956491298986] > 0 and None in got
