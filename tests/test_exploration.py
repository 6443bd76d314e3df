"""Funnel and ranking edge cases on small made-up frames."""

from __future__ import annotations

from shoplake.operators import exploration


def test_funnel_without_carts_counts_zero_and_gives_null_rates(spark):
    df = spark.createDataFrame([("view",), ("view",), ("purchase",), ("VIEW",), (None,)],
                               "event_type string")
    counts = {r["stage"]: r["n"] for r in exploration.funnel_counts(df).collect()}
    assert counts == {"view": 2, "cart": 0, "purchase": 1}
    rates = exploration.funnel_rates(df).first()
    assert rates["view_to_cart"] == 0.0 and rates["cart_to_purchase"] is None
    assert rates["view_to_purchase"] == 50.0


def test_top_k_cuts_ties_by_code_point_order(spark):
    rows = [("b",)] * 3 + [("a",)] * 2 + [("B",)] * 2 + [("c",)] * 2 + [("unknown",)] * 9
    df = spark.createDataFrame(rows, "brand string")
    top = [(r["brand"], r["n"], r["rank"])
           for r in exploration.top_k(df, "brand", 3, exclude="unknown").orderBy("rank").collect()]
    assert top == [("b", 3, 1), ("B", 2, 2), ("a", 2, 3)]


def test_share_sums_to_one(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "t string")
    shares = {r["t"]: r["share"] for r in exploration.value_share(df, "t").collect()}
    assert shares == {"x": 1 / 3, "y": 2 / 3}
