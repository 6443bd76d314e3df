"""Journeys, price periods and catalog on made-up events, worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random

from shoplake.operators import journeys, products

SCHEMA = "t string, user_id long, product_id long, event_type string, price double"


def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("to_timestamp(t) event_time", "*").drop("t")


def test_a_funnel_needs_the_order_and_the_limit(spark):
    rows = [
        ("2024-05-01 10:00:00", 1, 7, "view", 1.0), ("2024-05-01 10:00:00", 1, 7, "cart", 1.0),
        # A cart at the time of the view doesn't count; exactly seven days later it does.
        ("2024-05-08 10:00:00", 2, 7, "cart", 1.0), ("2024-05-01 10:00:00", 2, 7, "view", 1.0),
        ("2024-05-08 10:00:01", 3, 7, "cart", 1.0), ("2024-05-01 10:00:00", 3, 7, "view", 1.0),
        # The second view still carries the purchase, the first is too old.
        ("2024-05-01 10:00:00", 4, 7, "view", 1.0), ("2024-05-04 10:00:00", 4, 7, "view", 1.0),
        ("2024-05-05 10:00:00", 4, 7, "cart", 1.0), ("2024-05-10 10:00:00", 4, 7, "purchase", 1.0),
        # Bought before it was carted.
        ("2024-05-01 10:00:00", 5, 7, "view", 1.0), ("2024-05-02 10:00:00", 5, 7, "purchase", 1.0),
        ("2024-05-03 10:00:00", 5, 7, "cart", 1.0), ("2024-05-03 10:00:00", 5, 8, "cart", 1.0)]
    got = journeys.ordered_funnel(events(spark, rows + rows[:3])).collect()
    assert [tuple(r)[:4] for r in got] == [(7, 5, 3, 1)]
    assert [tuple(r)[:4] for r in journeys.ordered_funnel(events(spark, rows), days=8).collect()] == [(7, 5, 4, 1)]


def test_purchases_look_back_to_the_last_view(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 5, 1)
    rows = [(str(start + dt.timedelta(minutes=rng.randint(0, 90))), rng.randint(1, 3), rng.choice([1, 2, None]),
             rng.choice(["view", "purchase", "cart"]), rng.choice([None, 0.0, 1.5, 2.5])) for _ in range(400)]
    want = []
    for t, user, product, kind, price in rows:
        if kind == "purchase":
            seen = [(v[0], v[4]) for v in rows if v[3] == "view" and v[1] == user and product is not None
                    and v[2] == product and v[0] < t]
            last = max((s[0] for s in seen), default=None)
            known = [p for at, p in seen if at == last and p is not None]
            delay = last and int((dt.datetime.fromisoformat(t) - dt.datetime.fromisoformat(last)).total_seconds())
            want.append((user, product, t, price, last, min(known, default=None), delay))
    got = [(r[0], r[1], str(r[2]), r[3], r[4] and str(r[4]), r[5], r[6])
           for r in journeys.purchase_attribution(events(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_returning_price_opens_a_period_also_across_days(spark):
    rows = [("2024-05-01 10:00:00", 1, 7, "view", 2.0), ("2024-05-01 23:00:00", 1, 7, "purchase", 2.0),
            ("2024-05-02 01:00:00", 1, 7, "view", 2.0), ("2024-05-02 02:00:00", 1, 7, "cart", 3.0),
            ("2024-05-03 02:00:00", 1, 7, "view", 2.0), ("2024-05-03 02:00:00", 1, 7, "view", 2.0),
            ("2024-05-03 03:00:00", 1, 7, "view", None), ("2024-05-04 02:00:00", 1, 7, "view", 0.0),
            ("2024-05-05 02:00:00", 1, 7, "view", 1.0)]
    got = products.price_history(events(spark, rows)).orderBy("period").collect()
    assert [(r["period"], r["price"], r["previous_price"], r["change_pct"], r["views"], r["purchases"])
            for r in got] == [(1, 2.0, None, None, 2, 1), (2, 3.0, 2.0, 50.0, 0, 0), (3, 2.0, 3.0, -100 / 3, 2, 0),
                              (4, 0.0, 2.0, -100.0, 1, 0), (5, 1.0, 0.0, None, 1, 0)]
    assert str(got[0]["last_seen"]) == "2024-05-02 01:00:00"


def test_the_catalog_keeps_what_later_events_lack(spark):
    rows = [("2024-05-01 10:00:00", 1, 7, "view", 2.0), ("2024-05-02 10:00:00", 1, 7, "view", None),
            ("2024-05-01 10:00:00", 1, 7, "view", 1.0), ("2024-05-01 10:00:00", 1, 8, "view", None)]
    frame = events(spark, rows).selectExpr(
        "*", "1L category_id", "cast(null as string) category_code", "if(price is null, 'late', null) brand")
    got = {r["product_id"]: r for r in products.product_catalog(frame).collect()}
    assert (got[7]["price"], got[7]["brand"], got[7]["category_code"], str(got[7]["last_seen"])) == (
        1.0, "late", None, "2024-05-02 10:00:00")
    assert got[8]["price"] is None


def test_price_runs_of_a_hot_product_are_spread_over_days(spark):
    frame = events(spark, [("2024-05-01 10:00:00", 1, 7, "view", 2.0)])
    plan = products.price_history(frame)._jdf.queryExecution().toString()
    first = plan[plan.rindex("hashpartitioning("):]
    assert first.startswith("hashpartitioning(product_id") and "day" in first.split(")")[0]
