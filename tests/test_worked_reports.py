"""Reports on a few made-up events whose results are worked out by hand.

The events hold a session across midnight, a repeated row, an event type in
another case, missing types, prices and sessions, and times that don't parse.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.plans import gold_reports, jobs, raw_reports, silver_reports

SILVER = """event_time string, user_id long, user_session string, event_type string, price double"""
EVENTS = [
    ("2024-01-01 23:50:00", 1, "a", "view", 5.0),
    ("2024-01-02 00:10:00", 1, "a", "cart", 5.0),
    ("2024-01-02 00:10:00", 1, "a", "cart", 5.0),
    ("2024-01-02 00:20:30", 1, "a", "purchase", 5.1),
    ("2024-01-03 12:00:00", 2, "b", "View", 7.0),
    ("2024-01-09 12:00:00", 2, "c", "purchase", 2.0),
    ("2024-01-09 13:00:00", 3, None, "view", 1.0),
    ("2024-01-16 08:00:00", 1, "d", None, None),
    ("2024-01-16 09:00:00", 3, "d", "purchase", None),
]
GOLD = [("2024-01-01", "x", 1, 0, 0, 0.0), ("2024-01-02", "x", 0, 1, 1, 5.1), ("2024-01-05", "y", 3, 0, 1, 5.1),
        ("2024-01-05", None, 1, 0, 0, None)]
RAW = "event_time string, brand string, user_id long, source_file string"
LANDED = [
    ("2024-01-01 10:00:00 UTC", "b", 1, "events-2024-01-01.csv"),
    ("2024-01-01 11:00:00", "a", 1, "events-2024-01-03.csv"),
    ("2024-01-01 23:30:00-02:00", "b", 2, "events-2024-01-02.csv"),
    (None, "a", 1, "events-2024-01-02.csv"),
    ("2024-02-30 10:00:00", "", 1, "events-2024-03-01.csv"),
    ("", "B", None, "events-2024-03-01.csv"),
    ("2024-01-02 10:00:00", None, None, "events-2024-01-05.csv"),
]


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    spark.createDataFrame(EVENTS, SILVER).selectExpr(
        "to_date(event_time) event_date", "to_timestamp(event_time) event_time", "event_type",
        "1L product_id", "2L category_id", "'toys' category_code", "'x' brand", "price", "user_id",
        "user_session").write.parquet(f"{folder}/silver_events.parquet")
    spark.createDataFrame(GOLD, "d string, brand string, v long, c long, p long, r double").selectExpr(
        "to_date(d) processing_date", "1L product_id", "2L category_id", "brand", "v total_views",
        "c total_carts", "p total_purchases", "r total_revenue", "1L unique_users").write.parquet(
        f"{folder}/metrics_history.parquet")
    spark.createDataFrame(LANDED, RAW).selectExpr(
        "event_time", "'view' event_type", "1L product_id", "2L category_id",
        "cast(null as string) category_code", "brand", "1.0D price", "user_id", "'s' user_session",
        "source_file").write.parquet(f"{folder}/shop_events.parquet")
    return folder


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_sessions(spark, root):
    assert rows(silver_reports.session_summary(spark, root), "user_session", "user_id", "duration_seconds",
                "events", "views", "carts", "purchases", "revenue") == [
        ("a", 1, 1830, 4, 1, 2, 1, 5.1), ("b", 2, 0, 1, 0, 0, 0, 0.0),
        ("c", 2, 0, 1, 0, 0, 1, 2.0), ("d", 1, 3600, 2, 0, 0, 1, 0.0)]
    assert rows(silver_reports.session_funnel(spark, root)) == [
        (1, "view", 0, 0.0), (2, "cart", 0, 0.0), (3, "purchase", 3, 0.75), (4, "other", 1, 0.25)]


def test_users(spark, root):
    assert rows(silver_reports.user_funnel(spark, root)) == [
        (1, "view", 2, 100.0), (2, "cart", 1, 50.0), (3, "purchase", 3, 150.0)]
    assert rows(silver_reports.daily_active_users(spark, root)) == [
        (day("2024-01-01"), 1, 0, 1), (day("2024-01-02"), 1, 1, 1), (day("2024-01-03"), 1, 0, 1),
        (day("2024-01-09"), 2, 1, 1), (day("2024-01-16"), 2, 1, 1)]


def test_cohorts(spark, root):
    first, second = day("2024-01-01"), day("2024-01-08")
    assert rows(silver_reports.cohort_retention(spark, root)) == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 2, 2, 1, 0.5),
        (second, 0, 1, 1, 1.0), (second, 1, 1, 1, 1.0)]
    assert rows(silver_reports.cohort_revenue(spark, root)) == [
        (first, 0, 2, 5.1, 5.1, 2.55), (first, 1, 2, 2.0, 7.1, 3.55), (first, 2, 2, 0.0, 7.1, 3.55),
        (second, 0, 1, 0.0, 0.0, 0.0), (second, 1, 1, 0.0, 0.0, 0.0)]


def test_buyers(spark, root):
    # A purchase without a price makes no buyer.
    assert rows(silver_reports.rfm_segments(spark, root)) == [
        (1, 15, 1, 5.1, 1, 1, 5, "115"), (2, 8, 1, 2.0, 5, 1, 1, "511")]


def test_gold_against_silver(spark, root):
    assert rows(silver_reports.gold_reconciliation(spark, root)) == [
        (day("2024-01-01"), 1, 0, 0, 1, 0, 0, "match"), (day("2024-01-02"), 0, 2, 1, 0, 1, 1, "mismatch"),
        (day("2024-01-03"), 0, 0, 0, 0, 0, 0, "missing_in_gold"),
        (day("2024-01-05"), 0, 0, 0, 4, 0, 1, "missing_in_silver"),
        (day("2024-01-09"), 1, 0, 1, 0, 0, 0, "missing_in_gold"),
        (day("2024-01-16"), 0, 0, 1, 0, 0, 0, "missing_in_gold")]


def test_brands_of_equal_revenue_rank_by_name(spark, root):
    ranked = gold_reports.brand_revenue_ranking(spark, root).orderBy("rank").collect()
    assert [(r["rank"], r["brand"], r["revenue"]) for r in ranked] == [(1, "x", 5.1), (2, "y", 5.1), (3, None, None)]


def test_landed_rows(spark, root):
    assert rows(raw_reports.late_arrivals(spark, root)) == [(day("2024-01-01"), 1, 2, day("2024-01-03"))]
    assert rows(jobs.quarantine_bad_rows(spark, root), "reason", "source_file") == [
        ("bad_time", "events-2024-03-01.csv"), ("bad_time", "events-2024-03-01.csv"),
        ("missing_time", "events-2024-01-02.csv"), ("missing_user", "events-2024-01-05.csv")]
    text = {r["column"]: tuple(r)[1:] for r in raw_reports.describe_categorical(spark, root).collect()}
    assert text["brand"] == (6, 4, "a", 2)
    assert text["category_code"] == (0, 0, None, None)
