"""A small landed CSV with the awkward cases, taken through every path.

The rows are made up for the test: repeated rows, a NULL and a literal
'unknown' brand, a purchase without price, a type outside the funnel, rows
without session, user or time, and a purchase one second before midnight.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplake.operators import exploration
from shoplake.operators.cleaning import analysis_frame
from shoplake.plans import layers
from shoplake.sources.files import csv_scan
from shoplake.sources.gold import read_gold

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
ROWS = """2020-04-01 00:00:00 UTC,view,1,2000000000000000001,electronics.phone,acme,100.10,10,s1
2020-04-01 00:00:00 UTC,view,1,2000000000000000001,electronics.phone,acme,100.10,10,s1
2020-04-01 12:00:00 UTC,cart,1,2000000000000000001,electronics.phone,acme,100.10,10,s1
2020-04-01 23:59:59 UTC,purchase,1,2000000000000000001,electronics.phone,acme,100.10,11,s2
2020-04-02 00:00:00 UTC,purchase,1,2000000000000000001,electronics.phone,acme,90.00,11,s2
2020-04-01 13:00:00 UTC,view,2,2000000000000000002,,,5.00,12,s3
2020-04-01 13:00:00 UTC,view,2,2000000000000000002,unknown,unknown,5.00,12,s3
2020-04-01 14:00:00 UTC,purchase,3,2000000000000000003,toys,zeta,,13,s4
2020-04-01 15:00:00 UTC,other,1,2000000000000000001,electronics.phone,acme,100.10,14,
2020-04-01 16:00:00 UTC,view,1,2000000000000000001,electronics.phone,acme,100.10,,s5
,view,1,2000000000000000001,electronics.phone,acme,100.10,15,s6"""


@pytest.fixture
def landed(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "events-2020-04-01.csv"), "w") as fh:
        fh.write(HEADER + "\n" + ROWS + "\n")
    with open(os.path.join(folder, "events-empty.csv"), "w") as fh:
        fh.write(HEADER + "\n")
    return folder


def test_silver_keeps_nine_rows(spark, landed, scratch):
    counts = layers.bronze_to_silver(spark, landed, os.path.join(scratch, "silver"))
    assert counts == {"rows_before": 11, "rows_after": 9}
    silver = spark.read.parquet(os.path.join(scratch, "silver"))
    assert silver.count() == 9
    assert sorted(r[0] for r in silver.select("event_date").distinct().collect()) == [
        dt.date(2020, 4, 1), dt.date(2020, 4, 2)]


def test_analysis_frame_has_eight_rows_and_the_funnel(spark, landed):
    frame = analysis_frame(csv_scan(spark, landed))
    assert frame.count() == 8
    funnel = [(r["stage"], r["n"]) for r in exploration.funnel_counts(frame).orderBy("step").collect()]
    assert funnel == [("view", 4), ("cart", 1), ("purchase", 3)]
    rates = exploration.funnel_rates(frame).first()
    assert (rates["view_to_cart"], rates["cart_to_purchase"], rates["view_to_purchase"]) == (
        25.0, 300.0, 75.0)


def test_gold_matches_the_expected_table(spark, landed, scratch):
    silver_dir, gold_dir = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    layers.bronze_to_silver(spark, landed, silver_dir)
    for day in ("2020-04-01", "2020-04-02"):
        layers.silver_to_gold(spark, silver_dir, gold_dir, day)
    gold = read_gold(spark, gold_dir).drop("category_id")
    got = {(str(r["processing_date"]), r["product_id"], r["brand"]):
           (r["total_views"], r["total_carts"], r["total_purchases"], r["total_revenue"],
            r["unique_users"]) for r in gold.collect()}
    assert got == {
        ("2020-04-01", 1, "acme"): (2, 1, 1, 100.10, 3),
        ("2020-04-01", 2, None): (1, 0, 0, 0.0, 1),
        ("2020-04-01", 2, "unknown"): (1, 0, 0, 0.0, 1),
        ("2020-04-01", 3, "zeta"): (0, 0, 1, None, 1),
        ("2020-04-02", 1, "acme"): (0, 0, 1, 90.0, 1),
    }


def test_csv_columns_bind_by_name(spark, scratch):
    folder = os.path.join(scratch, "reordered")
    os.makedirs(folder)
    with open(os.path.join(folder, "f.csv"), "w") as fh:
        fh.write("user_session,user_id,price,brand,category_code,category_id,product_id,"
                 "event_type,event_time\n")
        fh.write("s1,10,1.50,acme,a.b,2000000000000000001,7,view,2020-04-01 00:00:00 UTC\n")
    row = csv_scan(spark, folder).first()
    assert (row["product_id"], row["category_id"], row["price"], row["user_session"]) == (
        7, 2000000000000000001, 1.5, "s1")


def test_each_file_binds_by_its_own_header(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    # Made-up files that order their columns differently.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,"
                 "user_session\n2020-04-01 00:00:00 UTC,view,1,7,a.b,acme,1.5,10,s1\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("event_time,event_type,category_id,product_id,category_code,brand,user_id,price,"
                 "user_session\n2020-04-02 00:00:00 UTC,cart,7,1,a.b,acme,10,1.5,s2\n")
    for rows in (csv_scan(spark, folder), _silver(spark, folder, scratch)):
        assert sorted((r["product_id"], r["category_id"], r["price"], r["user_id"], r["user_session"])
                      for r in rows.collect()) == [(1, 7, 1.5, 10, "s1"), (1, 7, 1.5, 10, "s2")]
    gold = layers.run_for_date(spark, folder, os.path.join(scratch, "day_silver"),
                               os.path.join(scratch, "day_gold"), "2020-04-02").first()
    assert (gold["product_id"], gold["category_id"], gold["total_carts"], gold["unique_users"]) == (1, 7, 1, 1)


def _silver(spark, folder, scratch):
    layers.bronze_to_silver(spark, folder, os.path.join(scratch, "mixed_silver"))
    return spark.read.parquet(os.path.join(scratch, "mixed_silver"))


def test_missing_column_is_reported(spark, scratch):
    folder = os.path.join(scratch, "short")
    os.makedirs(folder)
    with open(os.path.join(folder, "f.csv"), "w") as fh:
        fh.write("event_time,event_type\n2020-04-01 00:00:00,view\n")
    with pytest.raises(ValueError, match="lack"):
        csv_scan(spark, folder)


def test_cleaning_is_idempotent(spark, landed, scratch):
    first, second = os.path.join(scratch, "s1"), os.path.join(scratch, "s2")
    layers.bronze_to_silver(spark, landed, first)
    silver = spark.read.parquet(first)
    again = silver.withColumn("event_time", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"))
    again.drop("event_date").write.parquet(os.path.join(scratch, "as_raw"))
    layers.bronze_to_silver(spark, os.path.join(scratch, "as_raw"), second, fmt="parquet")
    assert spark.read.parquet(second).count() == silver.count()


def test_limited_scan_names_a_missing_path(spark, scratch):
    from shoplake.sources.files import csv_scan_limited
    missing = os.path.join(scratch, "no-such-folder")
    with pytest.raises(FileNotFoundError, match="no-such-folder"):
        csv_scan_limited(spark, missing, 10)


def test_limited_scan_returns_at_most_n_input_rows(spark, landed):
    from shoplake.sources.files import csv_scan_limited
    rows = csv_scan_limited(spark, landed, 4).collect()
    assert len(rows) == 4 and len(rows[0]) == 9
