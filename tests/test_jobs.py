"""Layer jobs: day replacement, backfills, restatement, audit, snapshot, serving."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import multiset

from shoplake.plans import gold_reports, layers
from shoplake.schema import GOLD_SCHEMA
from shoplake.sources.gold import read_gold
from shoplake.sources.serving import ServingTarget, export_serving, scan_serving

# Made-up Silver events for the test.
SILVER_ROWS = [
    ("2024-02-01 10:00:00", "view", 1, 5, "a.b", "acme", 10.0, 100, "s1"),
    ("2024-02-01 11:00:00", "purchase", 1, 5, "a.b", "acme", 10.0, 100, "s1"),
    ("2024-02-01 11:00:00", "purchase", 1, 5, "a.b", None, 12.5, 101, "s2"),
    ("2024-02-02 09:00:00", "cart", 2, 6, "c", "zeta", 3.0, 102, "s3"),
]


def silver(spark):
    df = spark.createDataFrame(SILVER_ROWS, "t string, event_type string, product_id long, "
                               "category_id long, category_code string, brand string, "
                               "price double, user_id long, user_session string")
    ts = F.to_timestamp("t")
    return df.select(ts.alias("event_time"), *df.columns[1:]).withColumn(
        "event_date", F.to_date("event_time"))


def test_second_day_leaves_the_first_intact(spark, scratch):
    path = os.path.join(scratch, "silver")
    silver(spark).write.partitionBy("event_date").parquet(path)
    gold = os.path.join(scratch, "gold")
    layers.silver_to_gold(spark, path, gold, "2024-02-01")
    before = read_gold(spark, gold, "2024-02-01", "2024-02-01").collect()
    layers.silver_to_gold(spark, path, gold, "2024-02-02")
    assert multiset(read_gold(spark, gold, "2024-02-01", "2024-02-01").collect()) == multiset(before)
    assert read_gold(spark, gold).count() == 3


def test_reading_a_day_prunes_partitions(spark, scratch):
    gold = os.path.join(scratch, "gold")
    layers.gold_backfill(spark, silver(spark), gold)
    plan = read_gold(spark, gold, "2024-02-02", "2024-02-02")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processing_date" in plan


def test_restating_a_day_without_events_clears_it(spark, scratch):
    gold = os.path.join(scratch, "gold")
    layers.gold_backfill(spark, silver(spark), gold)
    empty = silver(spark).where(F.lit(False))
    after = layers.restate_gold_day(spark, empty, gold, dt.date(2024, 2, 1)).collect()
    assert {r["processing_date"] for r in after} == {dt.date(2024, 2, 2)}
    again = layers.restate_gold_day(spark, empty, gold, dt.date(2024, 2, 1)).collect()
    assert multiset(again) == multiset(after)


def test_backfill_keeps_days_outside_its_input(spark, scratch):
    gold = os.path.join(scratch, "gold")
    layers.gold_backfill(spark, silver(spark), gold)
    only_second = silver(spark).where(F.col("event_date") == "2024-02-02")
    layers.gold_backfill(spark, only_second, gold)
    assert read_gold(spark, gold).select("processing_date").distinct().count() == 2


def test_audit_reports_a_missing_layer_and_goes_on(spark, scratch):
    path = os.path.join(scratch, "silver")
    silver(spark).write.parquet(path)
    rows = {r["layer"]: r for r in layers.layer_audit(
        spark, path, os.path.join(scratch, "nowhere")).collect()}
    assert rows["silver"]["status"] == "ok" and rows["silver"]["rows"] == 4
    assert rows["silver"]["schema"].startswith("event_time timestamp, event_type string")
    assert rows["gold"]["status"] == "unreadable" and rows["gold"]["rows"] is None


def test_audit_of_empty_gold_gives_only_its_count(spark, scratch):
    gold = os.path.join(scratch, "gold")
    spark.createDataFrame([], GOLD_SCHEMA).write.parquet(gold)
    row = [r for r in layers.layer_audit(spark, gold + "_missing", gold).collect()
           if r["layer"] == "gold"][0]
    assert (row["status"], row["rows"], row["schema"]) == ("ok", 0, None)


def test_snapshot_folder_carries_the_row_count(spark, scratch):
    frame = silver(spark)
    out = layers.analysis_snapshot(frame, scratch).first()
    assert out["rows"] == 4 and "4" in os.path.basename(out["path"])
    assert multiset(spark.read.parquet(out["path"]).collect()) == multiset(frame.collect())


def test_serving_export_replaces_the_table(spark, scratch):
    target = ServingTarget(table="serving_test", catalog_path=os.path.join(scratch, "serving"))
    gold = spark.createDataFrame(
        [(1, 5, None, 1, 0, 1, None, 1, dt.date(2024, 2, 1))], GOLD_SCHEMA)
    export_serving(gold, target)
    export_serving(gold, target)
    rows = scan_serving(spark, target).collect()
    assert len(rows) == 1 and rows[0]["brand"] is None and rows[0]["total_revenue"] is None
    assert "processing_date" not in scan_serving(spark, target).columns


def test_serving_settings_come_from_the_environment():
    target = ServingTarget.from_env(environ={
        "SHOPLAKE_SERVING_URL": "jdbc:postgresql://db:5432/shop",
        "SHOPLAKE_SERVING_USER": "reader"})
    assert target.url.endswith("/shop") and target.properties == {"user": "reader"}
    assert ServingTarget.from_env(environ={}).url is None


def test_gold_sql_binds_parameters(spark, scratch):
    gold = os.path.join(scratch, "tables")
    os.makedirs(gold)
    spark.createDataFrame([(1, 5, "a", 1, 0, 1, 9.5, 1, dt.date(2024, 2, 1)),
                           (2, 5, "b", 1, 0, 1, 3.0, 1, dt.date(2024, 2, 2))], GOLD_SCHEMA) \
        .write.parquet(os.path.join(gold, "metrics_history.parquet"))
    out = gold_reports.gold_sql(
        spark, gold, "SELECT product_id FROM daily_product_metrics WHERE processing_date = :d",
        {"d": dt.date(2024, 2, 2)})
    assert [r[0] for r in out.collect()] == [2]


def _files(folder):
    out = {}
    for dirpath, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(dirpath, name)
            out[os.path.relpath(path, folder)] = os.stat(path).st_mtime_ns
    return out


def test_restate_and_backfill_leave_other_days_files_untouched(spark, scratch):
    gold = os.path.join(scratch, "gold")
    layers.gold_backfill(spark, silver(spark), gold)
    other = os.path.join(gold, "processing_date=2024-02-02")
    before = _files(other)
    layers.restate_gold_day(spark, silver(spark), gold, dt.date(2024, 2, 1))
    assert _files(other) == before
    layers.gold_backfill(spark, silver(spark).where(F.col("event_date") == "2024-02-01"), gold)
    assert _files(other) == before


def test_silver_rewrite_replaces_every_day_even_under_dynamic_mode(spark, scratch):
    from shoplake.sources.sinks import parquet_sink
    path = os.path.join(scratch, "silver")
    parquet_sink(silver(spark), path, partition_by="event_date")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        parquet_sink(silver(spark).where(F.col("event_date") == "2024-02-02"), path,
                     partition_by="event_date")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    days = {r[0] for r in spark.read.parquet(path).select("event_date").distinct().collect()}
    assert days == {dt.date(2024, 2, 2)}
