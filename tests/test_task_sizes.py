"""Work stays spread over tasks whose size does not grow with the data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import multiset

from shoplake.operators.cleaning import analysis_frame, drop_duplicates
from shoplake.operators.profiling import duplicate_count
from shoplake.schema import EVENT_COLUMNS
from shoplake.session import TASK_SETTINGS, prepare
from shoplake.sources.files import csv_scan_limited, limited


def made_up_events(spark, rows=2000, distinct=500):
    """Made-up events for the test, each with copies, in four partitions."""
    i = F.col("id") % distinct
    return spark.range(0, rows, 1, 4).select(
        F.lit("2024-03-01 10:00:00 UTC").alias("event_time"), F.lit("view").alias("event_type"),
        i.alias("product_id"), i.alias("category_id"), F.lit("a.b").alias("category_code"),
        F.lit("acme").alias("brand"), F.lit(1.5).alias("price"), i.alias("user_id"),
        F.concat(F.lit("s"), i).alias("user_session"))


def per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_distinct_events_spread_beyond_the_shuffle_partitions_of_the_session(spark):
    session = spark.newSession()
    for key, value in {"spark.sql.shuffle.partitions": "1",
                       "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                       "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}.items():
        session.conf.set(key, value)
    prepare(session)
    sizes = per_task(analysis_frame(made_up_events(session)))
    assert sum(sizes) == 500 and max(sizes) < 250


def below_first_shuffle(df):
    """The steps of the plan that run in the tasks reading the input."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.rindex("Exchange"):]


def test_events_are_not_grouped_before_the_shuffle(spark):
    assert "Aggregate" not in below_first_shuffle(analysis_frame(made_up_events(spark)))


def test_duplicates_are_not_counted_before_the_shuffle(spark):
    counted = duplicate_count(made_up_events(spark))
    assert "Aggregate" not in below_first_shuffle(counted)
    assert tuple(counted.first()) == (2000, 1500)


def test_equal_rows_of_any_type_are_copies(spark):
    rows = [(None, 0.0), (None, -0.0), ("a", float("nan")), ("a", float("nan")), ("a", None), ("b.c", 1.0)]
    df = spark.createDataFrame(rows, "code string, price double").repartition(6)
    assert drop_duplicates(df).count() == 4
    assert drop_duplicates(df, ["price"]).count() == 4
    assert tuple(duplicate_count(df).first()) == (6, 2)


def test_task_sizes_of_a_session_are_kept(spark):
    session = spark.newSession()
    name = "spark.sql.files.maxPartitionBytes"
    session.conf.set(name, "5m")
    prepare(session)
    assert session.conf.get(name) == "5m"
    other = prepare(spark.newSession())
    assert {k: other.conf.get(k) for k in TASK_SETTINGS} == TASK_SETTINGS


def test_limited_rows_come_from_every_task(spark, scratch):
    path = os.path.join(scratch, "events.parquet")
    made_up_events(spark).write.parquet(path)
    found = csv_scan_limited(spark, path, 701)
    assert found.columns == EVENT_COLUMNS
    sizes = per_task(found)
    assert sum(sizes) == 701 and max(sizes) < 350
    assert not multiset(found.collect()) - multiset(made_up_events(spark).collect())


def test_limits_of_copies_and_none(spark):
    copies = made_up_events(spark, distinct=1)
    assert [limited(copies, n).count() for n in (0, 1, 1999, 2000, 3000)] == [0, 1, 1999, 2000, 2000]
