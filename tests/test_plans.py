"""Physical plans: pruning, pushed filters, and no Python evaluation."""

from __future__ import annotations

import os

import pytest

from conftest import table_dir
from shoplake.plans import gold_reports, raw_reports, silver_reports
from shoplake.plans.layers import silver_day
from shoplake.operators.recommend import recommend_products
from shoplake.schema import EVENT_COLUMNS
from shoplake.sources.files import csv_scan

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_day_of_partitioned_silver_is_pruned_and_pushed(spark, scratch):
    path = os.path.join(scratch, "silver")
    src = spark.read.parquet(os.path.join(table_dir("sf0.001"), "silver_events.parquet"))
    src.write.partitionBy("event_date").parquet(path)
    text = plan(silver_day(spark.read.parquet(path), "2024-02-10"))
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "GreaterThanOrEqual(event_time" in text and "LessThan(event_time" in text


@pytest.mark.parametrize("report", [
    raw_reports.events_per_day, raw_reports.describe_categorical, raw_reports.funnel_rates,
    silver_reports.daily_funnel, silver_reports.session_summary, silver_reports.cohort_retention,
    silver_reports.daily_active_users, gold_reports.brand_revenue_ranking,
])
def test_reports_stay_in_the_jvm(spark, report):
    text = plan(report(spark, table_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark):
    text = plan(silver_reports.daily_funnel(spark, table_dir("sf0.001")))
    assert "ReadSchema: struct<event_time:timestamp,event_type:string>" in text


def test_top_products_is_a_single_top_k(spark):
    text = plan(gold_reports.top_products_by_revenue(spark, table_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_recommendation_top_n_is_limited_before_the_shuffle(spark):
    events = spark.read.parquet(os.path.join(table_dir("sf0.001"), "silver_events.parquet"))
    text = plan(recommend_products(events))
    assert "WindowGroupLimit" in text


def test_landed_csv_is_read_once_after_its_headers(spark, scratch):
    names = list(EVENT_COLUMNS)
    for i, order in enumerate((names, names, names[::-1])):
        with open(os.path.join(scratch, f"events-{i}.csv"), "w") as fh:
            fh.write(",".join(order) + "\n" + ",".join("1" for _ in order) + "\n")
    rows = csv_scan(spark, scratch)
    text = plan(rows)
    # One scan for each order of columns, over its own files, and nothing to join.
    assert text.count("FileScan csv") == 2 and "FileScan text" not in text and "Join" not in text
    assert rows.count() == 3


def test_summaries_read_the_persisted_analysis_frame(spark):
    folder = table_dir("sf0.001")
    frame = raw_reports.clean_for_analysis(spark, folder)
    try:
        for report in (raw_reports.funnel_rates, raw_reports.events_per_day, raw_reports.top_brands):
            text = plan(report(spark, folder))
            assert "InMemoryTableScan" in text
    finally:
        frame.unpersist()
    assert "InMemoryTableScan" not in plan(raw_reports.funnel_rates(spark, folder))
