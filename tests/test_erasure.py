"""Erasing users: which days are rewritten, and what they hold afterwards."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import multiset
from test_jobs import _files, silver

from shoplake.plans import layers
from shoplake.plans.erasure import erase_users
from shoplake.sources.gold import read_gold
from shoplake.sources.sinks import parquet_sink

FIRST, SECOND = dt.date(2024, 2, 1), dt.date(2024, 2, 2)


@pytest.fixture
def lake(spark, scratch):
    """Silver by day with a repeated row, and its Gold."""
    path, gold = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    parquet_sink(silver(spark).unionAll(silver(spark).where("user_id = 101")), path, partition_by="event_date")
    layers.gold_backfill(spark, spark.read.parquet(path), gold)
    return path, gold


def users(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "user_id long")


def test_only_days_with_such_events_are_rewritten(spark, lake):
    path, gold = lake
    kept = spark.read.parquet(path).where("user_id <> 100").collect()
    other = [_files(f"{path}/event_date={SECOND}"), _files(f"{gold}/processing_date={SECOND}")]
    report = erase_users(spark, path, gold, users(spark, 100, 100, 999, None))
    assert [tuple(r) for r in report.collect()] == [(FIRST, 2)]
    assert other == [_files(f"{path}/event_date={SECOND}"), _files(f"{gold}/processing_date={SECOND}")]
    left = spark.read.parquet(path)
    assert multiset(left.collect()) == multiset(kept) and len(kept) == 3
    assert [tuple(r) for r in read_gold(spark, gold, FIRST, FIRST).collect()] == [
        (1, 5, None, 0, 0, 2, 25.0, 1, FIRST)]
    before = _files(path), _files(gold)
    assert erase_users(spark, path, gold, users(spark, 100)).isEmpty()
    assert before == (_files(path), _files(gold))


def test_a_day_can_lose_all_its_events(spark, lake):
    path, gold = lake
    erase_users(spark, path, gold, users(spark, 102))
    assert {r["event_date"] for r in spark.read.parquet(path).collect()} == {FIRST}
    assert {r["processing_date"] for r in read_gold(spark, gold).collect()} == {FIRST}


def test_a_run_that_failed_before_silver_was_written_can_be_repeated(spark, lake, monkeypatch):
    path, gold = lake
    with monkeypatch.context() as patch:
        patch.setattr("shoplake.plans.erasure.write_gold_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_users(spark, path, gold, users(spark, 100))
    assert not erase_users(spark, path, gold, users(spark, 100)).isEmpty()
    right = layers.gold_backfill(spark, spark.read.parquet(path), gold + "-again").collect()
    assert multiset(read_gold(spark, gold).collect()) == multiset(right)
