"""Streaming jobs over landed files written by the test."""

from __future__ import annotations

import os

import pytest

from conftest import multiset
from shoplake.plans import layers
from shoplake.schema import EVENT_COLUMNS
from shoplake.sources import landing
from shoplake.sources.gold import read_gold
from shoplake.sources.serving import ServingTarget, scan_serving
from shoplake.streaming import gold, landing_stream, visits

HEADER = ",".join(EVENT_COLUMNS)
# Made-up landed files; the third holds a row two days late and a bad time.
FILES = {
    "events-2024-03-01-0.csv": [
        "2024-03-01 10:00:00 UTC,view,1,5,a.b,acme,1.50,7,s1",
        "2024-03-01 10:00:00 UTC,view,1,5,a.b,acme,1.50,7,s1",
        "2024-03-01 10:30:00,purchase,1,5,a.b,,1.50,7,s1"],
    "events-2024-03-02-0.csv": [
        "2024-03-02 11:00:00+01:00,cart,2,6,c,\"x, y\",2.25,8,s2",
        "2024-03-02 11:05:00 UTC,purchase,2,6,c,\"x, y\",,,s2"],
    "events-2024-03-03-0.csv": [
        "2024-03-01 10:45:00 UTC,view,1,5,a.b,acme,1.50,9,s3",
        "N/A,view,1,5,a.b,acme,1.50,9,s3"],
}


def land(folder, names, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write(header + "\n" + "\n".join(FILES[name]) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def test_landing_stream_equals_batch_parse(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    out, bad, ckpt = (os.path.join(scratch, d) for d in ("events", "bad", "ckpt"))
    land(landing_dir, sorted(FILES))
    for _ in range(2):
        run(landing_stream.start_landing_ingest(spark, landing_dir, out, bad, ckpt,
                                                max_files_per_trigger=1))
    streamed = landing_stream.read_batches(spark, out)
    rows = []
    for name in sorted(FILES):
        for i, line in enumerate([HEADER] + FILES[name]):
            rows.append((f"landing/{name}", i, line))
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    batch, _ = landing.bind_lines(lines)
    assert multiset(streamed.select(batch.columns).collect()) == multiset(batch.collect())


def test_visits_span_files_and_restarts(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "visits"), os.path.join(scratch, "ckpt")
    for name in sorted(FILES):
        land(landing_dir, [name])
        run(visits.start_visits(spark, landing_dir, out, ckpt))
    batch_dir = os.path.join(scratch, "batch")
    layers.bronze_to_silver(spark, landing_dir, batch_dir)
    batch = visits.finished(visits.build_visits(spark.read.parquet(batch_dir)))
    got = visits.current_visits(spark, out, ckpt)
    assert multiset(got.collect()) == multiset(batch.collect())
    assert sorted((r["user_id"], str(r["visit_start"]), str(r["visit_end"]), r["events"], r["purchases"], r["revenue"])
                  for r in got.collect()) == [
        # Exactly half an hour between two events doesn't end a visit.
        (7, "2024-03-01 10:00:00", "2024-03-01 10:30:00", 3, 1, 1.5),
        (8, "2024-03-02 10:00:00", "2024-03-02 10:00:00", 1, 0, 0.0),
        (9, "2024-03-01 10:45:00", "2024-03-01 10:45:00", 1, 0, 0.0)]


def test_gold_follows_landed_files(spark, scratch):
    landing_dir = os.path.join(scratch, "landing")
    silver, out, ckpt = (os.path.join(scratch, d) for d in ("silver", "gold", "ckpt"))
    target = ServingTarget(table="arrival_test", catalog_path=os.path.join(scratch, "serving"))

    def start():
        run(gold.start_gold_on_arrival(spark, landing_dir, silver, out, ckpt, target, max_files_per_trigger=1))

    land(landing_dir, sorted(FILES)[:2])
    start()
    assert {r["unique_users"] for r in scan_serving(spark, target).collect()} == {1}
    second = os.path.join(out, "processing_date=2024-03-02")
    before = {f: os.stat(os.path.join(second, f)).st_mtime_ns for f in os.listdir(second)}
    # The third file brings a late row of the first day only.
    land(landing_dir, sorted(FILES)[2:])
    start()
    start()
    assert before == {f: os.stat(os.path.join(second, f)).st_mtime_ns for f in os.listdir(second)}
    batch = layers.gold_backfill(spark, gold.read_silver(spark, silver), os.path.join(scratch, "again"))
    assert multiset(read_gold(spark, out).collect()) == multiset(batch.collect())
    assert sum(r["total_views"] for r in read_gold(spark, out, "2024-03-01", "2024-03-01").collect()) == 3


def test_silver_is_written_by_the_tasks_that_read_the_files(spark, scratch):
    landing_dir, silver, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "silver", "gold", "ckpt"))
    land(landing_dir, sorted(FILES))
    run(gold.start_gold_on_arrival(spark, landing_dir, silver, out, ckpt))
    # Two of the three files hold events of this day.
    day = os.path.join(silver, "event_date=2024-03-01", "batch_id=0")
    assert len([f for f in os.listdir(day) if f.endswith(".parquet")]) == 2
