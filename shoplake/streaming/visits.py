"""Visits built from the gaps between a user's events, while raw files stream in.

A visit stays open for as long as a late event may still join or extend it.
Closed visits are appended to a Parquet table; open ones live in the stream's
state, and :func:`current_visits` reads both.  The state holds one row per
open visit, so the watermark bounds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import to_cents
from shoplake.operators.cleaning import to_silver
from shoplake.operators.metrics import event_type_counts
from shoplake.session import prepare, prepare_streaming_state
from shoplake.streaming.ingest import landed_events

# What is kept of a visit, in the order of the aggregates below.
_KEPT = ["user_id", "visit", "visit_end", "events", "views", "carts", "purchases", "cents"]
_SCHEMA = ("user_id long, visit struct<start:timestamp,end:timestamp>, visit_end timestamp, events long, "
           "views long, carts long, purchases long, cents long")


def build_visits(silver: DataFrame, gap: str = "30 minutes", lateness: str = "5 days") -> DataFrame:
    """One row per user and visit; more than ``gap`` without an event ends a visit.

    Works on a batch and on a stream.  Money is summed in whole cents.
    """
    cents = F.when(F.col("event_type") == "purchase", (to_cents("price") * 100).cast("long"))
    return (silver.withWatermark("event_time", lateness)
            .groupBy("user_id", F.session_window("event_time", gap).alias("visit"))
            .agg(F.max("event_time"), F.count(F.lit(1)), *event_type_counts(), F.sum(cents)).toDF(*_KEPT))


def finished(visits: DataFrame) -> DataFrame:
    """Visits with their first event, last event and revenue."""
    return visits.select("user_id", F.col("visit.start").alias("visit_start"), "visit_end", "events", "views",
                         "carts", "purchases", (F.coalesce("cents", F.lit(0)) / 100).alias("revenue"))


def start_visits(spark: SparkSession, landing_dir: str, closed_dir: str, checkpoint_dir: str,
                 gap: str = "30 minutes", lateness: str = "5 days",
                 max_files_per_trigger: int | None = 1000, available_now: bool = True) -> StreamingQuery:
    """Start the landing -> visits stream; closed visits go to ``closed_dir``."""
    prepare(spark)
    prepare_streaming_state(spark)
    visits = build_visits(to_silver(landed_events(spark, landing_dir, max_files_per_trigger)), gap, lateness)
    writer = visits.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(closed_dir)


def current_visits(spark: SparkSession, closed_dir: str, checkpoint_dir: str) -> DataFrame:
    """All visits so far: closed ones from the table, open ones from the stream's state.

    Call it between runs.  After a failure, resume the stream first.
    """
    closed = spark.read.schema(_SCHEMA).parquet(closed_dir)
    state = spark.read.format("statestore").load(checkpoint_dir)
    # Several aggregates share a name in the state, so its fields are taken by position.
    open_ = state.select(F.col("value").cast(f"struct<{_SCHEMA}>").alias("visit")).select("visit.*")
    return finished(closed.unionByName(open_))
