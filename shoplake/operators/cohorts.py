"""Weekly first-seen cohorts: retention and cumulative revenue per user.

Weeks start on Monday (UTC).  A user's events are first reduced to the
distinct weeks in which they were active, so a heavy user costs one row
per active week, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import to_cents, week_start
from shoplake.session import cut_lineage


def _offset(week: str, cohort: str) -> F.Column:
    return (F.datediff(F.col(week), F.col(cohort)) / 7).cast("int")


def cohort_retention(events: DataFrame) -> DataFrame:
    """Active users per cohort week and week offset, with the retention rate."""
    active = (events.where(F.col("user_id").isNotNull())
              .select("user_id", week_start("event_time").alias("week")).distinct())
    by_user = Window.partitionBy("user_id")
    with_cohort = active.withColumn("cohort_week", F.min("week").over(by_user))
    counts = (with_cohort.groupBy("cohort_week", _offset("week", "cohort_week").alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))) \
        .over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_week", "week_offset", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def cohort_revenue(events: DataFrame) -> DataFrame:
    """Weekly and cumulative purchase revenue per cohort, and per cohort user.

    Every cohort gets every week offset up to the last week of the data,
    with 0 revenue where nothing was bought.  The events are read once, into
    one row per (user, active week) with that week's purchase revenue; the
    cohorts, their sizes, the last week and the weekly sums all come from
    that table.
    """
    purchase = F.col("event_type") == F.lit("purchase")
    user_weeks = cut_lineage(
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", week_start("event_time").alias("week"))
        .agg(F.coalesce(F.sum(F.when(purchase, to_cents("price"))),
                        F.lit(0).cast("decimal(30,2)")).alias("revenue")))
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    last_week = user_weeks.agg(F.max("week").alias("w")).first()["w"]
    sizes = (with_cohort.where(F.col("week") == F.col("cohort_week"))
             .groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size")))
    weekly = (with_cohort
              .groupBy("cohort_week", _offset("week", "cohort_week").alias("week_offset"))
              .agg(F.sum("revenue").alias("revenue")))
    grid = sizes.select("cohort_week", "cohort_size", F.explode(F.sequence(
        F.lit(0), (F.datediff(F.lit(last_week), F.col("cohort_week")) / 7).cast("int")))
        .alias("week_offset"))
    full = (grid.join(weekly, ["cohort_week", "week_offset"], "left")
            .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(30,2)"))))
    running = Window.partitionBy("cohort_week").orderBy("week_offset") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum("revenue").over(running)
    return full.select(
        "cohort_week", F.col("week_offset").cast("int").alias("week_offset"), "cohort_size",
        F.col("revenue").cast("double").alias("revenue"),
        cumulative.cast("double").alias("cumulative_revenue"),
        (cumulative.cast("double") / F.col("cohort_size")).alias("revenue_per_user"))
