"""The Gold layer: Parquet folders ``processing_date=YYYY-MM-DD`` under one root.

Writes replace single days.  Spark's static overwrite of a partitioned
root would delete every other day, and dynamic overwrite leaves a stale day
behind when the recomputed day has no rows; writing straight into the
day's folder avoids both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schema import GOLD_SCHEMA


def day_folder(root: str, day: str | dt.date) -> str:
    return f"{root.rstrip('/')}/processing_date={day}"


def write_gold_partition(gold_day: DataFrame, root: str, day: str | dt.date) -> str:
    """Replace the folder of one day with ``gold_day`` (without processing_date).

    An empty ``gold_day`` still clears the day.  Rerunning gives the same
    folder, so a failed run can simply be repeated.
    """
    path = day_folder(root, day)
    data = gold_day.drop("processing_date") if "processing_date" in gold_day.columns else gold_day
    data.write.mode("overwrite").parquet(path)
    return path


def write_gold_days(gold: DataFrame, root: str) -> None:
    """Write Gold rows of several days, replacing exactly the days present.

    Dynamic partition overwrite rewrites the days found in ``gold`` and
    leaves every other day's files untouched.  The rebalance hint lets
    adaptive execution shape the write tasks per day (splitting large days,
    merging small ones) instead of every aggregation task writing a small
    file into every day.
    """
    (gold.hint("rebalance", "processing_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("processing_date")
     .parquet(root))


def read_gold(spark: SparkSession, root: str, start: str | dt.date | None = None,
              end: str | dt.date | None = None) -> DataFrame:
    """Gold rows with ``start <= processing_date <= end`` (inclusive).

    The date is recovered from the folder names and typed as a date; the
    range filter prunes partitions, so only folders in the range are read.
    """
    gold = spark.read.schema(GOLD_SCHEMA).parquet(root)
    if start is not None:
        gold = gold.where(F.col("processing_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        gold = gold.where(F.col("processing_date") <= F.lit(str(end)).cast("date"))
    return gold
