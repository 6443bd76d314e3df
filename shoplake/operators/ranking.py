"""Row numbers over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import cut_lineage


def add_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with each row's place (from 1) in the given order.

    The rows are sorted by range, so each partition holds the rows after the
    one before it.  A row's place is its place in the partition plus the
    rows of all earlier partitions; only their counts, one row for each
    partition, are added up in one task.
    """
    rows = cut_lineage(df.orderBy(*order)).select(
        "*", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(counts), "part").select(
        *df.columns, (F.col("before") + F.col("place") + 1).cast("int").alias(name))
