"""Counts, shares, rankings and event funnels.

Grouping keys are compared exactly: case, spaces and accents matter.
Rankings run over already-grouped labels (event types, brands,
categories), whose number does not grow with the event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import percent
from shoplake.operators.metrics import type_count
from shoplake.schema import FUNNEL_STAGES


def _rank(order: Sequence[Column]) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def value_counts(df: DataFrame, col: str, drop_null: bool = True) -> DataFrame:
    """Rows per value of ``col`` (``n``); NULL left out unless ``drop_null`` is off."""
    src = df.where(F.col(col).isNotNull()) if drop_null else df
    return src.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def value_frequency(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-NULL value, ranked by count descending, ties by value."""
    counts = value_counts(df, col)
    return counts.withColumn("rank", _rank([F.desc("n"), F.asc(col)]))


def value_share(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value's fraction of all rows with a non-NULL value."""
    counts = value_counts(df, col)
    return counts.select(col, (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def top_k(df: DataFrame, col: str, k: int = 15, exclude: str | None = None) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their counts and rank.

    ``exclude`` drops one placeholder value first.  Ties are cut by value
    in code-point order.  Spark plans the sort and limit as a single
    top-k (``TakeOrderedAndProject``), so only k rows per task move.
    """
    src = df.where(F.col(col) != F.lit(exclude)) if exclude is not None else df
    top = value_counts(src, col).orderBy(F.desc("n"), F.asc(col)).limit(k)
    return top.withColumn("rank", _rank([F.desc("n"), F.asc(col)]))


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows per combination of ``keys`` (``n``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def funnel_counts(df: DataFrame, stages: Sequence[str] = FUNNEL_STAGES,
                  col: str = "event_type") -> DataFrame:
    """Events per funnel stage in stage order: (step, stage, n), zeros included."""
    counts = df.agg(*[type_count(s, col).alias(f"s{i}") for i, s in enumerate(stages)])
    entries = [F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("stage"),
                        F.col(f"s{i}").alias("n")) for i, s in enumerate(stages)]
    return counts.select(F.inline(F.array(*entries)))


def funnel_columns(col: str = "event_type") -> list[Column]:
    """Aggregates for views, carts and purchases (exact type names)."""
    return [type_count("view", col).alias("views"),
            type_count("cart", col).alias("carts"),
            type_count("purchase", col).alias("purchases")]


def with_funnel_rates(df: DataFrame) -> DataFrame:
    """Add the three conversion rates in percent; NULL on a zero denominator.

    Rates are ratios of event counts, so they can exceed 100.
    """
    return df.withColumns({
        "view_to_cart": percent("carts", "views"),
        "cart_to_purchase": percent("purchases", "carts"),
        "view_to_purchase": percent("purchases", "views"),
    })


def funnel_rates(df: DataFrame, col: str = "event_type") -> DataFrame:
    """One row with the three event-funnel rates."""
    return with_funnel_rates(df.agg(*funnel_columns(col))).select(
        "view_to_cart", "cart_to_purchase", "view_to_purchase")


def funnel_by(df: DataFrame, *keys: str | Column, col: str = "event_type") -> DataFrame:
    """Funnel counts and rates per group of ``keys``."""
    return with_funnel_rates(df.groupBy(*keys).agg(*funnel_columns(col)))
