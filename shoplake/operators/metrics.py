"""Gold product metrics: event counts, revenue and distinct users per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import money_sum, to_cents
from shoplake.schema import GOLD_KEYS


def type_count(event_type: str, col: str = "event_type") -> Column:
    """Rows whose type equals ``event_type`` exactly; 0 when there are none."""
    return F.count_if(F.col(col) == F.lit(event_type))


def event_type_counts(col: str = "event_type") -> list[Column]:
    """Views, carts and purchases as three long columns."""
    return [type_count("view", col).alias("total_views"),
            type_count("cart", col).alias("total_carts"),
            type_count("purchase", col).alias("total_purchases")]


def purchase_revenue(type_col: str = "event_type", price_col: str = "price") -> Column:
    """Exact sum of purchase prices.

    Other rows add 0 and purchases without a price add nothing, so the sum is
    NULL only when every row of the group is a purchase with no price.
    """
    value = F.when(F.col(type_col) == F.lit("purchase"), to_cents(price_col)) \
        .otherwise(F.lit(0).cast("decimal(20,2)"))
    return money_sum(value)


def product_metrics(events: DataFrame, by: Sequence[str | Column] = (),
                    keys: Sequence[str] = GOLD_KEYS, with_users: bool = True) -> DataFrame:
    """Group events by ``by`` + ``keys`` and compute the Gold metrics.

    NULL is a key value of its own.  Distinct users run as Spark's two-phase
    distinct aggregation: partial counts per (group, user) before the first
    shuffle, so a hot product does not ship its raw rows to one task.
    """
    aggs = event_type_counts() + [purchase_revenue().alias("total_revenue")]
    if with_users:
        aggs.append(F.count_distinct("user_id").alias("unique_users"))
    return events.groupBy(*by, *keys).agg(*aggs)
