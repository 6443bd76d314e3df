"""What events tell about products: current attributes and price changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import utc_date
from shoplake.operators.metrics import type_count

CATALOG_COLUMNS = ["category_id", "category_code", "brand", "price"]


def latest_value(col: str, time_col: str = "event_time") -> Column:
    """Aggregate: the latest non-NULL value of ``col``; of several at that time, the smallest."""
    newest_first = F.struct((-F.unix_micros(time_col)).alias("age"), F.col(col).alias("value"))
    return F.min(F.when(F.col(col).isNotNull(), newest_first))["value"]


def product_catalog(events: DataFrame) -> DataFrame:
    """One current record per product: its latest attributes, first and last event.

    Each attribute is found on its own, so a product whose last events lack a
    brand keeps the brand it had before.  All of them come from one
    aggregation that shrinks to a row per product in each task first, so a
    hot product costs no more than others.  Repeated rows change nothing.
    """
    return events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        *[latest_value(c).alias(c) for c in CATALOG_COLUMNS],
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def _runs(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the runs of equal prices within ``keys``, from 1 in the given order."""
    place = Window.partitionBy(*keys).orderBy(*order)
    begins = ~F.col("price").eqNullSafe(F.lag("price").over(place))
    return rows.withColumn("_begins", begins.cast("int")).withColumn(
        name, F.sum("_begins").over(place).cast("int")).drop("_begins")


def price_history(events: DataFrame) -> DataFrame:
    """One row per product and period of equal prices, with the change to the period before.

    A product's rows are ordered by time, then price; a price that comes back
    opens a new period.  Runs are found within each day first and then joined
    across days.  So a best-selling product's events are spread over one task
    per day, and only its few runs of each day meet in one place.
    """
    priced = events.where(F.col("product_id").isNotNull() & F.col("price").isNotNull()).select(
        "product_id", utc_date("event_time").alias("day"), "event_time", "price", "event_type")
    first, last = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    daily = (_runs(priced, ["product_id", "day"], ["event_time", "price"], "run")
             .groupBy("product_id", "day", "run").agg(
                 F.first("price").alias("price"), F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen"), type_count("view").alias("views"),
                 type_count("purchase").alias("purchases")))
    periods = (_runs(daily, ["product_id"], ["day", "run"], "period")
               .groupBy("product_id", "period").agg(
                   F.first("price").alias("price"), first, last, F.sum("views").alias("views"),
                   F.sum("purchases").alias("purchases")))
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("period"))
    change = F.try_divide(F.lit(100.0) * (F.col("price") - F.col("previous_price")), F.col("previous_price"))
    return periods.withColumn("previous_price", before).select(
        "product_id", "period", "price", "first_seen", "last_seen", "previous_price",
        change.alias("change_pct"), "views", "purchases")
