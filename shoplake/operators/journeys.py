"""The way of each user to a purchase: ordered funnel and last view before it.

Both look back over the events of one user and product, sorted by time once;
nothing joins events with events.  The groups are small, since even a
best-selling product is split among its users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import percent

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def _timed(events: DataFrame, *stages: str) -> DataFrame:
    return events.where(F.col("event_type").isin(*stages)).withColumn("at", F.unix_micros("event_time"))


def _latest_before(value: Column) -> Column:
    """The largest ``value`` among rows of the same user and product at an earlier time."""
    earlier = (Window.partitionBy("user_id", "product_id").orderBy("at")
               .rangeBetween(Window.unboundedPreceding, -1))
    return F.max(value).over(earlier)


def ordered_funnel(events: DataFrame, days: int = 7) -> DataFrame:
    """Users per product who viewed it, then carted it and then bought it, in this order.

    Carting and buying count up to ``days`` days after the view that started
    the sequence; other events in between don't matter.  It is enough to
    follow the latest view before each cart row, and the latest of these
    views before each purchase: an earlier one would be over sooner.
    """
    limit = days * DAY_MICROS
    kind, known = F.col("event_type"), F.col("product_id").isNotNull()
    rows = _timed(events.where(known), "view", "cart", "purchase")
    rows = rows.withColumn("viewed", _latest_before(F.when(kind == "view", F.col("at"))))
    rows = rows.withColumn("carted", _latest_before(F.when(kind == "cart", F.col("viewed"))))

    def reached(stage: str, since: str) -> Column:
        return F.coalesce(F.max((kind == stage) & (F.col("at") - F.col(since) <= limit)), F.lit(False))

    users = rows.groupBy("user_id", "product_id").agg(
        F.max(kind == "view").alias("viewer"), reached("cart", "viewed").alias("carter"),
        reached("purchase", "carted").alias("buyer"))
    counts = users.groupBy("product_id").agg(
        F.max("viewer").alias("seen"),
        *[F.count(F.when(F.col(c), F.col("user_id"))).alias(c + "s") for c in ("viewer", "carter", "buyer")])
    return counts.where("seen").select(
        "product_id", "viewers", "carters", "buyers", percent("carters", "viewers").alias("view_to_cart"),
        percent("buyers", "carters").alias("cart_to_purchase"),
        percent("buyers", "viewers").alias("view_to_purchase"))


def purchase_attribution(events: DataFrame) -> DataFrame:
    """Every purchase with the user's last earlier view of the product: when, and at what price.

    Of several views at that time the lowest known price counts.  A purchase
    without a product, or without an earlier view, keeps NULLs.
    """
    view = F.when((F.col("event_type") == "view") & F.col("product_id").isNotNull(),
                  F.struct("at", (-F.col("price")).alias("price"), "event_time"))
    rows = _timed(events, "view", "purchase").withColumn("view", _latest_before(view))
    return rows.where(F.col("event_type") == "purchase").select(
        "user_id", "product_id", F.col("event_time").alias("purchased_at"), "price",
        F.col("view.event_time").alias("viewed_at"), (-F.col("view.price")).alias("viewed_price"),
        F.floor((F.col("at") - F.col("view.at")) / 1_000_000).alias("delay_seconds"))
