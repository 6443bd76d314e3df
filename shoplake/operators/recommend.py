"""Product suggestions per user from views, carts and purchases.

Each event is implicit feedback with a weight by type.  A product belongs
to the main category in which it has most weight.  A user's affinity to a
category is their share of weight in it; a product's standing in its
category is its share of the category's weight.  A user is offered the
products with the largest product of the two shares, leaving out what they
already bought.

No candidate is cut off.  Within a category all users see the same order of
products, so a user's best ``k`` come from its first ``k`` plus as many as
the user already bought there, and just those ranks are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import main_category
from shoplake.session import cut_lineage

# Weight of one event of each type as feedback.
EVENT_WEIGHTS = {"view": 1.0, "cart": 3.0, "purchase": 5.0}


def _weight(weights: dict[str, float]) -> F.Column:
    expr = None
    for event_type, w in weights.items():
        cond = F.col("event_type") == F.lit(event_type)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr


def recommend_products(events: DataFrame, k: int = 10,
                       weights: dict[str, float] | None = None) -> DataFrame:
    """Top ``k`` suggested products per user: (user_id, product_id, score, rank)."""
    fb = (events.select("user_id", "product_id",
                        main_category("category_code").alias("main_category"),
                        _weight(weights or EVENT_WEIGHTS).alias("w"), "event_type")
          .where(F.col("w").isNotNull() & F.col("user_id").isNotNull()
                 & F.col("product_id").isNotNull() & F.col("main_category").isNotNull()))

    # One pass over the events: weight and purchase flag per (user,
    # category, product), materialised for the branches below.
    upc = cut_lineage(fb.groupBy("user_id", "main_category", "product_id").agg(
        F.sum("w").alias("w"),
        F.max(F.col("event_type") == F.lit("purchase")).alias("bought")))

    # max_by on (weight, category) gives each product one category.
    products = (upc.groupBy("product_id", "main_category").agg(F.sum("w").alias("w"))
                .groupBy("product_id").agg(
                    F.max_by("main_category", F.struct("w", "main_category")).alias("main_category"),
                    F.sum("w").alias("pw")))
    by_category = Window.partitionBy("main_category")
    ranked = products.select(
        "main_category", "product_id", (F.col("pw") / F.sum("pw").over(by_category)).alias("standing"),
        F.row_number().over(by_category.orderBy(F.desc("pw"), F.asc("product_id"))).alias("place"))

    bought = upc.where(F.col("bought")).select("user_id", "product_id").distinct()
    interest = (upc.groupBy("user_id", "product_id").agg(F.sum("w").alias("w"), F.max("bought").alias("b"))
                .join(products.select("product_id", "main_category"), "product_id")
                .groupBy("user_id", "main_category")
                .agg(F.sum("w").alias("uw"), F.count_if("b").alias("n_bought")))
    by_user = Window.partitionBy("user_id")
    places = (interest.withColumn("affinity", F.col("uw") / F.sum("uw").over(by_user))
              .select("user_id", "main_category", "affinity", F.explode(F.sequence(
                  F.lit(1), (F.lit(k) + F.col("n_bought")).cast("int"))).alias("place")))
    scored = (places.join(ranked, ["main_category", "place"])
              .join(bought, ["user_id", "product_id"], "left_anti")
              .select("user_id", "product_id", (F.col("affinity") * F.col("standing")).alias("score")))
    best = by_user.orderBy(F.desc("score"), F.asc("product_id"))
    return scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
