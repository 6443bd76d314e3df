"""Products bought together in the same session.

Counting pairs needs every co-occurring pair of basket items, but not
every pair of a crawler-sized basket in one task:

* items bought in fewer than ``min_sessions`` baskets cannot be part of an
  output pair and are removed first (the Apriori property);
* each basket is cut into chunks of at most ``chunk_size`` items, and the
  pairs of a basket are produced block by block, one (chunk, chunk) block
  per join key.  A basket of s items becomes about (s / chunk_size)^2 / 2
  independent tasks' worth of work instead of one task doing all s^2 / 2.

The result is exact: every pair of distinct items of a basket meets in
exactly one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import cut_lineage


def basket_items(events: DataFrame) -> DataFrame:
    """Distinct (user_session, product_id) purchased; session and product present."""
    return (events.where((F.col("event_type") == F.lit("purchase"))
                         & F.col("user_session").isNotNull() & F.col("product_id").isNotNull())
            .select("user_session", "product_id").distinct())


def market_basket_pairs(events: DataFrame, min_sessions: int = 2,
                        chunk_size: int = 500) -> DataFrame:
    """Pairs product_a < product_b bought in at least ``min_sessions`` baskets.

    support = sessions / number of non-empty baskets; confidence_ab =
    sessions / baskets holding product_a, confidence_ba likewise for b.
    Rows without a product or session are not basket items.
    """
    # The purchased items are read by every branch below; they are a small
    # slice of the events, so they are materialised once.
    items = cut_lineage(basket_items(events))
    baskets = items.select("user_session").distinct().count()
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = support.where(F.col("baskets") >= min_sessions).select("product_id")
    cand = items.join(frequent, "product_id", "left_semi")

    sizes = cand.groupBy("user_session").agg(F.count(F.lit(1)).alias("size"))
    chunked = (cand.join(sizes.where(F.col("size") >= 2), "user_session")
               .withColumn("chunks", F.ceil(F.col("size") / F.lit(chunk_size)).cast("int"))
               .withColumn("chunk", F.pmod(F.xxhash64("product_id"), F.col("chunks")).cast("int")))
    # Left copy of item in chunk c joins blocks (c, d) for d >= c; right copy
    # of item in chunk d joins blocks (c, d) for c <= d.
    left = chunked.select("user_session", F.col("product_id").alias("x"),
                          F.col("chunk").alias("bi"),
                          F.explode(F.sequence(F.col("chunk"), F.col("chunks") - 1)).alias("bj"))
    right = chunked.select("user_session", F.col("product_id").alias("y"),
                           F.explode(F.sequence(F.lit(0), F.col("chunk"))).alias("bi"),
                           F.col("chunk").alias("bj"))
    pairs = (left.join(right, ["user_session", "bi", "bj"])
             .where((F.col("bi") < F.col("bj")) | (F.col("x") < F.col("y")))
             .select(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")))
    counted = (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
               .where(F.col("sessions") >= min_sessions))
    sup_a = support.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("na"))
    sup_b = support.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("nb"))
    return (counted.join(sup_a, "product_a").join(sup_b, "product_b")
            .select("product_a", "product_b", "sessions",
                    (F.col("sessions") / F.lit(float(baskets))).alias("support"),
                    (F.col("sessions") / F.col("na")).alias("confidence_ab"),
                    (F.col("sessions") / F.col("nb")).alias("confidence_ba")))
