"""How the chance that a viewed product is bought moves with its price.

Per product, every price at which it was viewed is a price point with
views v and purchases p (purchases made at that price).  Conversion c = p/v
is regressed on price x by least squares weighted by views:

    slope = sum v (x - mean x)(c - mean c) / sum v (x - mean x)^2

and the elasticity at the means is slope * mean x / mean c.  All terms are
sums per product, so the work is two groupings combined per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_response(events: DataFrame, min_price_points: int = 2) -> DataFrame:
    """Per product: price points, views, purchases, means, slope and elasticity.

    Only products viewed at ``min_price_points`` or more distinct prices
    are reported; slope and elasticity are NULL when prices do not vary or
    nothing was bought.
    """
    points = (events.where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("product_id", "price")
              .agg(F.count_if(F.col("event_type") == F.lit("view")).alias("v"),
                   F.count_if(F.col("event_type") == F.lit("purchase")).alias("p"))
              .where(F.col("v") > 0))
    sums = points.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("price_points"),
        F.sum("v").alias("views"), F.sum("p").alias("purchases"),
        F.sum(F.col("v") * F.col("price")).alias("svx"),
        F.sum(F.col("v") * F.col("price") * F.col("price")).alias("svxx"),
        F.sum(F.col("p") * F.col("price")).alias("spx"))
    w = F.col("views").cast("double")
    mean_x = F.col("svx") / w
    mean_c = F.col("purchases") / w
    sxx = F.col("svxx") - w * mean_x * mean_x
    sxc = F.col("spx") - w * mean_x * mean_c
    slope = F.when(sxx > F.lit(1e-9) * F.col("svxx"), sxc / sxx)
    elasticity = F.when(mean_c > 0, slope * mean_x / mean_c)
    return (sums.where(F.col("price_points") >= min_price_points)
            .select("product_id", "price_points", "views", "purchases",
                    mean_x.alias("mean_price"), mean_c.alias("conversion"),
                    slope.alias("slope"), elasticity.alias("elasticity")))
