"""Totals at every depth of the category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import to_cents
from shoplake.operators.metrics import type_count


def category_tree_totals(events: DataFrame) -> DataFrame:
    """Events, purchases, revenue and users of every category path, and of all events (path NULL).

    A code like ``kitchen.kettle`` counts for itself and for every path it
    begins with.  Events shrink to one row per code and user before they are
    repeated for the paths above them, so depth multiplies few rows.
    """
    price = F.when(F.col("event_type") == "purchase", to_cents("price"))
    users = events.groupBy("category_code", "user_id").agg(
        F.count(F.lit(1)).alias("events"), type_count("purchase").alias("purchases"),
        F.sum(price).alias("revenue"))
    names = F.split("category_code", r"\.")
    node = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.struct(
        F.array_join(F.slice(names, 1, i), ".").alias("path"), i.alias("level")))
    top = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit(0).alias("level")))
    nodes = users.withColumn("node", F.explode(
        F.when(F.col("category_code").isNull(), top).otherwise(F.concat(top, node))))
    own = F.when(F.col("node.path").eqNullSafe(F.col("category_code")), F.col("events")).otherwise(0)
    per_user = nodes.groupBy("node", "user_id").agg(
        F.sum("events").alias("events"), F.sum(own).alias("own_events"),
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    return per_user.groupBy("node").agg(
        F.sum("events").alias("events"), F.sum("own_events").alias("own_events"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.count("user_id").alias("unique_users")).select(
        "node.path", "node.level", "events", "own_events", "purchases", "revenue", "unique_users")
