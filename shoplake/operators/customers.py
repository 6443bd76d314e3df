"""Profiles of shoppers, and recency, frequency and monetary (RFM) scores of buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import main_category, to_cents, utc_date
from shoplake.operators.metrics import type_count
from shoplake.operators.quantiles import exact_quantiles
from shoplake.session import cut_lineage

RFM_CUTS = [0.2, 0.4, 0.6, 0.8]


def rfm_segments(events: DataFrame) -> DataFrame:
    """Score every buyer 1-5 on recency, frequency and monetary value.

    Buyers are users with a purchase that has a price; only such rows
    count.  Cut points are the exact 0.2/0.4/0.6/0.8 quantiles of each
    measure over all buyers.  Frequency and monetary score 1 + the number
    of cut points below the value; recency scores 5 minus that number, so
    recent buyers score high.  The segment is the three digits r, f, m.
    The per-buyer table is materialised once; the quantile passes and the
    scoring read it instead of aggregating the events again.
    """
    day_zero = events.agg(F.date_add(F.max(F.to_date("event_time")), 1).alias("d")).first()["d"]
    buys = events.where((F.col("event_type") == F.lit("purchase")) & F.col("price").isNotNull()
                        & F.col("user_id").isNotNull())
    per_user = buys.groupBy("user_id").agg(
        F.max(F.to_date("event_time")).alias("last_day"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(to_cents("price")).cast("double").alias("monetary"))
    per_user = cut_lineage(per_user.select(
        "user_id",
        F.datediff(F.lit(day_zero), F.col("last_day")).cast("int").alias("recency_days"),
        "frequency", "monetary"))
    if day_zero is None:
        return per_user.select("*", *[F.lit(None).cast("int").alias(c)
                                      for c in ("r_score", "f_score", "m_score")],
                               F.lit(None).cast("string").alias("segment"))
    cuts = {}
    for row in exact_quantiles(per_user, ["recency_days", "frequency", "monetary"],
                               RFM_CUTS, reuse=False).collect():
        cuts.setdefault(row["column"], []).append(row["value"])

    def below(col: str):
        values = [v for v in cuts.get(col, []) if v is not None]
        if not values:
            return F.lit(0)
        return sum((F.col(col) > F.lit(v)).cast("int") for v in values)

    scored = per_user.select(
        "*",
        (F.lit(5) - below("recency_days")).cast("int").alias("r_score"),
        (F.lit(1) + below("frequency")).cast("int").alias("f_score"),
        (F.lit(1) + below("monetary")).cast("int").alias("m_score"))
    return scored.withColumn("segment", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"),
        F.col("m_score").cast("string")))


def customer_profiles(events: DataFrame) -> DataFrame:
    """One current profile per user: activity, spend and favourites.

    Every event is listed under its day, session, main category and brand.
    One aggregation counts what a user has of each, and a second one reads
    the profile from these counts: how many there are, and which is the
    commonest (ties: the first in code-point order).  So the events are read
    once, and a crawler-like user shrinks in each task before moving.
    """
    facts = {"day": utc_date("event_time").cast("string"), "session": F.col("user_session"),
             "category": main_category("category_code"), "brand": F.col("brand")}
    listed = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in facts.items()]))
    bought = F.col("event_type") == "purchase"
    counts = (events.select("user_id", "event_time", "event_type", "price", listed.alias("fact"))
              .where(F.col("fact.value").isNotNull())
              .groupBy("user_id", "fact.kind", "fact.value").agg(
                  F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"),
                  F.max("event_time").alias("last"), type_count("purchase").alias("purchases"),
                  F.sum(F.when(bought, to_cents("price"))).alias("spend"),
                  F.max(F.when(bought, F.col("event_time"))).alias("last_purchase")))

    def of(kind: str, value: F.Column) -> F.Column:
        return F.when(F.col("kind") == kind, value)

    def favourite(kind: str) -> F.Column:
        return F.min(of(kind, F.struct((-F.col("n")).alias("n"), "value")))["value"]

    buying_day = F.when((F.col("kind") == "day") & (F.col("purchases") > 0), F.col("value").cast("date"))
    between = F.try_divide(F.datediff(F.max(buying_day), F.min(buying_day)).cast("double"),
                           F.count(buying_day) - 1)
    return counts.groupBy("user_id").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.count(of("day", F.lit(1))).alias("active_days"), F.count(of("session", F.lit(1))).alias("sessions"),
        F.sum(of("day", F.col("purchases"))).alias("purchases"),
        F.coalesce(F.sum(of("day", F.col("spend"))).cast("double"), F.lit(0.0)).alias("spend"),
        F.max("last_purchase").alias("last_purchase"), between.alias("days_between_purchases"),
        favourite("category").alias("favourite_category"), favourite("brand").alias("favourite_brand"))
