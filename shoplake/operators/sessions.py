"""Session and user level views of the funnel.

All aggregates here are algebraic (counts, sums, min, max), so Spark
combines them per task before the shuffle and a crawler-like session or
user with a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import money_sum, percent
from shoplake.operators.metrics import type_count
from shoplake.schema import FUNNEL_STAGES


def _is(stage: str):
    return F.col("event_type") == F.lit(stage)


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: user, first and last event, length, counts and spend."""
    sessions = events.where(F.col("user_session").isNotNull())
    out = sessions.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        type_count("view").alias("views"),
        type_count("cart").alias("carts"),
        type_count("purchase").alias("purchases"),
        F.coalesce(money_sum(F.when(_is("purchase"), F.col("price"))), F.lit(0.0)).alias("revenue"))
    return out.select(
        "user_session", "user_id", "first_event", "last_event",
        (F.unix_seconds("last_event") - F.unix_seconds("first_event")).alias("duration_seconds"),
        "events", "views", "carts", "purchases", "revenue")


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions by deepest stage reached: view, cart, purchase, or other.

    Always four rows; ``share`` is NULL when there are no sessions.
    """
    per_session = (events.where(F.col("user_session").isNotNull())
                   .groupBy("user_session")
                   .agg(*[F.max(_is(s)).alias(s) for s in FUNNEL_STAGES]))
    stage = (F.when(F.col("purchase"), F.lit("purchase")).when(F.col("cart"), F.lit("cart"))
             .when(F.col("view"), F.lit("view")).otherwise(F.lit("other")))
    order = ["view", "cart", "purchase", "other"]
    staged = per_session.select(stage.alias("stage"))
    counts = staged.agg(F.count(F.lit(1)).alias("total"),
                        *[F.count_if(F.col("stage") == F.lit(s)).alias(s) for s in order])
    entries = [F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("stage"),
                        F.col(s).alias("sessions"),
                        F.try_divide(F.col(s).cast("double"), F.col("total").cast("double"))
                        .alias("share"))
               for i, s in enumerate(order)]
    return counts.select(F.inline(F.array(*entries)))


def user_funnel(events: DataFrame) -> DataFrame:
    """Distinct users per stage, each stage counted on its own.

    Users are first reduced to one row with three flags (one shuffle keyed
    by user, combined per task), then the flags are counted.
    """
    flags = events.groupBy("user_id").agg(*[F.max(_is(s)).alias(s) for s in FUNNEL_STAGES])
    flags = flags.where(F.col("user_id").isNotNull())
    counts = flags.agg(*[F.count_if(F.col(s)).alias(s) for s in FUNNEL_STAGES])
    entries = [F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("stage"),
                        F.col(s).alias("users"),
                        percent(F.col(s), F.col(FUNNEL_STAGES[0])).alias("pct_of_viewers"))
               for i, s in enumerate(FUNNEL_STAGES)]
    return counts.select(F.inline(F.array(*entries)))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per UTC day of a session's first event: sessions that carted, bought, or left.

    A session is a distinct non-NULL user_session.  ``cart_sessions`` have
    an exact 'cart' row; ``converted`` of them also have a 'purchase' row;
    ``abandoned`` = cart_sessions - converted; ``abandonment_rate`` is
    abandoned / cart_sessions, NULL without cart sessions.
    """
    per_session = (events.where(F.col("user_session").isNotNull())
                   .groupBy("user_session")
                   .agg(F.to_date(F.min("event_time")).alias("session_date"),
                        F.max(_is("cart")).alias("carted"), F.max(_is("purchase")).alias("bought")))
    daily = per_session.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("carted")).alias("cart_sessions"),
        F.count_if(F.col("carted") & F.col("bought")).alias("converted"))
    return daily.select(
        "session_date", "sessions", "cart_sessions", "converted",
        (F.col("cart_sessions") - F.col("converted")).alias("abandoned"),
        F.try_divide((F.col("cart_sessions") - F.col("converted")).cast("double"),
                     F.col("cart_sessions").cast("double")).alias("abandonment_rate"))


# Session length bands in seconds: (label, lower bound inclusive, upper bound exclusive).
LENGTH_BANDS = [("<1m", 0, 60), ("1-5m", 60, 300), ("5-15m", 300, 900),
                ("15-30m", 900, 1800), ("30-60m", 1800, 3600), ("60m+", 3600, None)]


def sessions_by_length(events: DataFrame) -> DataFrame:
    """Sessions, their events and their share per length band; always six rows."""
    per_session = session_summary(events).select("duration_seconds", "events")
    d = F.col("duration_seconds")
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, (_, lo, hi) in enumerate(LENGTH_BANDS):
        cond = (d >= F.lit(lo)) if hi is None else ((d >= F.lit(lo)) & (d < F.lit(hi)))
        aggs += [F.count_if(cond).alias(f"s{i}"),
                 F.coalesce(F.sum(F.when(cond, F.col("events"))), F.lit(0)).cast("long")
                 .alias(f"e{i}")]
    counts = per_session.agg(*aggs)
    entries = [F.struct(F.lit(i + 1).alias("step"), F.lit(label).alias("length_band"),
                        F.col(f"s{i}").alias("sessions"), F.col(f"e{i}").alias("events"),
                        F.try_divide(F.col(f"s{i}").cast("double"), F.col("total").cast("double"))
                        .alias("share"))
               for i, (label, _, _) in enumerate(LENGTH_BANDS)]
    return counts.select(F.inline(F.array(*entries)))
