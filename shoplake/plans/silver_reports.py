"""Reports over Silver events: traffic mix, funnels, users, sessions,
cohorts, customers, baskets and bounded-memory estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import hour_of_day, main_category, money_sum, month_start, utc_date
from shoplake.operators import baskets, cohorts, customers, distribution, exploration, sessions
from shoplake.operators import elasticity, recommend, sketches
from shoplake.operators.metrics import product_metrics, type_count
from shoplake.plans.common import GOLD, SILVER, SILVER_DATED_SQL, table

_RATES_SQL = """
       (100.0::DOUBLE * c) / nullif(v, 0) AS view_to_cart,
       (100.0::DOUBLE * p) / nullif(c, 0) AS cart_to_purchase,
       (100.0::DOUBLE * p) / nullif(v, 0) AS view_to_purchase"""


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, SILVER)


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A handful of Silver rows for a visual check."""
    return _silver(spark, root).limit(n)


def daily_event_mix(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC day and exact event type, with the type's share of the day."""
    counts = exploration.count_by(_silver(spark, root), utc_date("event_time").alias("event_date"),
                                  "event_type")
    day_total = F.sum("n").over(Window.partitionBy("event_date"))
    return counts.withColumn("share", F.col("n") / day_total)


DAILY_EVENT_MIX_SQL = f"""
WITH {SILVER_DATED_SQL}
SELECT d AS event_date, event_type, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY d) AS share
FROM silver GROUP BY d, event_type"""


def hourly_activity_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per UTC hour of day and event type."""
    return _silver(spark, root).groupBy(hour_of_day("event_time").alias("hour_of_day"),
                                        "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"))


HOURLY_ACTIVITY_BY_TYPE_SQL = """
SELECT CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, event_type,
       count(*)::BIGINT AS n, count(DISTINCT user_id)::BIGINT AS users
FROM silver_events GROUP BY 1, 2"""


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts and conversion rates per UTC day."""
    return exploration.funnel_by(_silver(spark, root), utc_date("event_time").alias("event_date"))


DAILY_FUNNEL_SQL = f"""
WITH {SILVER_DATED_SQL},
f AS (SELECT d, count(*) FILTER (WHERE event_type = 'view') AS v,
             count(*) FILTER (WHERE event_type = 'cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p FROM silver GROUP BY d)
SELECT d AS event_date, v::BIGINT AS views, c::BIGINT AS carts, p::BIGINT AS purchases, {_RATES_SQL}
FROM f"""


def category_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Events, purchases and revenue per UTC day and main category."""
    purchase = F.col("event_type") == F.lit("purchase")
    return _silver(spark, root).groupBy(
        utc_date("event_time").alias("event_date"),
        main_category("category_code").alias("main_category")).agg(
        F.count(F.lit(1)).alias("events"),
        type_count("purchase").alias("purchases"),
        F.coalesce(money_sum(F.when(purchase, F.col("price"))), F.lit(0.0)).alias("revenue"))


CATEGORY_DAILY_REVENUE_SQL = f"""
WITH {SILVER_DATED_SQL}
SELECT d AS event_date, split_part(category_code, '.', 1) AS main_category,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(sum(price::DECIMAL(18, 2)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE
         AS revenue
FROM silver GROUP BY 1, 2"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users, buyers and sessions per UTC day.

    Users and buyers come from one (day, user) reduction and sessions from
    one (day, session) reduction, instead of three distinct aggregates that
    would replicate every row.
    """
    silver = _silver(spark, root).withColumn("event_date", utc_date("event_time"))
    users = (silver.groupBy("event_date", "user_id")
             .agg(F.max(F.col("event_type") == F.lit("purchase")).alias("bought"))
             .groupBy("event_date")
             .agg(F.count("user_id").alias("users"),
                  F.count_if(F.col("bought") & F.col("user_id").isNotNull()).alias("buyers")))
    sess = (silver.where(F.col("user_session").isNotNull())
            .groupBy("event_date", "user_session").agg(F.lit(1).alias("one"))
            .groupBy("event_date").agg(F.count(F.lit(1)).alias("sessions")))
    return (users.join(sess, "event_date", "left")
            .select("event_date", "users", "buyers",
                    F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")))


DAILY_ACTIVE_USERS_SQL = f"""
WITH {SILVER_DATED_SQL}
SELECT d AS event_date, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers,
       count(DISTINCT user_session)::BIGINT AS sessions
FROM silver GROUP BY d"""


_GOLD_METRICS_SQL = """
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS total_views,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS total_carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS total_purchases,
       sum(CASE WHEN event_type = 'purchase' THEN price::DECIMAL(18, 2) ELSE 0 END)::DOUBLE
         AS total_revenue,
       count(DISTINCT user_id)::BIGINT AS unique_users"""


def monthly_product_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Gold-style product metrics per UTC month; users distinct over the month."""
    return product_metrics(_silver(spark, root), by=[month_start("event_time").alias("month")])


MONTHLY_PRODUCT_METRICS_SQL = f"""
SELECT date_trunc('month', event_time AT TIME ZONE 'UTC')::DATE AS month,
       product_id, category_id, brand, {_GOLD_METRICS_SQL}
FROM silver_events GROUP BY 1, 2, 3, 4"""


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: user, start, end, length, counts and spend."""
    return sessions.session_summary(_silver(spark, root))


SESSION_SUMMARY_SQL = """
SELECT user_session, min(user_id) AS user_id, min(event_time) AS first_event,
       max(event_time) AS last_event,
       (epoch(max(event_time)) - epoch(min(event_time)))::BIGINT AS duration_seconds,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       coalesce(sum(price::DECIMAL(18, 2)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE
         AS revenue
FROM silver_events WHERE user_session IS NOT NULL GROUP BY user_session"""


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per deepest funnel stage reached."""
    return sessions.session_funnel(_silver(spark, root))


SESSION_FUNNEL_SQL = """
WITH s AS (SELECT user_session,
                  CASE WHEN bool_or(event_type = 'purchase') THEN 'purchase'
                       WHEN bool_or(event_type = 'cart') THEN 'cart'
                       WHEN bool_or(event_type = 'view') THEN 'view' ELSE 'other' END AS stage
           FROM silver_events WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT t.step, t.stage, count(s.stage)::BIGINT AS sessions,
       count(s.stage) / nullif((SELECT count(*) FROM s), 0) AS share
FROM (VALUES (1, 'view'), (2, 'cart'), (3, 'purchase'), (4, 'other')) t(step, stage)
LEFT JOIN s ON s.stage = t.stage GROUP BY t.step, t.stage"""


def user_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users who viewed, carted and purchased."""
    return sessions.user_funnel(_silver(spark, root))


USER_FUNNEL_SQL = """
WITH u AS (SELECT t.step, t.stage, count(DISTINCT e.user_id)::BIGINT AS users
           FROM (VALUES (1, 'view'), (2, 'cart'), (3, 'purchase')) t(step, stage)
           LEFT JOIN silver_events e ON e.event_type = t.stage GROUP BY t.step, t.stage)
SELECT step, stage, users,
       (100.0::DOUBLE * users) / nullif((SELECT users FROM u WHERE step = 1), 0)
         AS pct_of_viewers
FROM u"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly first-seen cohorts and how many users return in later weeks."""
    return cohorts.cohort_retention(_silver(spark, root))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week
           FROM silver_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
g AS (SELECT c.cohort_week, ((a.week - c.cohort_week) // 7)::INTEGER AS week_offset,
             count(*)::BIGINT AS active_users
      FROM a JOIN c USING (user_id) GROUP BY 1, 2),
s AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1)
SELECT g.cohort_week, g.week_offset, s.cohort_size, g.active_users,
       g.active_users / s.cohort_size AS retention
FROM g JOIN s USING (cohort_week)"""


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative purchase revenue per weekly cohort and per cohort user."""
    return cohorts.cohort_revenue(_silver(spark, root))


COHORT_REVENUE_SQL = """
WITH c AS (SELECT user_id, date_trunc('week', min(event_time) AT TIME ZONE 'UTC')::DATE AS cohort_week
           FROM silver_events WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1),
lw AS (SELECT max(date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE) AS w FROM silver_events),
grid AS (SELECT cohort_week, cohort_size,
                unnest(generate_series(0, (w - cohort_week) // 7)) AS week_offset FROM s, lw),
r AS (SELECT c.cohort_week,
             (date_trunc('week', e.event_time AT TIME ZONE 'UTC')::DATE - c.cohort_week) // 7
               AS week_offset,
             sum(e.price::DECIMAL(18, 2)) AS rev
      FROM silver_events e JOIN c USING (user_id)
      WHERE e.event_type = 'purchase' GROUP BY 1, 2),
j AS (SELECT g.cohort_week, g.week_offset, g.cohort_size, coalesce(r.rev, 0) AS rev
      FROM grid g LEFT JOIN r USING (cohort_week, week_offset))
SELECT cohort_week, week_offset::INTEGER AS week_offset, cohort_size, rev::DOUBLE AS revenue,
       (sum(rev) OVER (PARTITION BY cohort_week ORDER BY week_offset))::DOUBLE
         AS cumulative_revenue,
       (sum(rev) OVER (PARTITION BY cohort_week ORDER BY week_offset))::DOUBLE / cohort_size
         AS revenue_per_user
FROM j"""


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores and segment of every buyer."""
    return customers.rfm_segments(_silver(spark, root))


def _score(col: str, cuts: str) -> str:
    return " + ".join(f"({col} > {cuts}[{i}])::INTEGER" for i in range(1, 5))


RFM_SEGMENTS_SQL = f"""
WITH d AS (SELECT max(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) + 1 AS r0 FROM silver_events),
b AS (SELECT user_id, max(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS last_day,
             count(*)::BIGINT AS frequency, sum(price::DECIMAL(18, 2))::DOUBLE AS monetary
      FROM silver_events
      WHERE event_type = 'purchase' AND price IS NOT NULL AND user_id IS NOT NULL
      GROUP BY user_id),
m AS (SELECT b.user_id, (d.r0 - b.last_day)::INTEGER AS recency_days, frequency, monetary
      FROM b, d),
q AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS rq,
             quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fq,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mq FROM m),
s AS (SELECT m.*, (5 - ({_score('recency_days', 'rq')}))::INTEGER AS r_score,
             (1 + {_score('frequency', 'fq')})::INTEGER AS f_score,
             (1 + {_score('monetary', 'mq')})::INTEGER AS m_score
      FROM m, q)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS segment FROM s"""


def market_basket_pairs(spark: SparkSession, root: str, min_sessions: int = 2) -> DataFrame:
    """Product pairs bought in the same session, with support and confidence."""
    return baskets.market_basket_pairs(_silver(spark, root), min_sessions)


MARKET_BASKET_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT user_session, product_id FROM silver_events
           WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL),
nb AS (SELECT count(DISTINCT user_session) AS b FROM i),
s AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS sessions
      FROM i a JOIN i b ON a.user_session = b.user_session AND a.product_id < b.product_id
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, sessions, sessions / nb.b AS support,
       sessions / sa.n AS confidence_ab, sessions / sb.n AS confidence_ba
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b, nb"""


def approx_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Events and estimated distinct users per UTC day and product."""
    return sketches.approx_unique_users(_silver(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Price quantiles of all Silver events within a 0.1% rank error."""
    return distribution.approx_quantiles(_silver(spark, root), "price")


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per day that carted, converted and abandoned their cart."""
    return sessions.cart_abandonment(_silver(spark, root))


CART_ABANDONMENT_SQL = """
WITH s AS (SELECT user_session, CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS session_date,
                  bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') AS bought
           FROM silver_events WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT session_date, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE carted)::BIGINT AS cart_sessions,
       count(*) FILTER (WHERE carted AND bought)::BIGINT AS converted,
       (count(*) FILTER (WHERE carted) - count(*) FILTER (WHERE carted AND bought))::BIGINT
         AS abandoned,
       (count(*) FILTER (WHERE carted) - count(*) FILTER (WHERE carted AND bought))::DOUBLE
         / nullif(count(*) FILTER (WHERE carted), 0) AS abandonment_rate
FROM s GROUP BY session_date"""


def sessions_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, events and share per session-length band (six bands)."""
    return sessions.sessions_by_length(_silver(spark, root))


SESSIONS_BY_LENGTH_SQL = """
WITH s AS (SELECT (epoch(max(event_time)) - epoch(min(event_time)))::BIGINT AS d,
                  count(*) AS events
           FROM silver_events WHERE user_session IS NOT NULL GROUP BY user_session),
b AS (SELECT * FROM (VALUES (1, '<1m', 0, 60), (2, '1-5m', 60, 300), (3, '5-15m', 300, 900),
                            (4, '15-30m', 900, 1800), (5, '30-60m', 1800, 3600),
                            (6, '60m+', 3600, NULL)) t(step, length_band, lo, hi))
SELECT b.step, b.length_band, count(s.d)::BIGINT AS sessions,
       coalesce(sum(s.events), 0)::BIGINT AS events,
       count(s.d) / nullif((SELECT count(*) FROM s), 0) AS share
FROM b LEFT JOIN s ON s.d >= b.lo AND (b.hi IS NULL OR s.d < b.hi)
GROUP BY b.step, b.length_band"""


def hourly_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts and conversion rates per UTC hour of day, pooled over days."""
    return exploration.funnel_by(_silver(spark, root),
                                 hour_of_day("event_time").alias("hour_of_day"))


HOURLY_FUNNEL_SQL = f"""
WITH f AS (SELECT CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
                  count(*) FILTER (WHERE event_type = 'view') AS v,
                  count(*) FILTER (WHERE event_type = 'cart') AS c,
                  count(*) FILTER (WHERE event_type = 'purchase') AS p
           FROM silver_events GROUP BY 1)
SELECT hour_of_day, v::BIGINT AS views, c::BIGINT AS carts, p::BIGINT AS purchases, {_RATES_SQL}
FROM f"""


def product_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Up to ``k`` suggested products per user, learned from their events."""
    return recommend.recommend_products(_silver(spark, root), k)


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Per product, how the view-to-purchase rate responds to its price."""
    return elasticity.price_response(_silver(spark, root))


# -------------------------------------------------------- reconciliation

def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare per-day event counts of Silver with the Gold totals.

    Flags days missing on either side and days whose counts disagree, for
    example Gold days computed before all their events had arrived.
    """
    silver = _silver(spark, root).groupBy(utc_date("event_time").alias("date")).agg(
        type_count("view").alias("silver_views"), type_count("cart").alias("silver_carts"),
        type_count("purchase").alias("silver_purchases"))
    gold = table(spark, root, GOLD).groupBy(F.col("processing_date").alias("date")).agg(
        F.sum("total_views").alias("gold_views"), F.sum("total_carts").alias("gold_carts"),
        F.sum("total_purchases").alias("gold_purchases"))
    joined = silver.withColumn("in_silver", F.lit(True)).join(
        gold.withColumn("in_gold", F.lit(True)), "date", "full")
    pairs = ["views", "carts", "purchases"]
    cols = {f"{side}_{p}": F.coalesce(F.col(f"{side}_{p}"), F.lit(0)).cast("long")
            for side in ("silver", "gold") for p in pairs}
    same = F.lit(True)
    for p in pairs:
        same = same & (cols[f"silver_{p}"] == cols[f"gold_{p}"])
    status = (F.when(F.col("in_gold").isNull(), F.lit("missing_in_gold"))
              .when(F.col("in_silver").isNull(), F.lit("missing_in_silver"))
              .when(same, F.lit("match")).otherwise(F.lit("mismatch")))
    return joined.select("date", *[c.alias(n) for n, c in cols.items()], status.alias("status"))


GOLD_RECONCILIATION_SQL = """
WITH s AS (SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date,
                  count(*) FILTER (WHERE event_type = 'view') AS sv,
                  count(*) FILTER (WHERE event_type = 'cart') AS sc,
                  count(*) FILTER (WHERE event_type = 'purchase') AS sp
           FROM silver_events GROUP BY 1),
g AS (SELECT processing_date AS date, sum(total_views) AS gv, sum(total_carts) AS gc,
             sum(total_purchases) AS gp FROM metrics_history GROUP BY 1)
SELECT coalesce(s.date, g.date) AS date,
       coalesce(sv, 0)::BIGINT AS silver_views, coalesce(sc, 0)::BIGINT AS silver_carts,
       coalesce(sp, 0)::BIGINT AS silver_purchases, coalesce(gv, 0)::BIGINT AS gold_views,
       coalesce(gc, 0)::BIGINT AS gold_carts, coalesce(gp, 0)::BIGINT AS gold_purchases,
       CASE WHEN g.date IS NULL THEN 'missing_in_gold'
            WHEN s.date IS NULL THEN 'missing_in_silver'
            WHEN coalesce(sv, 0) = coalesce(gv, 0) AND coalesce(sc, 0) = coalesce(gc, 0)
                 AND coalesce(sp, 0) = coalesce(gp, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM s FULL OUTER JOIN g ON s.date = g.date"""
