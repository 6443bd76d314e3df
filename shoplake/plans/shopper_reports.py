"""Reports on products and on returning shoppers: catalog, prices, journeys, periods.

``shopper_events`` holds cleaned events of shoppers who come back often;
its columns are those of Silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import category_tree, customers, journeys, periods, products
from shoplake.plans.common import SHOPPERS, SILVER, table
from shoplake.session import run_folder
from shoplake.sources.sinks import parquet_sink


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One current record per product: category, brand and price as last known."""
    return products.product_catalog(table(spark, root, SILVER))


PRODUCT_CATALOG_SQL = """
SELECT product_id,
       first(category_id ORDER BY event_time DESC, category_id) FILTER (category_id IS NOT NULL)
         AS category_id,
       first(category_code ORDER BY event_time DESC, category_code)
         FILTER (category_code IS NOT NULL) AS category_code,
       first(brand ORDER BY event_time DESC, brand) FILTER (brand IS NOT NULL) AS brand,
       first(price ORDER BY event_time DESC, price) FILTER (price IS NOT NULL) AS price,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM silver_events WHERE product_id IS NOT NULL GROUP BY product_id"""


def category_tree_totals(spark: SparkSession, root: str) -> DataFrame:
    """Events, revenue and users at every depth of the category tree."""
    return category_tree.category_tree_totals(table(spark, root, SILVER))


CATEGORY_TREE_TOTALS_SQL = """
WITH nodes AS (
  SELECT NULL AS path, 0 AS level, * FROM silver_events
  UNION ALL
  SELECT array_to_string(string_split(category_code, '.')[1:i], '.'), i, * EXCLUDE (i)
  FROM (SELECT *, unnest(range(1, len(string_split(category_code, '.')) + 1)) AS i
        FROM silver_events WHERE category_code IS NOT NULL))
SELECT path, level::INTEGER AS level, count(*)::BIGINT AS events,
       count(*) FILTER (path IS NOT DISTINCT FROM category_code)::BIGINT AS own_events,
       count(*) FILTER (event_type = 'purchase')::BIGINT AS purchases,
       coalesce(sum(price::DECIMAL(18, 2)) FILTER (event_type = 'purchase'), 0)::DOUBLE AS revenue,
       count(DISTINCT user_id)::BIGINT AS unique_users
FROM nodes GROUP BY path, level"""


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every product's price changes, with the views and purchases at each price."""
    return products.price_history(table(spark, root, SHOPPERS))


PRICE_HISTORY_SQL = """
WITH rows AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time, price) AS n
  FROM shopper_events WHERE product_id IS NOT NULL AND price IS NOT NULL),
marked AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY n) AS begins
  FROM rows),
numbered AS (
  SELECT *, sum(begins::INTEGER) OVER (PARTITION BY product_id ORDER BY n) AS period FROM marked),
periods AS (
  SELECT product_id, period::INTEGER AS period, min(price) AS price,
         min(event_time) AS first_seen, max(event_time) AS last_seen,
         count(*) FILTER (event_type = 'view')::BIGINT AS views,
         count(*) FILTER (event_type = 'purchase')::BIGINT AS purchases
  FROM numbered GROUP BY product_id, period),
compared AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY period) AS previous_price FROM periods)
SELECT product_id, period, price, first_seen, last_seen, previous_price,
       100 * (price - previous_price) / nullif(previous_price, 0) AS change_pct, views, purchases
FROM compared"""


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users per product who viewed, then carted and then bought it within seven days."""
    return journeys.ordered_funnel(table(spark, root, SHOPPERS))


ORDERED_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, product_id AS p, event_type AS kind, event_time AS t
           FROM shopper_events WHERE product_id IS NOT NULL),
carts AS (SELECT c.u, c.p, c.t, v.t AS viewed FROM e c JOIN e v ON v.u = c.u AND v.p = c.p
          WHERE c.kind = 'cart' AND v.kind = 'view' AND v.t < c.t),
steps AS (
  SELECT u, p, 'view' AS step FROM e WHERE kind = 'view'
  UNION SELECT u, p, 'cart' FROM carts WHERE t <= viewed + INTERVAL 7 DAY
  UNION SELECT b.u, b.p, 'purchase' FROM e b JOIN carts c ON c.u = b.u AND c.p = b.p
        WHERE b.kind = 'purchase' AND c.t < b.t AND b.t <= c.viewed + INTERVAL 7 DAY),
counts AS (
  SELECT p AS product_id, count(u) FILTER (step = 'view') AS v, count(u) FILTER (step = 'cart') AS c,
         count(u) FILTER (step = 'purchase') AS b
  FROM steps GROUP BY p)
SELECT product_id, v::BIGINT AS viewers, c::BIGINT AS carters, b::BIGINT AS buyers,
       (100.0::DOUBLE * c) / nullif(v, 0) AS view_to_cart,
       (100.0::DOUBLE * b) / nullif(c, 0) AS cart_to_purchase,
       (100.0::DOUBLE * b) / nullif(v, 0) AS view_to_purchase
FROM counts"""


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with the shopper's last earlier view of the product."""
    return journeys.purchase_attribution(table(spark, root, SHOPPERS))


PURCHASE_ATTRIBUTION_SQL = """
WITH views AS (SELECT user_id, product_id, event_time, min(price) AS price
               FROM shopper_events WHERE event_type = 'view' GROUP BY ALL)
SELECT p.user_id, p.product_id, p.event_time AS purchased_at, p.price, v.event_time AS viewed_at,
       v.price AS viewed_price, date_sub('second', v.event_time, p.event_time) AS delay_seconds
FROM (SELECT * FROM shopper_events WHERE event_type = 'purchase') p
ASOF LEFT JOIN views v ON v.user_id = p.user_id AND v.product_id = p.product_id
                      AND v.event_time < p.event_time"""


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One current profile per shopper, for campaigns, segments and models."""
    return customers.customer_profiles(table(spark, root, SHOPPERS))


CUSTOMER_PROFILE_SQL = """
WITH e AS (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
                  split_part(category_code, '.', 1) AS main_category FROM shopper_events),
categories AS (SELECT user_id, first(main_category ORDER BY n DESC, main_category) AS value
               FROM (SELECT user_id, main_category, count(*) AS n FROM e
                     WHERE main_category IS NOT NULL GROUP BY ALL) GROUP BY user_id),
brands AS (SELECT user_id, first(brand ORDER BY n DESC, brand) AS value
           FROM (SELECT user_id, brand, count(*) AS n FROM e WHERE brand IS NOT NULL GROUP BY ALL)
           GROUP BY user_id),
users AS (
  SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
         count(DISTINCT day)::BIGINT AS active_days, count(DISTINCT user_session)::BIGINT AS sessions,
         count(*) FILTER (event_type = 'purchase')::BIGINT AS purchases,
         coalesce(sum(price::DECIMAL(18, 2)) FILTER (event_type = 'purchase'), 0)::DOUBLE AS spend,
         max(event_time) FILTER (event_type = 'purchase') AS last_purchase,
         (max(day) FILTER (event_type = 'purchase') - min(day) FILTER (event_type = 'purchase'))
           / nullif(count(DISTINCT day) FILTER (event_type = 'purchase') - 1, 0)::DOUBLE
           AS days_between_purchases
  FROM e GROUP BY user_id)
SELECT u.*, c.value AS favourite_category, b.value AS favourite_brand
FROM users u LEFT JOIN categories c USING (user_id) LEFT JOIN brands b USING (user_id)"""


def _stored(summaries: DataFrame, name: str) -> DataFrame:
    """Daily summaries written to a table of their own and read back."""
    path = run_folder(summaries.sparkSession, name)
    parquet_sink(summaries, path)
    return summaries.sparkSession.read.parquet(path)


def users_over_period(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Users of each main category over the last days, and how many of them came back."""
    return periods.users_over_period(
        _stored(periods.daily_users(table(spark, root, SHOPPERS)), "daily_users"), days)


def prices_over_period(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """The price distribution of each main category over the last days."""
    return periods.prices_over_period(
        _stored(periods.daily_prices(table(spark, root, SHOPPERS)), "daily_prices"), days)
