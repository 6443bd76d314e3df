"""Reports over the Gold metrics history and the SQL surface analysts use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions import money_sum, percent
from shoplake.operators.ranking import add_rank
from shoplake.plans.common import GOLD, latest, table
from shoplake.schema import SERVING_TABLE


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, GOLD)


def brand_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Brands ranked by revenue over the whole Gold history.

    NULL brand is a group; NULL revenue ranks last, ties by brand.
    """
    per_brand = _gold(spark, root).groupBy("brand").agg(
        money_sum("total_revenue").alias("revenue"),
        F.sum("total_purchases").alias("purchases"),
        F.count_distinct("product_id").alias("products"))
    return add_rank(per_brand, F.desc_nulls_last("revenue"), F.asc_nulls_last("brand"))


BRAND_REVENUE_RANKING_SQL = """
SELECT brand, sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
       sum(total_purchases)::BIGINT AS purchases, count(DISTINCT product_id)::BIGINT AS products,
       CAST(row_number() OVER (ORDER BY sum(total_revenue::DECIMAL(18, 2)) DESC NULLS LAST,
                                        brand ASC NULLS LAST) AS INTEGER) AS rank
FROM metrics_history GROUP BY brand"""


def product_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per product over the history: totals, active days and view-to-purchase rate."""
    per_product = _gold(spark, root).groupBy("product_id").agg(
        F.sum("total_views").alias("views"), F.sum("total_carts").alias("carts"),
        F.sum("total_purchases").alias("purchases"),
        money_sum("total_revenue").alias("revenue"),
        F.count_distinct("processing_date").alias("days"))
    return per_product.withColumn("view_to_purchase", percent("purchases", "views"))


PRODUCT_CONVERSION_SQL = """
SELECT product_id, sum(total_views)::BIGINT AS views, sum(total_carts)::BIGINT AS carts,
       sum(total_purchases)::BIGINT AS purchases,
       sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
       count(DISTINCT processing_date)::BIGINT AS days,
       (100.0::DOUBLE * sum(total_purchases)) / nullif(sum(total_views), 0) AS view_to_purchase
FROM metrics_history GROUP BY product_id"""


def gold_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals per Gold day (no user totals: they do not add up)."""
    return _gold(spark, root).groupBy("processing_date").agg(
        F.sum("total_views").alias("views"), F.sum("total_carts").alias("carts"),
        F.sum("total_purchases").alias("purchases"),
        money_sum("total_revenue").alias("revenue"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("rows"))


GOLD_DAILY_TOTALS_SQL = """
SELECT processing_date, sum(total_views)::BIGINT AS views, sum(total_carts)::BIGINT AS carts,
       sum(total_purchases)::BIGINT AS purchases,
       sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
       count(DISTINCT product_id)::BIGINT AS products, count(*)::BIGINT AS rows
FROM metrics_history GROUP BY processing_date"""


def top_products(gold: DataFrame, day, k: int = 5) -> DataFrame:
    """The ``k`` products with most revenue on ``day``.

    A product's category and brand rows are added up first, since Gold's
    grain is (product, category, brand).  NULL revenue ranks last; ties go
    to the smaller product id.
    """
    per_product = (gold.where(F.col("processing_date") == F.lit(str(day)).cast("date"))
                   .groupBy("product_id").agg(money_sum("total_revenue").alias("revenue")))
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("product_id")]
    top = per_product.orderBy(*order).limit(k)
    return top.select("product_id", "revenue",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def top_products_by_revenue(spark: SparkSession, root: str, day=None, k: int = 5) -> DataFrame:
    """The sample analyst question: top products by revenue on a day.

    The day defaults to the latest day in Gold.
    """
    gold = _gold(spark, root)
    day = day or latest(gold, "processing_date")
    return top_products(gold, day, k)


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT product_id, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST)
            AS INTEGER) AS rank
FROM (SELECT product_id, sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS revenue
      FROM metrics_history
      WHERE processing_date = (SELECT max(processing_date) FROM metrics_history)
      GROUP BY product_id)
ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 5"""

# The sample analyst question, as SQL over the serving table's name.
SAMPLE_QUESTION_SQL = f"""
SELECT product_id, SUM(total_revenue) AS revenue
FROM {SERVING_TABLE}
WHERE processing_date = (SELECT MAX(processing_date) FROM {SERVING_TABLE})
GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT 5"""


def gold_sql(spark: SparkSession, root: str, sql: str = SAMPLE_QUESTION_SQL,
             args: dict | None = None) -> DataFrame:
    """Answer an analyst's SQL over Gold, exposed under the serving table's name.

    The view keeps ``processing_date`` so questions can name a day.  Any
    join, window or subquery comes from Spark SQL; parameters bind through
    ``args`` (``:name`` markers) rather than string formatting.  Spark SQL
    also runs commands, so this is for trusted callers.
    """
    _gold(spark, root).createOrReplaceTempView(SERVING_TABLE)
    return spark.sql(sql, args or {})
