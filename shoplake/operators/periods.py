"""Users and prices over any period, from one small summary per day and category.

Distinct users and quantiles of days can't be added up.  Their sketches can:
a period's answer comes from merging the summaries of its days, without the
events.  A summary holds a bounded number of values however many events its
day has, and repeated rows never change a summary of users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import main_category, utc_date

# Binary logarithm of the users kept in a summary; counts of more are within about 1%.
USERS = 14
# Size of a price summary; ranks are within about 0.3% of the number of prices.
PRICES = 1024
QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


def _per_day(events: DataFrame, *summary: Column) -> DataFrame:
    return events.groupBy(main_category("category_code").alias("main_category"),
                          utc_date("event_time").alias("event_date")).agg(*summary)


def _days(first: int, last: int) -> Window:
    """The summaries of a category from ``first`` to ``last`` days after each day."""
    return (Window.partitionBy("main_category").orderBy(F.unix_date("event_date"))
            .rangeBetween(first, last))


def daily_users(events: DataFrame) -> DataFrame:
    """A summary of the distinct users of each main category and UTC day."""
    return _per_day(events, F.theta_sketch_agg("user_id", USERS).alias("users"))


def users_over_period(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Users in the ``days`` days up to each day, in those before, and in both."""
    merged = summaries.select(
        "main_category", "event_date",
        F.theta_union_agg("users", USERS).over(_days(1 - days, 0)).alias("now"),
        F.theta_union_agg("users", USERS).over(_days(1 - 2 * days, -days)).alias("before"))

    def count(sketch: Column | str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    return merged.select("main_category", "event_date", count("now").alias("users"),
                         count("before").alias("users_before"),
                         count(F.theta_intersection("now", "before")).alias("returning_users"))


def daily_prices(events: DataFrame) -> DataFrame:
    """Number and summary of the prices of each main category and UTC day."""
    return _per_day(events.where(F.col("price").isNotNull()), F.count(F.lit(1)).alias("n"),
                    F.kll_sketch_agg_double("price", PRICES).alias("prices"))


def prices_over_period(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Number and quartiles of the prices in the ``days`` days up to each day, and the 0.99 quantile."""
    period = _days(1 - days, 0)
    merged = summaries.select("main_category", "event_date", F.sum("n").over(period).alias("n"),
                              F.kll_merge_agg_double("prices", PRICES).over(period).alias("prices"))
    return merged.select("main_category", "event_date", "n", *[
        F.kll_sketch_get_quantile_double("prices", F.lit(p)).alias(name) for name, p in QUANTILES.items()])
