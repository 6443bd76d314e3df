"""Column names and schemas of the layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a raw shop event, in landing-file order.
EVENT_COLUMNS = [
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
]

# Types of the raw event columns once read; event_time stays text in Bronze.
RAW_TYPES = {
    "event_time": T.StringType(),
    "event_type": T.StringType(),
    "product_id": T.LongType(),
    "category_id": T.LongType(),
    "category_code": T.StringType(),
    "brand": T.StringType(),
    "price": T.DoubleType(),
    "user_id": T.LongType(),
    "user_session": T.StringType(),
}

NUMERIC_EVENT_COLUMNS = ["product_id", "category_id", "price", "user_id"]

RAW_EVENT_SCHEMA = T.StructType([T.StructField(c, RAW_TYPES[c], True) for c in EVENT_COLUMNS])

# All-text schema used to read landed CSV before binding by header name.
TEXT_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])

SILVER_SCHEMA = T.StructType(
    [T.StructField("event_time", T.TimestampType(), True)]
    + [T.StructField(c, RAW_TYPES[c], True) for c in EVENT_COLUMNS[1:]]
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("event_date", T.DateType(), True)])

GOLD_KEYS = ["product_id", "category_id", "brand"]
GOLD_METRICS = ["total_views", "total_carts", "total_purchases", "total_revenue", "unique_users"]

GOLD_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), True),
    T.StructField("category_id", T.LongType(), True),
    T.StructField("brand", T.StringType(), True),
    T.StructField("total_views", T.LongType(), True),
    T.StructField("total_carts", T.LongType(), True),
    T.StructField("total_purchases", T.LongType(), True),
    T.StructField("total_revenue", T.DoubleType(), True),
    T.StructField("unique_users", T.LongType(), True),
    T.StructField("processing_date", T.DateType(), True),
])

# Funnel stages in order; each counts events whose type equals the name exactly.
FUNNEL_STAGES = ["view", "cart", "purchase"]

# Placeholder written into missing brand and category_code by the analysis cleaning.
UNKNOWN = "unknown"

# Name of the relational serving table that holds one day of Gold.
SERVING_TABLE = "daily_product_metrics"
