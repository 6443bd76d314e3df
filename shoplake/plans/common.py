"""Shared pieces of the report plans: table access, defaults, SQL fragments.

Every report takes ``(spark, root)``, where ``root`` is a folder holding the
tables as ``<name>.parquet``: ``shop_events`` (raw, Bronze),
``silver_events`` (Silver), ``metrics_history`` (Gold),
``landing_lines`` (raw landed CSV lines) and ``shopper_events`` (Silver rows of
shoppers who come back often).  Reports that need a day default
to the latest day present in their input.

The ``*_SQL`` constants next to each report state, in DuckDB SQL over the
same tables, what the report returns; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import prepare
from shoplake.sources.files import read_table

RAW = "shop_events"
SILVER = "silver_events"
GOLD = "metrics_history"
LANDING = "landing_lines"
SHOPPERS = "shopper_events"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def latest(df: DataFrame, col: str) -> dt.date | None:
    """Largest value of a date column (one small aggregation)."""
    return df.agg(F.max(col).alias("d")).first()["d"]


# Event-time parsing in DuckDB, the same rule as shoplake.functions.parse_event_time.
PARSED_TIME_SQL = (
    "CASE WHEN regexp_matches(event_time, "
    "'^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}( UTC|[+-]\\d{2}:\\d{2})?$') "
    "THEN try_strptime(substr(event_time, 1, 19) || CASE WHEN length(event_time) = 25 "
    "THEN substr(event_time, 20) ELSE '+00:00' END, '%Y-%m-%d %H:%M:%S%z') END")

# Raw rows that Silver keeps, with the parsed time and its UTC date.
SILVER_ROWS_SQL = f"""
silver_rows AS (
  SELECT ts AS event_time, event_type, product_id, category_id, category_code, brand,
         price, user_id, user_session, source_file,
         CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date
  FROM (SELECT {PARSED_TIME_SQL} AS ts, * FROM shop_events)
  WHERE ts IS NOT NULL AND user_id IS NOT NULL
)"""

# The analysis frame: sessions required, placeholders filled, time parsed,
# category_id as text, exact duplicates removed, calendar columns added.
ANALYSIS_SQL = f"""
analysis_base AS (
  SELECT DISTINCT {PARSED_TIME_SQL} AS event_time, event_type, product_id,
         CAST(category_id AS VARCHAR) AS category_id,
         coalesce(category_code, 'unknown') AS category_code,
         coalesce(brand, 'unknown') AS brand, price, user_id, user_session
  FROM shop_events WHERE user_session IS NOT NULL
),
analysis AS (
  SELECT *, split_part(category_code, '.', 1) AS main_category,
         dayname(event_time AT TIME ZONE 'UTC') AS day_of_week,
         CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
         CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS date
  FROM analysis_base
)"""

# Silver with the UTC date of event_time.
SILVER_DATED_SQL = """
silver AS (
  SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d FROM silver_events
)"""
