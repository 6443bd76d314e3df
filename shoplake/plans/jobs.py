"""Layer jobs run over a folder of tables, writing into a fresh run folder.

Each function here runs one of the jobs of :mod:`shoplake.plans.layers`
on the tables in ``root`` and returns what the job wrote, read back.
Output goes to a new folder under the shared checkpoint root
(``spark.checkpoint.dir``), so runs never overwrite each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import utc_date
from shoplake.plans import layers
from shoplake.plans.common import GOLD, LANDING, RAW, SILVER, SILVER_ROWS_SQL, latest, table
from shoplake.session import run_folder
from shoplake.sources.serving import ServingTarget, export_serving, scan_serving


def _raw_path(root: str) -> str:
    return f"{root.rstrip('/')}/{RAW}.parquet"


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw events into a new Silver folder and return Silver."""
    out = run_folder(spark, "silver")
    layers.bronze_to_silver(spark, _raw_path(root), out, fmt="parquet")
    return spark.read.parquet(out)


BRONZE_TO_SILVER_SQL = f"WITH {SILVER_ROWS_SQL}\nSELECT * FROM silver_rows"


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw rows Silver rejects, with reasons, and return them."""
    return layers.quarantine_bad_rows(spark, _raw_path(root), run_folder(spark, "quarantine"),
                                      fmt="parquet")


def _latest_event_day(silver: DataFrame):
    return latest(silver.select(utc_date("event_time").alias("d")), "d")


_GOLD_SQL = """
SELECT product_id, category_id, brand,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS total_views,
       count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS total_carts,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS total_purchases,
       sum(CASE WHEN event_type = 'purchase' THEN price::DECIMAL(18, 2) ELSE 0 END)::DOUBLE
         AS total_revenue,
       count(DISTINCT user_id)::BIGINT AS unique_users, {day} AS processing_date"""


def silver_to_gold(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One day of Gold from Silver (default: the latest Silver day).

    Writes the day's Gold partition into a new Gold folder and exports it to
    the serving table (JDBC from the environment, else a catalog table).
    """
    silver_path = f"{root.rstrip('/')}/{SILVER}.parquet"
    day = day or _latest_event_day(table(spark, root, SILVER))
    out = run_folder(spark, "gold")
    target = ServingTarget.from_env(catalog_path=out + "_serving")
    return layers.silver_to_gold(spark, silver_path, out, day, target)


SILVER_TO_GOLD_SQL = _GOLD_SQL.format(day="d") + """
FROM (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d FROM silver_events)
WHERE d = (SELECT max(CAST(event_time AT TIME ZONE 'UTC' AS DATE)) FROM silver_events)
GROUP BY product_id, category_id, brand, d"""


def run_for_date(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Raw events to Silver to one day of Gold and the serving table.

    The day defaults to the latest UTC event day of the Silver just written.
    """
    folder = run_folder(spark, "run_for_date")
    target = ServingTarget.from_env(catalog_path=folder + "/serving")
    if day is not None:
        return layers.run_for_date(spark, _raw_path(root), folder + "/silver", folder + "/gold",
                                   day, target, fmt="parquet")
    layers.bronze_to_silver(spark, _raw_path(root), folder + "/silver", fmt="parquet")
    day = latest(spark.read.parquet(folder + "/silver"), "event_date")
    return layers.silver_to_gold(spark, folder + "/silver", folder + "/gold", day, target)


RUN_FOR_DATE_SQL = f"WITH {SILVER_ROWS_SQL}\n" + _GOLD_SQL.format(day="event_date") + """
FROM silver_rows
WHERE event_date = (SELECT max(event_date) FROM silver_rows)
GROUP BY product_id, category_id, brand, event_date"""


def gold_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Gold for every day of Silver, written one partition per day."""
    return layers.gold_backfill(spark, table(spark, root, SILVER), run_folder(spark, "gold"))


GOLD_BACKFILL_SQL = _GOLD_SQL.format(day="d") + """
FROM (SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d FROM silver_events)
GROUP BY product_id, category_id, brand, d"""


def serving_export(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Replace the serving table with one Gold day (default: the latest).

    Returns what the serving table holds afterwards.
    """
    gold = table(spark, root, GOLD)
    day = day or latest(gold, "processing_date")
    target = ServingTarget.from_env(catalog_path=run_folder(spark, "serving"))
    export_serving(gold.where(F.col("processing_date") == F.lit(str(day)).cast("date")), target)
    return scan_serving(spark, target)


SERVING_EXPORT_SQL = """
SELECT product_id, category_id, brand, total_views, total_carts, total_purchases,
       total_revenue, unique_users
FROM metrics_history WHERE processing_date = (SELECT max(processing_date) FROM metrics_history)"""


def serving_scan(spark: SparkSession, root: str, num_partitions: int = 8) -> DataFrame:
    """Export the latest Gold day and read the serving table back in parallel."""
    gold = table(spark, root, GOLD)
    day = latest(gold, "processing_date")
    target = ServingTarget.from_env(catalog_path=run_folder(spark, "serving"))
    export_serving(gold.where(F.col("processing_date") == F.lit(str(day)).cast("date")), target)
    return scan_serving(spark, target, "product_id", num_partitions)


def layer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Readability, row count and schema of the Silver and Gold tables."""
    base = root.rstrip("/")
    return layers.layer_audit(spark, f"{base}/{SILVER}.parquet", f"{base}/{GOLD}.parquet")


# Schema text of the two layers as the audit prints it: "name type, ...".
SILVER_SCHEMA_TEXT = ("event_time timestamp, event_type string, product_id bigint, "
                      "category_id bigint, category_code string, brand string, price double, "
                      "user_id bigint, user_session string, event_date date")
GOLD_SCHEMA_TEXT = ("product_id bigint, category_id bigint, brand string, total_views bigint, "
                    "total_carts bigint, total_purchases bigint, total_revenue double, "
                    "unique_users bigint, processing_date date")

LAYER_AUDIT_SQL = f"""
SELECT 'silver' AS layer, 'ok' AS status, (SELECT count(*) FROM silver_events)::BIGINT AS rows,
       '{SILVER_SCHEMA_TEXT}' AS schema
UNION ALL
SELECT 'gold', 'ok', (SELECT count(*) FROM metrics_history)::BIGINT,
       CASE WHEN (SELECT count(*) FROM metrics_history) > 0 THEN '{GOLD_SCHEMA_TEXT}' END"""


def analysis_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Save the analysis frame in a folder named after its row count."""
    frame = layers.clean_for_analysis(table(spark, root, RAW), report=False)
    try:
        return layers.analysis_snapshot(frame, run_folder(spark, "snapshot"))
    finally:
        frame.unpersist()


def landing_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV lines through cleaning to daily product metrics."""
    return layers.landing_to_gold(
        spark, table(spark, root, LANDING), run_folder(spark, "landed_silver"),
        run_folder(spark, "landed_gold"), run_folder(spark, "landed_quarantine"))
