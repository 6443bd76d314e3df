"""Reports over raw events: profiling, cleaning audits and the exploration
summaries of the analysis frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import parse_event_time, utc_date
from shoplake.operators import distribution, exploration, profiling, sketches
from shoplake.operators.cleaning import analysis_base, analysis_frame
from shoplake.operators.quantiles import exact_quantile
from shoplake.plans.layers import clean_for_analysis as build_analysis_frame
from shoplake.plans.common import ANALYSIS_SQL, PARSED_TIME_SQL, RAW, SILVER_ROWS_SQL, table
from shoplake.schema import EVENT_COLUMNS, NUMERIC_EVENT_COLUMNS
from shoplake.sources.files import csv_scan_limited as _csv_scan_limited

TEXT_COLUMNS = ["event_time", "event_type", "category_code", "brand", "user_session",
                "source_file"]


def _analysis(spark: SparkSession, root: str) -> DataFrame:
    return analysis_frame(table(spark, root, RAW))


# ----------------------------------------------------------- profiling

def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the raw events."""
    return profiling.table_shape(table(spark, root, RAW))


TABLE_SHAPE_SQL = """
SELECT count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (DESCRIBE shop_events))::BIGINT AS cols
FROM shop_events"""


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Name, position, type and non-missing count of each raw column."""
    return profiling.column_info(table(spark, root, RAW))


COLUMN_INFO_SQL = """
SELECT * FROM (VALUES
  ('event_time', 1, 'string', (SELECT count(event_time) FROM shop_events)),
  ('event_type', 2, 'string', (SELECT count(event_type) FROM shop_events)),
  ('product_id', 3, 'bigint', (SELECT count(product_id) FROM shop_events)),
  ('category_id', 4, 'bigint', (SELECT count(category_id) FROM shop_events)),
  ('category_code', 5, 'string', (SELECT count(category_code) FROM shop_events)),
  ('brand', 6, 'string', (SELECT count(brand) FROM shop_events)),
  ('price', 7, 'double', (SELECT count(*) FILTER (WHERE NOT isnan(price)) FROM shop_events)),
  ('user_id', 8, 'bigint', (SELECT count(user_id) FROM shop_events)),
  ('user_session', 9, 'string', (SELECT count(user_session) FROM shop_events)),
  ('source_file', 10, 'string', (SELECT count(source_file) FROM shop_events))
) AS t("column", position, type, non_null)"""


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per event column, raw and after the analysis cleaning."""
    raw = table(spark, root, RAW).select(*EVENT_COLUMNS)
    clean = analysis_frame(raw).select(*EVENT_COLUMNS)
    return profiling.null_counts(raw, "raw").unionByName(profiling.null_counts(clean, "clean"))


def _null_rows(stage: str, source: str) -> str:
    parts = []
    for c in EVENT_COLUMNS:
        cond = f"{c} IS NULL OR isnan({c})" if c == "price" else f"{c} IS NULL"
        parts.append(f"SELECT '{stage}' AS stage, '{c}' AS \"column\", "
                     f"count(*) FILTER (WHERE {cond})::BIGINT AS nulls FROM {source}")
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = f"""
WITH {ANALYSIS_SQL}
{_null_rows('raw', 'shop_events')}
UNION ALL
{_null_rows('clean', 'analysis')}"""


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of numeric columns."""
    return profiling.describe_numeric(table(spark, root, RAW), NUMERIC_EVENT_COLUMNS)


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean,
       stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50,
       quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM shop_events"""
    for c in NUMERIC_EVENT_COLUMNS)


def describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Filled, distinct and commonest values of every text column."""
    return profiling.describe_categorical(table(spark, root, RAW), TEXT_COLUMNS)


_STACKED = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value FROM shop_events" for c in TEXT_COLUMNS)
DESCRIBE_CATEGORICAL_SQL = f"""
WITH v AS ({_STACKED}),
c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
s AS (SELECT "column", sum(n)::BIGINT AS count, count(*)::BIGINT AS "unique",
             first(value ORDER BY n DESC, value ASC) AS top, max(n)::BIGINT AS freq
      FROM c GROUP BY 1),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in TEXT_COLUMNS)}) t("column"))
SELECT names."column", coalesce(s.count, 0)::BIGINT AS count,
       coalesce(s."unique", 0)::BIGINT AS "unique", s.top, s.freq
FROM names LEFT JOIN s USING ("column")"""


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows checked and duplicates among them, under the analysis cleaning."""
    return profiling.duplicate_count(analysis_base(table(spark, root, RAW)))


DUPLICATE_COUNT_SQL = f"""
WITH base AS (
  SELECT {PARSED_TIME_SQL} AS event_time, event_type, product_id,
         CAST(category_id AS VARCHAR) AS category_id,
         coalesce(category_code, 'unknown') AS category_code,
         coalesce(brand, 'unknown') AS brand, price, user_id, user_session
  FROM shop_events WHERE user_session IS NOT NULL),
g AS (SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
             user_id, user_session, count(*) AS k FROM base GROUP BY ALL)
SELECT coalesce(sum(k), 0)::BIGINT AS rows_checked, coalesce(sum(k - 1), 0)::BIGINT AS duplicates
FROM g"""


def csv_scan_limited(spark: SparkSession, root: str, n: int = 10_000_000) -> DataFrame:
    """At most ``n`` raw events (nine columns) for a quick exploration."""
    return _csv_scan_limited(spark, f"{root.rstrip('/')}/{RAW}.parquet", n)


# ------------------------------------------------------ cleaning audits

def cleaning_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows in, rows Silver keeps, and rows dropped per reason."""
    raw = table(spark, root, RAW)
    ts = parse_event_time("event_time")
    return raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(ts.isNotNull() & F.col("user_id").isNotNull()).alias("rows_after"),
        F.count_if(ts.isNull()).alias("dropped_time"),
        F.count_if(ts.isNotNull() & F.col("user_id").isNull()).alias("dropped_user"))


CLEANING_ROW_COUNTS_SQL = f"""
WITH p AS (SELECT {PARSED_TIME_SQL} AS ts, user_id FROM shop_events)
SELECT count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE ts IS NOT NULL AND user_id IS NOT NULL)::BIGINT AS rows_after,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS dropped_time,
       count(*) FILTER (WHERE ts IS NOT NULL AND user_id IS NULL)::BIGINT AS dropped_user
FROM p"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, source_file,
       CASE WHEN event_time IS NULL THEN 'missing_time'
            WHEN ({PARSED_TIME_SQL}) IS NULL THEN 'bad_time'
            WHEN user_id IS NULL THEN 'missing_user' END AS reason
FROM shop_events
WHERE event_time IS NULL OR ({PARSED_TIME_SQL}) IS NULL OR user_id IS NULL"""


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Event days that received rows in files landing after the day.

    The arrival date is the YYYY-MM-DD date in the landing file's name.
    Only rows Silver keeps are considered.
    """
    raw = table(spark, root, RAW)
    arrival = F.to_date(F.try_to_timestamp(
        F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), F.lit("yyyy-MM-dd")))
    kept = (raw.select(parse_event_time("event_time").alias("ts"), "user_id",
                       arrival.alias("arrival"))
            .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
            .select(utc_date("ts").alias("event_date"), "arrival"))
    per_day = kept.groupBy("event_date").agg(
        F.count_if(F.col("arrival") > F.col("event_date")).alias("late_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.max("arrival").alias("last_arrival"))
    return per_day.where(F.col("late_rows") > 0)


LATE_ARRIVALS_SQL = f"""
WITH {SILVER_ROWS_SQL},
a AS (SELECT event_date,
             try_strptime(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d')::DATE
               AS arrival
      FROM silver_rows)
SELECT event_date, count(*) FILTER (WHERE arrival > event_date)::BIGINT AS late_rows,
       count(*)::BIGINT AS total_rows, max(arrival) AS last_arrival
FROM a GROUP BY event_date
HAVING count(*) FILTER (WHERE arrival > event_date) > 0"""


# --------------------------------------------------- analysis summaries

def clean_for_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The analysis frame of the raw events (cleaned, deduplicated, enriched)."""
    return build_analysis_frame(table(spark, root, RAW))


CLEAN_FOR_ANALYSIS_SQL = f"WITH {ANALYSIS_SQL}\nSELECT * FROM analysis"


def event_type_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Events per type in the analysis frame, most frequent first."""
    return exploration.value_frequency(_analysis(spark, root), "event_type")


EVENT_TYPE_FREQUENCY_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT event_type, count(*)::BIGINT AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, event_type) AS INTEGER) AS rank
FROM analysis WHERE event_type IS NOT NULL GROUP BY event_type"""


def event_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Each event type's fraction of typed events in the analysis frame."""
    return exploration.value_share(_analysis(spark, root), "event_type")


EVENT_TYPE_SHARE_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT event_type, count(*) / sum(count(*)) OVER () AS share
FROM analysis WHERE event_type IS NOT NULL GROUP BY event_type"""


def events_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Analysis-frame events per UTC date."""
    df = _analysis(spark, root).where(F.col("date").isNotNull())
    return exploration.count_by(df, "date")


EVENTS_PER_DAY_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT date, count(*)::BIGINT AS n FROM analysis WHERE date IS NOT NULL GROUP BY date"""


def events_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Analysis-frame events per UTC hour of day, pooled over days."""
    df = _analysis(spark, root).where(F.col("hour_of_day").isNotNull())
    return exploration.count_by(df, "hour_of_day")


EVENTS_PER_HOUR_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT hour_of_day, count(*)::BIGINT AS n FROM analysis WHERE hour_of_day IS NOT NULL
GROUP BY hour_of_day"""


def events_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Events, active dates and events per date for each weekday."""
    df = _analysis(spark, root).where(F.col("date").isNotNull())
    per_date = df.groupBy("day_of_week", "date").agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy("day_of_week").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("days")) \
        .withColumn("per_day", F.col("n") / F.col("days"))


EVENTS_PER_WEEKDAY_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT day_of_week, count(*)::BIGINT AS n, count(DISTINCT date)::BIGINT AS days,
       count(*) / count(DISTINCT date) AS per_day
FROM analysis WHERE date IS NOT NULL GROUP BY day_of_week"""


def top_brands(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k brands with most events, placeholder for missing brands left out."""
    return exploration.top_k(_analysis(spark, root), "brand", k, exclude="unknown")


TOP_BRANDS_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT brand, n, CAST(row_number() OVER (ORDER BY n DESC, brand) AS INTEGER) AS rank
FROM (SELECT brand, count(*)::BIGINT AS n FROM analysis WHERE brand <> 'unknown' GROUP BY brand)
ORDER BY n DESC, brand LIMIT 15"""


def top_categories(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k main categories with most events, placeholder left out."""
    return exploration.top_k(_analysis(spark, root), "main_category", k, exclude="unknown")


TOP_CATEGORIES_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT main_category, n,
       CAST(row_number() OVER (ORDER BY n DESC, main_category) AS INTEGER) AS rank
FROM (SELECT main_category, count(*)::BIGINT AS n FROM analysis
      WHERE main_category <> 'unknown' GROUP BY main_category)
ORDER BY n DESC, main_category LIMIT 15"""


def funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events at each funnel stage: view, cart, purchase."""
    return exploration.funnel_counts(_analysis(spark, root))


FUNNEL_COUNTS_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT s.step, s.stage, count(a.event_type)::BIGINT AS n
FROM (VALUES (1, 'view'), (2, 'cart'), (3, 'purchase')) s(step, stage)
LEFT JOIN analysis a ON a.event_type = s.stage
GROUP BY s.step, s.stage"""


def funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    """View-to-cart, cart-to-purchase and view-to-purchase rates in percent."""
    return exploration.funnel_rates(_analysis(spark, root))


_RATES = """
       (100.0::DOUBLE * c) / nullif(v, 0) AS view_to_cart,
       (100.0::DOUBLE * p) / nullif(c, 0) AS cart_to_purchase,
       (100.0::DOUBLE * p) / nullif(v, 0) AS view_to_purchase"""
FUNNEL_RATES_SQL = f"""
WITH {ANALYSIS_SQL},
f AS (SELECT count(*) FILTER (WHERE event_type = 'view') AS v,
             count(*) FILTER (WHERE event_type = 'cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p FROM analysis)
SELECT {_RATES} FROM f"""


def category_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts and rates per main category of the analysis frame."""
    return exploration.funnel_by(_analysis(spark, root), "main_category")


CATEGORY_FUNNEL_SQL = f"""
WITH {ANALYSIS_SQL},
f AS (SELECT main_category, count(*) FILTER (WHERE event_type = 'view') AS v,
             count(*) FILTER (WHERE event_type = 'cart') AS c,
             count(*) FILTER (WHERE event_type = 'purchase') AS p
      FROM analysis GROUP BY main_category)
SELECT main_category, v::BIGINT AS views, c::BIGINT AS carts, p::BIGINT AS purchases, {_RATES}
FROM f"""


# ---------------------------------------------------------- prices

def price_quantile(spark: SparkSession, root: str, q: float = 0.99) -> DataFrame:
    """Exact ``q`` quantile of analysis-frame prices."""
    value = exact_quantile(_analysis(spark, root), "price", q)
    return spark.createDataFrame([(value,)], "quantile double")


PRICE_QUANTILE_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT quantile_cont(price, 0.99)::DOUBLE AS quantile FROM analysis"""


def trim_above_quantile(spark: SparkSession, root: str, q: float = 0.99) -> DataFrame:
    """Analysis-frame rows priced strictly below the ``q`` price quantile."""
    return distribution.trim_above_quantile(_analysis(spark, root), "price", q)


TRIM_ABOVE_QUANTILE_SQL = f"""
WITH {ANALYSIS_SQL}
SELECT * FROM analysis WHERE price < (SELECT quantile_cont(price, 0.99) FROM analysis)"""


def price_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Counts of analysis-frame prices in equal-width bins."""
    return distribution.histogram(_analysis(spark, root), "price", bins)


PRICE_HISTOGRAM_SQL = f"""
WITH {ANALYSIS_SQL},
p AS (SELECT price::DOUBLE AS v FROM analysis WHERE price IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS m,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS mm
      FROM p HAVING count(*) > 0),
g AS (SELECT i::INTEGER AS bin, m + (i - 1)::DOUBLE * ((mm - m) / 50) AS lo,
             m + i::DOUBLE * ((mm - m) / 50) AS hi FROM b, range(1, 51) t(i))
SELECT bin, lo, hi,
       (SELECT count(*) FROM p WHERE p.v >= g.lo AND (p.v < g.hi OR g.bin = 50))::BIGINT AS n
FROM g"""


def price_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of analysis-frame prices at evenly spaced points."""
    return distribution.density(_analysis(spark, root), "price", points)


PRICE_DENSITY_SQL = f"""
WITH {ANALYSIS_SQL},
p AS (SELECT price::DOUBLE AS v FROM analysis WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS m, max(v) AS mm FROM p),
k AS (SELECT n, sd * pow(n, -0.2) AS h, m, mm FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT i::INTEGER AS point, m + (i - 1)::DOUBLE * ((mm - m) / 199) AS x, h, n
      FROM k, range(1, 201) t(i))
SELECT point, x, sum(exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, p GROUP BY point, x, h, n"""


def price_box_stats(spark: SparkSession, root: str, q: float = 0.99) -> DataFrame:
    """Box-plot figures of analysis-frame prices below the ``q`` quantile."""
    return distribution.box_stats(_analysis(spark, root), "price", q)


PRICE_BOX_STATS_SQL = f"""
WITH {ANALYSIS_SQL},
p AS (SELECT price AS v FROM analysis WHERE price IS NOT NULL),
k AS (SELECT v FROM p WHERE v < (SELECT quantile_cont(v, 0.99) FROM p)),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.75) AS q3 FROM k),
w AS (SELECT q1, med, q3,
             (SELECT min(v) FROM k WHERE v >= q1 - 1.5 * (q3 - q1)) AS low,
             (SELECT max(v) FROM k WHERE v <= q3 + 1.5 * (q3 - q1)) AS high FROM q)
SELECT q1::DOUBLE AS q1, med::DOUBLE AS median, q3::DOUBLE AS q3, low, high,
       (SELECT count(*) FROM k WHERE v < low OR v > high)::BIGINT AS outliers
FROM w"""


def approx_top_products(spark: SparkSession, root: str, threshold: float = 0.01,
                        error: float = 0.001) -> DataFrame:
    """Most viewed products of the raw events, from per-task summaries of 1/error counters."""
    raw = table(spark, root, RAW)
    hh = sketches.frequent_values(raw, "product_id", threshold, error,
                                  where=F.col("event_type") == F.lit("view"))
    return hh.select("product_id", F.col("n").alias("views_estimate"))
