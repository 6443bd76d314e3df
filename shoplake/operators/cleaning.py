"""Cleaning rules for the two event paths.

Silver (the batch pipeline) keeps every row that has a parseable time and a
user, duplicates included.  The analysis frame (the exploration path) drops
rows without a session, fills missing brand and category with a
placeholder and removes exact duplicates.  Both paths start from the same
raw events and differ on purpose; see the table in the README.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import (
    day_of_week, hour_of_day, id_to_string, main_category, parse_event_time, utc_date,
)
from shoplake.schema import EVENT_COLUMNS, UNKNOWN

log = logging.getLogger(__name__)


def drop_null_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row when any of ``cols`` is NULL."""
    return df.na.drop(how="any", subset=list(cols))


def drop_null_sessions(df: DataFrame, col: str = "user_session") -> DataFrame:
    """Drop rows that carry no session."""
    return drop_null_keys(df, [col])


def fill_unknown(df: DataFrame, cols: Iterable[str] = ("category_code", "brand"),
                 value: str = UNKNOWN) -> DataFrame:
    """Replace NULL text in ``cols`` by a placeholder."""
    return df.na.fill(value, subset=list(cols))


def equal_rows_together(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Shuffle ``df`` so that rows equal in ``cols`` share a task, ready to be grouped.

    Spark would group each task's rows before the shuffle too.  That removes
    little where most rows differ, yet holds all rows of a task in memory, and a
    scan can't split the row groups of a file.  After the shuffle the rows of a
    task are bounded by the advisory partition size.  Floating columns don't
    choose the task, as equal values (0.0 and -0.0) can differ in their bits.
    """
    exact = (T.StringType, T.IntegralType, T.DateType, T.TimestampType)
    keys = [F.col(f"`{c}`") for c in cols if isinstance(df.schema[c].dataType, exact)]
    return df.repartition(*keys) if keys else df


def drop_duplicates(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Keep one row per group of rows equal in ``cols`` (all columns by default).

    NULL equals NULL.  A group of copies meets in one task, which holds one row
    of it.
    """
    cols = list(cols or df.columns)
    return equal_rows_together(df, cols).dropDuplicates(cols)


def stamp_date(df: DataFrame, day: str, col: str = "processing_date") -> DataFrame:
    """Add the run date as a constant date column."""
    return df.withColumn(col, F.lit(day).cast("date"))


# ---------------------------------------------------------------- Silver rules

def with_parsed_time(raw: DataFrame, col: str = "event_time") -> DataFrame:
    """Replace the event-time text by the parsed instant (NULL when malformed)."""
    return raw.withColumn(col, parse_event_time(col))


def to_silver(raw: DataFrame) -> DataFrame:
    """Raw events to Silver rows.

    Parses ``event_time``, drops rows whose time or user is missing, and adds
    ``event_date``, the UTC date of the event.  Every other column, extra
    ones included, passes through unchanged; duplicates stay.
    """
    parsed = with_parsed_time(raw)
    kept = parsed.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    return kept.withColumn("event_date", utc_date("event_time"))


def rejection_reason(time_text: Column | str = "event_time",
                     user: Column | str = "user_id") -> Column:
    """Why Silver drops a raw row, or NULL when it keeps it.

    'missing_time' for NULL text, 'bad_time' for text that does not parse,
    'missing_user' for a parseable time without a user.
    """
    text = F.col(time_text) if isinstance(time_text, str) else time_text
    uid = F.col(user) if isinstance(user, str) else user
    return (F.when(text.isNull(), F.lit("missing_time"))
            .when(parse_event_time(text).isNull(), F.lit("bad_time"))
            .when(uid.isNull(), F.lit("missing_user")))


def silver_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that Silver drops, unchanged, each with its ``reason``."""
    return (raw.withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull()))


# --------------------------------------------------------------- analysis frame

def analysis_base(raw: DataFrame) -> DataFrame:
    """The nine event columns after the analysis cleaning, before deduplication.

    Drops sessionless rows, fills missing category and brand with
    'unknown', parses the time (malformed text becomes NULL and the row
    stays) and turns ``category_id`` into its exact digits.
    """
    df = raw.select(*EVENT_COLUMNS)
    df = drop_null_sessions(df)
    df = fill_unknown(df, ["category_code", "brand"])
    return df.select(
        parse_event_time("event_time").alias("event_time"),
        "event_type", "product_id",
        id_to_string("category_id").alias("category_id"),
        "category_code", "brand", "price", "user_id", "user_session")


def enrich(df: DataFrame) -> DataFrame:
    """Add main_category, day_of_week, hour_of_day and date."""
    return df.select(
        "*",
        main_category("category_code").alias("main_category"),
        day_of_week("event_time").alias("day_of_week"),
        hour_of_day("event_time").alias("hour_of_day"),
        utc_date("event_time").alias("date"))


def analysis_frame(raw: DataFrame) -> DataFrame:
    """Cleaned, deduplicated and enriched events for exploration."""
    return enrich(drop_duplicates(analysis_base(raw)))
