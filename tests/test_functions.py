"""Column functions: event-time parsing, categories, money and rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions import (
    day_of_week, hour_of_day, id_to_string, main_category, money_sum, parse_event_time, percent,
    week_start,
)

UTC = dt.timezone.utc


def test_parse_event_time_accepts_the_documented_forms(spark):
    rows = [("2024-03-05 14:02:11 UTC",), ("2024-03-05 14:02:11",),
            ("2024-04-01 00:14:28+01:00",), ("2024-03-05 14:02:11-05:30",)]
    df = spark.createDataFrame(rows, "t string").select(parse_event_time("t").alias("ts"))
    got = [r["ts"].replace(tzinfo=None) for r in df.collect()]
    assert got == [dt.datetime(2024, 3, 5, 14, 2, 11), dt.datetime(2024, 3, 5, 14, 2, 11),
                   dt.datetime(2024, 3, 31, 23, 14, 28), dt.datetime(2024, 3, 5, 19, 32, 11)]


def test_parse_event_time_rejects_everything_else_without_failing(spark):
    bad = ["2024-13-01 00:00:00 UTC", "2024-02-30 10:00:00", "2023-02-29 10:00:00",
           "2024-03-05 24:00:00", "2024-03-05 23:60:00", "N/A", "", "yesterday",
           "03/05/2024 10:11", "2024-03-05 14:02:11 utc", "2024-03-05T14:02:11", None]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    assert df.where(parse_event_time("t").isNotNull()).count() == 0


def test_leap_day_parses(spark):
    df = spark.createDataFrame([("2024-02-29 10:00:00",)], "t string")
    assert df.select(parse_event_time("t").isNotNull()).first()[0]


def test_calendar_columns_are_utc(spark):
    df = spark.createDataFrame([("2024-04-01 00:30:00+01:00",)], "t string") \
        .select(parse_event_time("t").alias("ts"))
    row = df.select(hour_of_day("ts").alias("h"), day_of_week("ts").alias("d"),
                    week_start("ts").alias("w")).first()
    assert row["h"] == 23 and row["d"] == "Sunday" and row["w"] == dt.date(2024, 3, 25)


def test_main_category_takes_text_before_the_first_dot(spark):
    df = spark.createDataFrame([("a.b.c",), ("plain",), (None,), ("",), (".x",)], "c string")
    got = [r[0] for r in df.select(main_category("c")).collect()]
    assert got == ["a", "plain", None, "", ""]


def test_identifier_keeps_all_digits(spark):
    df = spark.createDataFrame([(2053788956491298987,)], "i long")
    assert df.select(id_to_string("i")).first()[0] == "2053788956491298987"


def test_money_sum_is_exact_to_the_cent(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,)] * 10 + [(None,)], "p double")
    assert df.agg(money_sum("p")).first()[0] == 3.0
    empty = spark.createDataFrame([(None,)], "p double")
    assert empty.agg(money_sum("p")).first()[0] is None


def test_percent_is_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(3, 4), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [75.0, None]
    assert df.select(percent(F.lit(3), F.lit(1))).first()[0] == 300.0
