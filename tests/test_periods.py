"""Users and prices over periods against exact answers, within the error that summaries allow."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import table_dir
from shoplake.operators import periods
from shoplake.plans import shopper_reports


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def rows(request, spark):
    """(folder or None, events) with many users a day where they are made up."""
    if request.param != "made up":
        folder = table_dir(request.param)
        return spark.read.parquet(f"{folder}/shopper_events.parquet")
    return spark.range(600_000).selectExpr(
        "timestamp'2024-05-01 00:00:00' + make_dt_interval(cast(id % 20 as int)) event_time",
        "if(id % 3 = 0, null, 'toys.cars') category_code",
        "if(id % 20 < 10, hash(id) % 60000, 30000 + hash(id) % 90000) user_id", "round(rand(4) * 100, 2) price")


def days(events, col):
    found = defaultdict(lambda: defaultdict(list))
    frame = events.selectExpr("split_part(category_code, '.', 1) c", "date(event_time) d", f"{col} v").toPandas()
    for (c, d), group in frame.groupby(["c", "d"], dropna=False):
        found[c if isinstance(c, str) else None][d] = group["v"]
    return found


def over(own, last, first, until=0):
    return [own[last - dt.timedelta(k)] for k in range(until, first) if last - dt.timedelta(k) in own]


def test_users_over_a_week(rows):
    found = days(rows, "user_id")
    result = periods.users_over_period(periods.daily_users(rows)).collect()
    assert len(result) == sum(map(len, found.values()))
    for r in result:
        own = found[r["main_category"]]
        now, before = (set().union(*map(set, over(own, r["event_date"], *p))) for p in ((7,), (14, 7)))
        assert abs(r["users"] - len(now)) <= max(1, 0.05 * len(now))
        assert abs(r["users_before"] - len(before)) <= max(1, 0.05 * len(before))
        assert abs(r["returning_users"] - len(now & before)) <= max(1, 0.05 * len(now | before))


def test_prices_over_four_weeks(rows):
    found = days(rows.where("price is not null"), "price")
    result = periods.prices_over_period(periods.daily_prices(rows)).collect()
    assert len(result) == sum(map(len, found.values()))
    for r in result:
        prices = np.sort(np.concatenate(over(found[r["main_category"]], r["event_date"], 28)))
        n = len(prices)
        assert r["n"] == n
        for name, p in periods.QUANTILES.items():
            low, high = np.searchsorted(prices, r[name]) + 1, np.searchsorted(prices, r[name], "right")
            assert low <= high, "the value is no price of the period"
            assert low <= math.ceil((p + 0.01) * n) and high >= math.floor((p - 0.01) * n)


def test_repeated_rows_never_change_the_users(rows):
    once = periods.users_over_period(periods.daily_users(rows)).collect()
    twice = periods.users_over_period(periods.daily_users(rows.unionAll(rows))).collect()
    assert sorted(once, key=str) == sorted(twice, key=str)


def test_reports_answer_from_stored_summaries(spark):
    for report in (shopper_reports.users_over_period, shopper_reports.prices_over_period):
        plan = report(spark, table_dir("sf0.001"))._jdf.queryExecution().toString()
        assert "shopper_events" not in plan and "daily_" in plan
