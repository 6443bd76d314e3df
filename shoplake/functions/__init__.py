"""Column expressions built from Spark's JVM-side functions (no Python UDFs)."""

from shoplake.functions.money import money_sum, percent, to_cents
from shoplake.functions.text import id_to_string, main_category
from shoplake.functions.time import (
    EVENT_TIME_PATTERN, day_of_week, hour_of_day, month_start, parse_event_time,
    utc_date, week_start,
)

__all__ = [
    "EVENT_TIME_PATTERN", "parse_event_time", "utc_date", "hour_of_day", "day_of_week",
    "week_start", "month_start", "main_category", "id_to_string", "money_sum", "to_cents",
    "percent",
]
