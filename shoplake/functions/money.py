"""Exact money arithmetic and rates.

Prices carry two decimals.  Summing them as doubles makes the last digits
depend on the order in which partitions are merged, so sums run on
decimals with a scale of two and are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type prices are summed in: 18 integer digits and cents.
CENTS_TYPE = "decimal(20,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(value: Column | str) -> Column:
    """A price as an exact two-decimal number."""
    return _col(value).cast(CENTS_TYPE)


def money_sum(value: Column | str) -> Column:
    """Exact sum of amounts, as a double; NULLs add nothing, all-NULL gives NULL."""
    return F.sum(to_cents(value)).cast("double")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * _col(numerator), _col(denominator).cast("double"))
