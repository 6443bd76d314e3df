"""Bounded-memory estimates: distinct users and most viewed products."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import utc_date
from shoplake.session import cut_lineage


def approx_unique_users(events: DataFrame, precision: int = 12) -> DataFrame:
    """Rows (exact) and estimated distinct users per day and product.

    Sketches merge, so memory does not grow with the number of users.  A
    sketch takes a few bytes per user while users are few and 2**precision
    counters at most, with a relative standard error of 1.04 / sqrt(2**precision),
    1.6% by default.  Repeated rows never change a sketch.
    """
    users = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(precision))), F.lit(0))
    return events.groupBy(utc_date("event_time").alias("event_date"), "product_id").agg(
        F.count(F.lit(1)).alias("events"), users.cast("long").alias("approx_users"))


def _misra_gries(k: int):
    """Per-task summary: at most ``k`` counters over the task's values.

    Whenever more than ``k`` values are counted, the (k+1)-th largest count
    is taken off every counter and counters at zero are dropped (the
    mergeable form of the Misra-Gries summary).  Each counter then
    undercounts by at most (rows seen) / (k + 1).  The task's row count is
    emitted as an extra row flagged ``is_total``.
    """
    def summarize(batches):
        counters: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for value, c in pdf["v"].value_counts(dropna=False).items():
                key = None if value is None or (isinstance(value, float) and math.isnan(value)) \
                    else value
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {v: c - cut for v, c in counters.items() if c > cut}
        yield pd.DataFrame({"v": list(counters) + [None],
                            "n": list(counters.values()) + [rows],
                            "is_total": [False] * len(counters) + [True]})
    return summarize


def frequent_values(events: DataFrame, col: str, threshold: float = 0.01,
                    error: float = 0.001, where=None) -> DataFrame:
    """Values of ``col`` holding at least ``threshold`` of the rows, from small summaries.

    Each task summarises its rows in at most ceil(1/error) counters; the
    summaries (tasks x counters rows) are merged by value and reduced once
    more by the (k+1)-th largest merged count.  Every estimate lies within
    ``error`` * N below the true count, so reporting estimates of at least
    (threshold - error) * N returns every value with ``threshold`` * N rows
    and none below (threshold - error) * N.  NULL is a value of its own.
    Values travel as text, so 64-bit identifiers keep every digit.
    """
    k = int(math.ceil(1 / error))
    src = events.where(where) if where is not None else events
    text = src.select(F.col(col).cast("string").alias("v"))
    partial = cut_lineage(text.mapInPandas(_misra_gries(k), "v string, n long, is_total boolean"))
    total = partial.where(F.col("is_total")).agg(F.sum("n").alias("N")).first()["N"] or 0
    merged = (partial.where(~F.col("is_total")).groupBy("v").agg(F.sum("n").alias("n")))
    ranked = merged.orderBy(F.desc("n")).limit(k + 1).collect()
    cut = ranked[k]["n"] if len(ranked) > k else 0
    cutoff = (Decimal(str(threshold)) - Decimal(str(error))) * total
    kind = src.schema[col].dataType
    return (merged.select(F.col("v").cast(kind).alias(col), (F.col("n") - F.lit(cut)).alias("n"))
            .where((F.col("n") > 0) & (F.col("n") >= F.lit(cutoff))))
