"""Exact quantiles by distributed selection.

``percentile`` in Spark merges a map of every distinct value into one final
task, which does not hold for identifier columns at scale.  Instead the
ranks wanted (p*(n-1), rounded down and up) are located by counting:

1. one aggregation gives count, min and max of every column;
2. a value range holding a wanted rank is cut into equal-width buckets and
   counted per bucket, with each bucket's smallest and largest value (a
   bounded table: ranges x buckets rows).  The bucket holding the rank
   becomes the new range; this repeats while a range still holds more than
   ``max_rows`` rows and more than one value, so clustered values with a
   far outlier are narrowed down instead of landing in one task;
3. each final range is ranked on its own (a window per range over its
   distinct values) and the values at the wanted ranks come back.

Each pass reads the table once, whatever the number of columns and ranges.
Values are compared as doubles, which is also what is returned: turning
them into doubles keeps their order, so the value at a rank is the same.
Quantiles interpolate linearly at 0-based position p*(n-1), as pandas,
NumPy and DuckDB's ``quantile_cont`` do.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096
# Rows a final range may hold; such a range is ranked in one task.
DEFAULT_MAX_ROWS = 2_000_000


def _bucket(value: Column, lo: float, hi: float, buckets: int) -> Column:
    if hi <= lo:
        return F.lit(0)
    scaled = F.floor((value - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(buckets)))
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(buckets - 1)).cast("int")


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    pos = p * (n - 1)
    k0 = math.floor(pos)
    frac = pos - k0
    k1 = min(k0 + 1, n - 1) if frac > 0 else k0
    return k0, k1, frac


def _range_values(df: DataFrame, ranges: list[tuple[str, float, float]], buckets: int) -> DataFrame:
    """``rid``, ``bucket`` and ``v`` of every value in each (column, low, high), from one scan."""
    entries = []
    for rid, (c, lo, hi) in enumerate(ranges):
        v = F.col(c).cast("double")
        entries.append(F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), F.struct(
            F.lit(rid).alias("rid"), _bucket(v, lo, hi, buckets).alias("bucket"), v.alias("v"))))
    return df.select(F.explode(F.array(*entries)).alias("e")).where("e is not null").select("e.*")


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    buckets: int = DEFAULT_BUCKETS, reuse: bool = True,
                    max_rows: int = DEFAULT_MAX_ROWS,
                    known: dict[str, tuple[int, float | None, float | None]] | None = None
                    ) -> DataFrame:
    """Exact quantiles of each column's non-NULL values, repeats counted.

    Returns ``(column, p, value)`` with one row per column and probability;
    ``value`` is a double, NULL when the column has no values.  With
    ``reuse`` the selected columns are persisted (memory, then disk) for
    the passes, which pays off when ``df`` is derived through a shuffle; a
    plain Parquet scan is cheaper to read again.  ``known`` passes each
    column's (count, min, max) when the caller has them already, which
    saves the first pass.
    """
    if reuse:
        cached = df.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return _exact_quantiles(cached, cols, probs, buckets, max_rows, known)
        finally:
            cached.unpersist()
    return _exact_quantiles(df, cols, probs, buckets, max_rows, known)


def _exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     buckets: int, max_rows: int, known=None) -> DataFrame:
    spark = df.sparkSession
    probs = [float(p) for p in probs]
    if known is None:
        row = df.agg(*[a for i, c in enumerate(cols) for a in (
            F.count(c).alias(f"n{i}"),
            F.min(F.col(c).cast("double")).alias(f"lo{i}"),
            F.max(F.col(c).cast("double")).alias(f"hi{i}"))]).first()
        known = {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}
    stats = {f"{k}{i}": v for i, c in enumerate(cols)
             for k, v in zip(("n", "lo", "hi"), known[c])}
    sizes = {c: int(stats[f"n{i}"]) for i, c in enumerate(cols)}

    # For every wanted (column, rank): the value range holding it, the
    # number of values before the range, and the rows in the range.
    state: dict[tuple[str, int], tuple[float, float, int, int]] = {}
    for i, c in enumerate(cols):
        if sizes[c] == 0:
            continue
        for p in probs:
            for k in _ranks(sizes[c], p)[:2]:
                state[(c, k)] = (stats[f"lo{i}"], stats[f"hi{i}"], 0, sizes[c])

    while True:
        ranges = sorted({(c, lo, hi) for (c, _), (lo, hi, _, rows) in state.items()
                         if rows > max_rows and lo < hi})
        if not ranges:
            break
        counts = (_range_values(df, ranges, buckets).groupBy("rid", "bucket")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax")))
        per_range: dict[int, list] = {}
        for row in counts.collect():
            per_range.setdefault(row["rid"], []).append(row)
        for rid, (c, lo, hi) in enumerate(ranges):
            rows = sorted(per_range.get(rid, []), key=lambda r: r["bucket"])
            for (col, k), (slo, shi, before, n) in list(state.items()):
                if (col, slo, shi) != (c, lo, hi) or n <= max_rows:
                    continue
                start = before
                for r in rows:
                    if k < start + r["n"]:
                        state[(col, k)] = (r["vmin"], r["vmax"], start, int(r["n"]))
                        break
                    start += r["n"]

    found: dict[tuple[str, int], float] = {}
    final = sorted({(c, lo, hi) for (c, _), (lo, hi, _, _) in state.items() if lo < hi})
    places = []
    for (c, k), (lo, hi, before, _) in state.items():
        if lo == hi:
            found[(c, k)] = lo
        else:
            places.append((final.index((c, lo, hi)), k - before, c, k))
    if places:
        w = (Window.partitionBy("rid").orderBy("v")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = (_range_values(df, final, 1).groupBy("rid", "v").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("end", F.sum("n").over(w)))
        # Two ranks at most for each column and probability.
        wanted = F.broadcast(spark.createDataFrame(places, "rid int, place long, column string, k long"))
        hits = ranked.join(wanted, "rid").where(
            (F.col("place") >= F.col("end") - F.col("n")) & (F.col("place") < F.col("end")))
        for row in hits.select("column", "k", "v").collect():
            found[(row["column"], row["k"])] = row["v"]

    out = []
    for c in cols:
        n = sizes[c]
        for p in probs:
            if n == 0:
                out.append((c, p, None))
                continue
            k0, k1, frac = _ranks(n, p)
            lo, hi = found[(c, k0)], found[(c, k1)]
            out.append((c, p, lo if k0 == k1 else lo + frac * (hi - lo)))
    return spark.createDataFrame(out, "column string, p double, value double")


def exact_quantile(df: DataFrame, col: str, p: float, reuse: bool = True) -> float | None:
    """One exact quantile as a Python float (None without values)."""
    return exact_quantiles(df, [col], [p], reuse=reuse).first()["value"]
