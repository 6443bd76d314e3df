"""Price distributions: quantile cut-off, histogram, density and box plot.

The figures behind the charts are computed as Spark aggregations; only
scalars (bounds, quantiles) and the fixed-size result tables reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.quantiles import exact_quantile, exact_quantiles
from shoplake.session import cut_lineage


def trim_above_quantile(df: DataFrame, col: str = "price", q: float = 0.99) -> DataFrame:
    """Rows whose ``col`` lies strictly below its exact ``q`` quantile.

    Rows with a NULL value go; with no values at all nothing is kept.
    ``df`` is computed once, for the quantile and the rows alike.
    """
    df = cut_lineage(df)
    cutoff = exact_quantile(df, col, q, reuse=False)
    if cutoff is None:
        return df.where(F.lit(False))
    return df.where(F.col(col) < F.lit(cutoff))


def _values(df: DataFrame, col: str) -> DataFrame:
    """The values of one column as doubles ``v``, computed once for several passes."""
    return cut_lineage(df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v")))


def histogram(df: DataFrame, col: str = "price", bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    Bin i spans [lo, hi) with lo = m + (i-1)w and hi = m + i*w; the maximum
    falls in the last bin.  Equal minimum and maximum widen the range by
    0.5 each way.  All bins are returned, empty ones with n = 0; there are
    no rows without values.  The bin of each value is computed from the
    same lo/hi doubles that are reported, so no value lands outside the
    bin it is shown in.
    """
    spark = df.sparkSession
    values = _values(df, col)
    bounds = values.agg(F.min("v").alias("m"), F.max("v").alias("M")).first()
    if bounds["m"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    m, big_m = float(bounds["m"]), float(bounds["M"])
    if m == big_m:
        m, big_m = m - 0.5, big_m + 0.5
    w = (big_m - m) / bins

    def lo_of(b):
        return F.lit(m) + (b - 1).cast("double") * F.lit(w)

    guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(m)) / F.lit(w)) + 1, F.lit(1)),
                    F.lit(bins)).cast("int")
    fixed = (F.when((guess > 1) & (F.col("v") < lo_of(guess)), guess - 1)
             .when((guess < bins) & (F.col("v") >= lo_of(guess + 1)), guess + 1)
             .otherwise(guess))
    counts = values.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", lo_of(F.col("bin")).alias("lo"),
                    (F.lit(m) + F.col("bin").cast("double") * F.lit(w)).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def density(df: DataFrame, col: str = "price", points: int = 200) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced values.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample deviation).
    Values are counted first, so the work is distinct values x points, and
    each task sums its share of the grid before the (points-row) shuffle.
    No rows when s is 0 or undefined.
    """
    spark = df.sparkSession
    values = _values(df, col)
    st = values.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                    F.min("v").alias("m"), F.max("v").alias("M")).first()
    n, s = int(st["n"]), st["s"]
    if n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], "point int, x double, density double")
    m, big_m = float(st["m"]), float(st["M"])
    h = s * n ** (-1 / 5)
    step = (big_m - m) / (points - 1)
    norm = n * h * math.sqrt(2 * math.pi)
    weights = values.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    grid = F.sequence(F.lit(1), F.lit(points))
    contrib = weights.select(F.inline(F.transform(grid, lambda i: F.struct(
        i.alias("point"),
        (F.col("w") * F.exp(-F.pow((F.lit(m) + (i - 1).cast("double") * F.lit(step)
                                   - F.col("v")) / F.lit(h), 2) / 2)).alias("k")))))
    return (contrib.groupBy("point").agg(F.sum("k").alias("k"))
            .select(F.col("point").cast("int").alias("point"),
                    (F.lit(m) + (F.col("point") - 1).cast("double") * F.lit(step)).alias("x"),
                    (F.col("k") / F.lit(norm)).alias("density")))


def box_stats(df: DataFrame, col: str = "price", q: float = 0.99) -> DataFrame:
    """Box-plot figures of the values strictly below the ``q`` quantile.

    Quartiles are exact; whiskers end at the most extreme kept values
    within 1.5 IQR of the box; outliers lie beyond the whiskers.
    """
    spark = df.sparkSession
    schema = "q1 double, median double, q3 double, low double, high double, outliers bigint"
    prices = df.select(col).where(F.col(col).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cutoff = exact_quantile(prices, col, q, reuse=False)
        if cutoff is None:
            return spark.createDataFrame([(None, None, None, None, None, 0)], schema)
        kept = prices.where(F.col(col) < F.lit(cutoff))
        quart = {r["p"]: r["value"] for r in
                 exact_quantiles(kept, [col], [0.25, 0.5, 0.75], reuse=False).collect()}
        q1, med, q3 = quart[0.25], quart[0.5], quart[0.75]
        if q1 is None:
            return spark.createDataFrame([(None, None, None, None, None, 0)], schema)
        iqr = q3 - q1
        lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        v = F.col(col)
        # The low whisker is the smallest value at or above the low fence, so
        # the values below it are exactly those below the fence (and likewise
        # above): one aggregation gives whiskers and outliers.
        row = kept.agg(F.min(F.when(v >= F.lit(lo_fence), v)).alias("low"),
                       F.max(F.when(v <= F.lit(hi_fence), v)).alias("high"),
                       F.count_if((v < F.lit(lo_fence)) | (v > F.lit(hi_fence))).alias("o")
                       ).first()
        return spark.createDataFrame([(q1, med, q3, row["low"], row["high"], int(row["o"]))],
                                     schema)
    finally:
        prices.unpersist()


def approx_quantiles(df: DataFrame, col: str = "price",
                     probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                     rank_error: float = 0.001) -> DataFrame:
    """Quantiles within a relative rank error, in one bounded-memory pass.

    Spark's ``percentile_approx`` keeps a Greenwald-Khanna summary per
    task and merges summaries, so memory depends on the accuracy, not on
    the data size.  The accuracy is set ten times finer than the allowed
    error.  Every returned value occurs in the data.
    """
    accuracy = int(math.ceil(10 / rank_error))
    probs = [float(p) for p in probs]
    est = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q"))
    none = F.array(*[F.lit(None).cast("double") for _ in probs])
    return est.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"),
        F.coalesce(F.col("q"), none).alias("value"))))
