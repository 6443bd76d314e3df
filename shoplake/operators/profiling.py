"""Table profiling: shape, column info, missing values, summaries, duplicates.

Every profile is one aggregation over the table, whatever the number of
columns, then a small reshape of the single result row with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.cleaning import equal_rows_together
from shoplake.operators.quantiles import exact_quantiles

_FLOATING = (T.FloatType, T.DoubleType)


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, _FLOATING)


def _missing(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, col) else c.isNull()


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (every duplicate counted) and ``cols``."""
    return df.agg(F.count(F.lit(1)).alias("rows")) \
        .select("rows", F.lit(len(df.columns)).cast("long").alias("cols"))


def column_info(df: DataFrame) -> DataFrame:
    """Name, 1-based position, lower-case type and non-missing count per column.

    NaN counts as missing in floating columns.
    """
    counts = df.agg(*[F.count_if(~_missing(df, c)).alias(f"c{i}")
                      for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                        F.col(f"c{i}").alias("non_null"))
               for i, c in enumerate(df.columns)]
    return counts.select(F.inline(F.array(*entries)))


def missing_counts(df: DataFrame) -> list[Column]:
    """One aggregate per column counting its missing values, named by column."""
    return [F.count_if(_missing(df, c)).alias(c) for c in df.columns]


def null_counts(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Missing values per column (NULL, or NaN for floating columns).

    Empty text is a value, not a missing one.  With ``stage`` the rows carry
    that label, so profiles before and after cleaning can be unioned.
    """
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(f"c{i}")
                      for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("nulls"))
               for i, c in enumerate(df.columns)]
    out = counts.select(F.inline(F.array(*entries)))
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "column", "nulls")
    return out


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max per column.

    Identifiers are summarised as numbers.  Quartiles interpolate linearly
    at position p*(count-1); see :func:`exact_quantiles` for how they are
    computed without gathering a column in one task.  The one-row
    statistics are computed once and also give the quantile selection its
    counts and bounds.
    """
    stats = df.agg(*[agg for c in cols for agg in (
        F.count(c).alias(f"{c}__count"),
        F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
        F.min(F.col(c).cast("double")).alias(f"{c}__min"),
        F.max(F.col(c).cast("double")).alias(f"{c}__max"))]).first()
    known = {c: (int(stats[f"{c}__count"]), stats[f"{c}__min"], stats[f"{c}__max"]) for c in cols}
    quartiles = {(r["column"], r["p"]): r["value"] for r in exact_quantiles(
        df, cols, [0.25, 0.5, 0.75], reuse=False, known=known).collect()}
    rows = [(c, int(stats[f"{c}__count"]), stats[f"{c}__mean"], stats[f"{c}__std"],
             stats[f"{c}__min"], quartiles[(c, 0.25)], quartiles[(c, 0.5)],
             quartiles[(c, 0.75)], stats[f"{c}__max"]) for c in cols]
    return df.sparkSession.createDataFrame(
        rows, "column string, count bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL count, distinct count, commonest value and its frequency per column.

    Values compare exactly.  A tie for the commonest value goes to the
    smallest value in code-point order.  The values of all columns are
    counted in one distributed aggregation; per column only running sums
    and a (count, value) maximum are kept, so no column's values gather in
    one task.
    """
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols]))).where(F.col("value").isNotNull())
    per_value = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = per_value.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("top"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(F.broadcast(summary), "column", "left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        F.col("top.value").alias("top"),
        (-F.col("top.neg_n")).alias("freq")))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows checked and copies beyond the first of each group of equal rows.

    NULL equals NULL.  Equal rows meet in one task and are counted per group,
    then ``sum(k - 1)``; ``count(distinct ...)`` would skip rows that hold a
    NULL.
    """
    groups = equal_rows_together(df, df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("k"))
    return groups.agg(F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("rows_checked"),
                      F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("long").alias("duplicates"))
