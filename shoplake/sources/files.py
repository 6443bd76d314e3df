"""File sources: landed CSV, Parquet tables and a folder of named tables."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schema import EVENT_COLUMNS, RAW_TYPES
from shoplake.sources.landing import header_names


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder (partition columns are discovered)."""
    return spark.read.parquet(path)


def bind_raw_columns(df: DataFrame, keep_extra: bool = True) -> DataFrame:
    """Select the nine event columns by name and give them their raw types.

    Text that is not a number becomes NULL instead of failing the job.
    Columns beyond the nine pass through when ``keep_extra`` is set.
    """
    missing = [c for c in EVENT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"raw events lack the columns {missing}; found {df.columns}")
    cols = []
    for c in EVENT_COLUMNS:
        col = F.col(c)
        if df.schema[c].dataType != RAW_TYPES[c]:
            col = col.try_cast(RAW_TYPES[c])
        cols.append(col.alias(c))
    extra = [c for c in df.columns if c not in EVENT_COLUMNS] if keep_extra else []
    return df.select(*cols, *extra)


def source_name(path_col: str = "_metadata.file_path") -> F.Column:
    """The landing folder's name and the file name, e.g. 'landing/events-...csv'."""
    return F.regexp_extract(F.col(path_col), r"([^/]+/[^/]+)$", 1)


def _plain(uri: str) -> str:
    """A file's address as readers take it; ``file:///a%20b`` and ``file:/a%20b`` are the same file."""
    return re.sub("^file:/+", "file:/", unquote(uri))


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of each header: one pass over the text that keeps a line per file."""
    text = spark.read.text(path)
    line = F.regexp_replace(F.regexp_replace("value", "\r$", ""), "^\ufeff", "")
    named = F.size(F.array_intersect(header_names(line), F.array(*[F.lit(c) for c in EVENT_COLUMNS])))
    found = (text.where((F.col("_metadata.file_block_start") == 0) & F.col("value").contains("event_t"))
             .select(F.col("_metadata.file_path").alias("file"), header_names(line).alias("names"), named.alias("n"))
             .where("n > 1").groupBy("file").agg(F.max(F.struct("n", "names")).alias("header")).collect())
    lacking = [f"{r['file']} has {r['header']['names']}" for r in found if r["header"]["n"] < len(EVENT_COLUMNS)]
    headed = {_plain(r["file"]): tuple(r["header"]["names"]) for r in found}
    others = [f for f in map(_plain, text.inputFiles()) if f not in headed]
    if others and not spark.read.text(others).isEmpty():
        lacking.append(f"no header in one of {others[:20]}")
    if lacking or not headed:
        raise ValueError(f"raw events lack columns: {'; '.join(lacking[:20]) or path}")
    files: dict[tuple[str, ...], list[str]] = {}
    for file, names in headed.items():
        files.setdefault(names, []).append(file)
    return files


def csv_scan(spark: SparkSession, path: str, with_source_file: bool = True) -> DataFrame:
    """Read headed CSV files of raw events, binding each file's columns by its own header.

    Files of one folder may order their columns differently.  Headers are
    looked up first, in one pass that only names and paths leave; then the
    files of each order are read with their own schema, in one pass over all
    data.  A file whose header lacks an event column raises ``ValueError``.
    ``source_file`` records the landing folder and file of each row unless
    the file has such a column itself.  An empty field, quoted or not, is NULL.
    """
    parts = []
    for names, files in _headers(spark, path).items():
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        rows = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
                .csv(files))
        wanted = [F.nullif(F.col(f"_{names.index(c)}"), F.lit("")).alias(c) for c in EVENT_COLUMNS]
        if with_source_file:
            own = F.col(f"_{names.index('source_file')}") if "source_file" in names else F.lit(None)
            wanted.append(F.coalesce(own, source_name()).alias("source_file"))
        parts.append(rows.select(*wanted))
    return bind_raw_columns(reduce(DataFrame.unionByName, parts))


def read_events(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw events from CSV or Parquet; the format follows the path unless given."""
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        return csv_scan(spark, path)
    return bind_raw_columns(spark.read.parquet(path))


def limited(events: DataFrame, n: int, buckets: int = 1024) -> DataFrame:
    """Exactly ``n`` rows of a table, or all if it has fewer, from every task.

    Spark's ``limit`` alone sends all ``n`` rows through one task.  Here rows
    are counted by a hash of their values, and whole buckets are taken, largest
    first, while they fit.  Only what is then lacking, fewer rows than the
    smallest bucket left out, comes from that bucket by ``limit``.
    """
    bucket = F.pmod(F.xxhash64(*events.columns), F.lit(buckets))
    counts = events.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")).collect()
    taken, last, lacking = [], None, n
    for row in sorted(counts, key=lambda r: r["n"], reverse=True):
        if row["n"] <= lacking:
            taken.append(row["bucket"])
            lacking -= row["n"]
        else:
            last = row["bucket"]
    if last is None:
        return events
    return events.where(bucket.isin(taken)).unionByName(events.where(bucket == last).limit(lacking))


def csv_scan_limited(spark: SparkSession, path: str, n: int = 10_000_000,
                     fmt: str | None = None) -> DataFrame:
    """At most ``n`` raw events with their nine columns, for a quick look.

    Which rows come back is open; they are no prefix of the files.  A missing input raises ``FileNotFoundError`` naming the path.
    """
    try:
        events = read_events(spark, path, fmt)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise FileNotFoundError(f"raw events not found at {path}") from err
        raise
    return limited(events.select(*EVENT_COLUMNS), n)
