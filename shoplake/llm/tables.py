"""Table access, Arrow batches and intermediate tables of the text operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import prepare, run_folder

# Rows per Arrow batch: texts can be long, so a batch holds few of them.
BATCH_ROWS = 256

# Removes the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``, with the session set for long texts."""
    prepare_text(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def prepare_text(spark: SparkSession) -> None:
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: later steps survive the loss of executors without
    computing ``df`` again.  The shuffle files of the write go at once; else they
    would fill the disk until the driver collects its garbage.
    """
    path, conf = run_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows (NULL: empty)."""
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def texts(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column, NULL as the empty text."""
    return (t or "" for t in column.to_pylist())


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Add a number that tells repeated rows apart.

    The number follows from the place of a row in its partition, and Spark may
    deal files to partitions anew in each pass.  Write the result before more
    than one pass reads the numbers.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
