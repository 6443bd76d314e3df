"""Parquet sinks for Silver, quarantine and analysis snapshots."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def parquet_sink(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the whole output at ``path`` with ``df``, optionally partitioned.

    Static overwrite is asked for on the write itself, so partitions absent
    from ``df`` go too, whatever the session's default mode.  Rows are
    rebalanced by the partition column first, so that a partition gets a few
    full files instead of one from every task.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def snapshot_sink(df: DataFrame, folder: str, prefix: str = "analysis") -> tuple[int, str]:
    """Write ``df`` to a folder named after its row count; returns (rows, path).

    The frame is persisted (memory, then disk), counted from the cache and
    written from the cache, so it is computed once.  Blocks lost with an
    executor are recomputed from the lineage.
    """
    owned = df.storageLevel == StorageLevel.NONE
    cached = df.persist(StorageLevel.MEMORY_AND_DISK) if owned else df
    try:
        rows = cached.count()
        path = f"{folder.rstrip('/')}/{prefix}_{rows}_rows"
        cached.write.mode("errorifexists").parquet(path)
    finally:
        if owned:
            cached.unpersist()
    return rows, path
