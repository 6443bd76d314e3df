"""Spark session settings shared by every job.

All calendar logic (event dates, hours, weekdays, weeks) is defined in UTC,
so every entry point pins the session time zone.  Jobs that write output
or cut lineage use a shared work folder taken from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC calendar, adaptive execution
# (partition coalescing and skew-join splitting), and Parquet timestamps in
# microseconds so that time-range filters can skip row groups.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Sizes of tasks, unless the session names its own.  Small pieces of files keep
# scans short.  Shuffles start with as many partitions as Spark can write straight
# to disk (spark.shuffle.sort.bypassMergeThreshold); with more it holds a task's
# rows in memory to sort them.  Adaptive execution merges the small ones.
TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
}


def build_session(master: str | None = None, app_name: str = "shoplake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    # Checkpoint files written by cut_lineage() are removed once the
    # DataFrame that owns them is no longer referenced.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session that someone else created."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in TASK_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


# State store for streaming aggregations: RocksDB keeps state on local disk
# instead of the JVM heap, and changelog checkpointing uploads only changes.
# Counting the rows of the state would look up each key once more per write.
STREAMING_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def prepare_streaming_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names one.

    A checkpoint remembers its state store, so this applies to new queries.
    """
    for key, value in STREAMING_STATE_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Output of jobs run without an explicit target goes there.  The folder must be visible to every executor, so there is no
    machine-local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or an object store)")
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once so that several branches of a plan reuse it.

    With a checkpoint folder (``spark.checkpoint.dir``, read from the
    session) the rows are written there by ``checkpoint()``, which survives
    the loss of executors and cuts the lineage.  Without one the rows are
    persisted in memory and on disk instead.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root.rstrip("/") + "/lineage")
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/shoplake/{name}-{uuid.uuid4().hex[:12]}"
