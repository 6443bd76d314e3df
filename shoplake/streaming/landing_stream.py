"""Stream landed CSV files, kept whole, into typed rows and quarantine.

Each landed file is read as one text value (``wholetext``), so its lines
keep their numbers; line 0 is the header.  Every micro-batch is parsed with
the batch rules of :mod:`shoplake.sources.landing` inside ``foreachBatch``
and written to one folder per batch id, replaced when a batch is replayed,
so each line lands exactly once across restarts.  The file source's
checkpoint makes a restart read only files not processed before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.session import prepare
from shoplake.sources import landing
from shoplake.sources.files import source_name


def landed_lines(spark: SparkSession, landing_dir: str,
                 max_files_per_trigger: int | None = 1000) -> DataFrame:
    """(source_file, line_no, line) of files landing in ``landing_dir``, as a stream."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir)
    body = F.regexp_replace(F.col("value"), "\\n\\z", "")
    return files.select(source_name().alias("source_file"),
                        F.posexplode(F.split(body, "\n")).alias("line_no", "line")) \
        .withColumn("line_no", F.col("line_no").cast("long"))


def _batch_writer(events_dir: str, quarantine_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            events, bad = landing.bind_lines(batch)
            events.write.mode("overwrite").parquet(f"{events_dir}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def start_landing_ingest(spark: SparkSession, landing_dir: str, events_dir: str,
                         quarantine_dir: str, checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = 1000) -> StreamingQuery:
    """Start the landed-files stream; typed rows and bad lines go to their folders."""
    prepare(spark)
    writer = (landed_lines(spark, landing_dir, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_batch_writer(events_dir, quarantine_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows written by the stream to ``folder``, without the batch id."""
    return spark.read.parquet(folder).drop("batch_id")
