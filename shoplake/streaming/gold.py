"""Keep Silver, Gold and the serving table current while raw files land.

Each micro-batch writes its rows into Silver under their own day and its
batch id, recomputes Gold for just the days it touched, and exports the
latest day.  Every step replaces its own output, so a batch that is replayed
after a failure leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.cleaning import to_silver
from shoplake.operators.metrics import product_metrics
from shoplake.schema import GOLD_KEYS, GOLD_METRICS, SILVER_SCHEMA
from shoplake.session import prepare
from shoplake.sources.gold import read_gold, write_gold_days
from shoplake.sources.serving import ServingTarget, export_serving
from shoplake.streaming.ingest import landed_events

_STORED = T.StructType([*SILVER_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def read_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Silver rows written by the stream, with the batch that brought them."""
    return spark.read.schema(_STORED).parquet(silver_dir)


def _updater(silver_dir: str, gold_root: str, serving: ServingTarget | None):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A landed file holds few days, so rows are written where they are read,
        # without a shuffle of the whole batch.
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(silver_dir))
        silver = read_silver(spark, silver_dir)
        days = [r["event_date"] for r in
                silver.where(F.col("batch_id") == batch_id).select("event_date").distinct().collect()]
        if not days:
            return
        gold = product_metrics(silver.where(F.col("event_date").isin(days)),
                               by=[F.col("event_date").alias("processing_date")])
        write_gold_days(gold.select(*GOLD_KEYS, *GOLD_METRICS, "processing_date"), gold_root)
        if serving is not None:
            latest = silver.agg(F.max("event_date")).first()[0]
            export_serving(read_gold(spark, gold_root, latest, latest), serving)
    return update


def start_gold_on_arrival(spark: SparkSession, landing_dir: str, silver_dir: str, gold_root: str,
                          checkpoint_dir: str, serving: ServingTarget | None = None,
                          max_files_per_trigger: int | None = 1000,
                          available_now: bool = True) -> StreamingQuery:
    """Start the landing -> Silver -> Gold -> serving table stream."""
    prepare(spark)
    silver = to_silver(landed_events(spark, landing_dir, max_files_per_trigger))
    writer = (silver.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_updater(silver_dir, gold_root, serving)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
