"""Erase users from Silver and Gold, as a deletion request demands."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.metrics import product_metrics
from shoplake.schema import GOLD_KEYS, GOLD_METRICS
from shoplake.session import prepare
from shoplake.sources.gold import write_gold_days, write_gold_partition

log = logging.getLogger(__name__)


def erase_users(spark: SparkSession, silver_path: str, gold_root: str, users: DataFrame) -> DataFrame:
    """Remove all events of ``users`` (user_id) and correct the Gold days they touched.

    One pass over the users and dates of Silver finds the days that hold such
    events.  Only these days are read in full and written again, in Gold and
    then in Silver; files of other days stay as they are.  Returns the days
    with their number of erased rows.

    Gold comes first, so a run that fails is simply repeated: as long as
    Silver holds events of the users, their days are found again.  Erasing
    the same users once more finds no day and changes nothing.
    """
    prepare(spark)
    silver = spark.read.parquet(silver_path)
    gone = users.select("user_id").where("user_id is not null").distinct()
    days = (silver.select("user_id", "event_date").join(gone.withColumn("gone", F.lit(True)), "user_id", "left")
            .groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"), F.count("gone").alias("erased_rows"))
            .where("erased_rows > 0").collect())
    emptied = [d["event_date"] for d in days if d["rows"] == d["erased_rows"]]
    shrunk = [d["event_date"] for d in days if d["rows"] > d["erased_rows"]]

    kept = silver.where(F.col("event_date").isin(shrunk)).join(gone, "user_id", "left_anti").select(*silver.columns)
    nothing = silver.where(F.lit(False))
    if shrunk:
        gold = product_metrics(kept, by=[F.col("event_date").alias("processing_date")])
        write_gold_days(gold.select(*GOLD_KEYS, *GOLD_METRICS, "processing_date"), gold_root)
    for day in emptied:
        write_gold_partition(product_metrics(nothing), gold_root, day)
    if shrunk:
        # Dynamic overwrite puts the new files of a day in place only once all are written.
        (kept.hint("rebalance", "event_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(silver_path))
    for day in emptied:
        nothing.drop("event_date").write.mode("overwrite").parquet(f"{silver_path.rstrip('/')}/event_date={day}")
    for d in days:
        log.info("erased %d of %d events of %s", d["erased_rows"], d["rows"], d["event_date"])
    return spark.createDataFrame([(d["event_date"], d["erased_rows"]) for d in days],
                                 "event_date date, erased_rows long")
