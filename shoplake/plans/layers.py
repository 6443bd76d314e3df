"""Layer jobs: Bronze -> Silver -> Gold, backfills, restatements and audits.

Each job takes its input and output locations as arguments.  Counts are
taken with ``Observation`` while data is written, so no job scans its
input twice.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import utc_date
from shoplake.operators.cleaning import (
    analysis_frame, rejection_reason, silver_rejects, to_silver,
)
from shoplake.operators.metrics import product_metrics
from shoplake.operators.profiling import missing_counts, null_counts
from shoplake.schema import EVENT_COLUMNS, GOLD_KEYS, GOLD_METRICS
from shoplake.session import cut_lineage, prepare
from shoplake.sources import landing
from shoplake.sources.files import read_events
from shoplake.sources.gold import read_gold, write_gold_days, write_gold_partition
from shoplake.sources.serving import ServingTarget, export_serving
from shoplake.sources.sinks import parquet_sink, snapshot_sink

log = logging.getLogger(__name__)


def _rows(name: str) -> tuple[Observation, F.Column]:
    return Observation(name), F.count(F.lit(1)).alias("rows")


# ------------------------------------------------------------ Bronze -> Silver

def bronze_to_silver(spark: SparkSession, input_path: str, output_path: str,
                     fmt: str | None = None) -> dict[str, int]:
    """Clean raw events into Silver, partitioned by ``event_date``.

    Reads CSV (or Parquet) by column name, parses times, drops rows with no
    time or user and replaces the Silver folder.  Returns the row counts
    before and after cleaning, observed during the single write pass.
    Malformed time text becomes NULL and is dropped; it never fails the job.
    """
    prepare(spark)
    raw = read_events(spark, input_path, fmt)
    before, count_before = _rows("bronze_rows")
    after, count_after = _rows("silver_rows")
    silver = to_silver(raw.observe(before, count_before)).observe(after, count_after)
    parquet_sink(silver, output_path, partition_by="event_date")
    counts = {"rows_before": int(before.get["rows"]), "rows_after": int(after.get["rows"])}
    log.info("bronze_to_silver %s -> %s: %d rows in, %d kept", input_path, output_path,
             counts["rows_before"], counts["rows_after"])
    return counts


def quarantine_bad_rows(spark: SparkSession, input_path: str, output_path: str,
                        fmt: str | None = None) -> DataFrame:
    """Write the raw rows Silver rejects, with their reason, apart from Silver."""
    prepare(spark)
    raw = read_events(spark, input_path, fmt)
    parquet_sink(silver_rejects(raw), output_path)
    return spark.read.parquet(output_path)


# -------------------------------------------------------------- Silver -> Gold

def silver_day(silver: DataFrame, day: str | dt.date) -> DataFrame:
    """Silver rows of one UTC day.

    The ``event_date`` condition prunes partitions of a partitioned Silver
    (or skips row groups of a flat file); the time range is the exact rule
    and becomes a pushed-down timestamp filter.
    """
    start = F.lit(str(day)).cast("date")
    return silver.where(
        (F.col("event_date") == start)
        & (F.col("event_time") >= start.cast("timestamp"))
        & (F.col("event_time") < F.date_add(start, 1).cast("timestamp")))


def silver_to_gold(spark: SparkSession, silver_path: str, gold_root: str, day: str | dt.date,
                   serving: ServingTarget | None = None) -> DataFrame:
    """Compute one day of Gold, replace that day's folder, then export it.

    Only day ``day`` of Silver is read.  The day's event count is logged
    from an observation on the aggregation input.  Gold Parquet is written
    before the serving export, and the export reads the written folder, so
    either step can be rerun on its own.
    """
    prepare(spark)
    silver = spark.read.parquet(silver_path)
    obs, count = _rows("day_events")
    day_rows = silver_day(silver, day).observe(obs, count)
    gold = product_metrics(day_rows)
    write_gold_partition(gold, gold_root, day)
    log.info("silver_to_gold %s: %d events", day, int(obs.get["rows"]))
    written = read_gold(spark, gold_root, day, day)
    if serving is not None:
        export_serving(written, serving)
    return written


def run_for_date(spark: SparkSession, input_path: str, silver_path: str, gold_root: str,
                 day: str | dt.date, serving: ServingTarget | None = None,
                 fmt: str | None = None) -> DataFrame:
    """Raw events to Silver, then Silver to that day's Gold and serving table.

    Both steps replace their own output, so a failed run is repeated
    without duplicating anything.
    """
    bronze_to_silver(spark, input_path, silver_path, fmt)
    return silver_to_gold(spark, silver_path, gold_root, day, serving)


def gold_backfill(spark: SparkSession, silver: DataFrame, gold_root: str) -> DataFrame:
    """Rebuild Gold for every day present in ``silver`` in one job.

    One aggregation keyed by (day, product, category, brand) and one write
    with dynamic partition overwrite: each day in the input gets its folder
    replaced, days outside the input keep their files.
    """
    prepare(spark)
    obs = Observation("backfill_days")
    gold = product_metrics(silver, by=[utc_date("event_time").alias("processing_date")])
    gold = gold.select(*GOLD_KEYS, *GOLD_METRICS, "processing_date")
    observed = gold.observe(obs, F.min("processing_date").alias("first"),
                            F.max("processing_date").alias("last"))
    write_gold_days(observed, gold_root)
    first, last = obs.get["first"], obs.get["last"]
    if first is None:
        return read_gold(spark, gold_root).where(F.lit(False))
    return read_gold(spark, gold_root, first, last)


def restate_gold_day(spark: SparkSession, silver: DataFrame, gold_root: str,
                     day: str | dt.date) -> DataFrame:
    """Recompute one day from Silver and replace only that day's Gold folder.

    Old rows of the day go even when Silver has no events for it.  Returns
    the whole Gold table after the run.
    """
    prepare(spark)
    write_gold_partition(product_metrics(silver_day(silver, day)), gold_root, day)
    return read_gold(spark, gold_root)


def restate_stale_days(spark: SparkSession, silver: DataFrame, gold_root: str) -> DataFrame:
    """Replace just the Gold days that disagree with Silver.

    All days are recomputed in one aggregation.  A day of Silver is stale
    when its Gold rows are missing or differ in any value (revenue to the
    cent); the partitions of stale days are replaced and the files of all
    other days stay.  Returns the whole Gold table after the run; a second
    run finds no stale day.
    """
    prepare(spark)
    fresh = cut_lineage(product_metrics(silver, by=[utc_date("event_time").alias("processing_date")])
                        .select(*GOLD_KEYS, *GOLD_METRICS, "processing_date"))

    def signed(gold: DataFrame, sign: int) -> DataFrame:
        cents = F.round(F.col("total_revenue") * 100).cast("long").alias("total_revenue")
        return gold.select(*[cents if c == "total_revenue" else c for c in fresh.columns],
                           F.lit(sign).alias("sign"))

    days = fresh.select("processing_date").distinct()
    stale = cut_lineage(signed(fresh, 1).unionByName(signed(read_gold(spark, gold_root), -1))
                        .groupBy(*fresh.columns).agg(F.sum("sign").alias("sign")).where("sign != 0")
                        .select("processing_date").distinct()
                        .join(days, "processing_date", "left_semi"))
    write_gold_days(fresh.join(stale, "processing_date", "left_semi").select(*fresh.columns), gold_root)
    return read_gold(spark, gold_root)


def landing_to_gold(spark: SparkSession, lines: DataFrame, silver_path: str, gold_root: str,
                    quarantine_path: str) -> DataFrame:
    """Landed CSV lines to Silver by event date and Gold by day, in one run.

    Lines that cannot become Silver rows go to the quarantine with file,
    line number and reason: malformed lines, files without a complete
    header, and events without a valid time or user.
    """
    prepare(spark)
    events, malformed = landing.bind_lines(lines, need_headers=False)
    parquet_sink(to_silver(events), silver_path, partition_by="event_date")
    rejected = events.select("source_file", "line_no", rejection_reason().alias("reason"))
    parquet_sink(malformed.select("source_file", "line_no", "reason")
                 .unionByName(rejected.where("reason is not null")), quarantine_path)
    return gold_backfill(spark, spark.read.parquet(silver_path), gold_root)


# ------------------------------------------------------------------ Audit

def _schema_text(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def layer_audit(spark: SparkSession, silver_path: str, gold_path: str,
                sample_rows: int = 5) -> DataFrame:
    """Readability, row count, schema and sample rows of Silver and Gold.

    An unreadable layer is reported (status 'unreadable', the error logged)
    and the check goes on.  An empty Gold layer reports only its count.
    """
    rows = []
    for layer, path in (("silver", silver_path), ("gold", gold_path)):
        try:
            df = spark.read.parquet(path)
            n = df.count()
        except Exception as err:
            # Missing folders, corrupt files and permission errors all make a
            # layer unreadable; the audit reports them and checks the next layer.
            log.warning("layer %s at %s is unreadable: %s", layer, path, err)
            rows.append((layer, "unreadable", None, None))
            continue
        schema = None if (layer == "gold" and n == 0) else _schema_text(df.schema)
        if n > 0:
            for sample in df.take(sample_rows):
                log.info("%s sample: %s", layer, sample)
        rows.append((layer, "ok", n, schema))
    out_schema = "layer string, status string, rows bigint, schema string"
    return spark.createDataFrame(rows, out_schema)


# -------------------------------------------------------- Analysis frame

def clean_for_analysis(raw: DataFrame, report: bool = True) -> DataFrame:
    """Build and persist the analysis frame, reporting what the cleaning did.

    The frame is persisted (memory, spilling to disk) under the very plan
    that summaries of the same events use, so Spark answers them from it until
    it is unpersisted; lost blocks are recomputed.  With ``report``, missing
    values per column before and after cleaning and the number of duplicates
    are logged: one pass over the raw events besides the one that fills the
    frame.
    """
    frame = analysis_frame(raw).persist(StorageLevel.MEMORY_AND_DISK)
    if report:
        events = raw.select(*EVENT_COLUMNS)
        before = events.agg(*missing_counts(events), F.count("user_session").alias("rows_checked")).first().asDict()
        rows = frame.count()
        after = null_counts(frame.select(*EVENT_COLUMNS), "clean").collect()
        log.info("analysis frame: %d rows, %d duplicates removed", rows, before.pop("rows_checked") - rows)
        log.info("missing values before: %s", before)
        log.info("missing values after: %s", {r["column"]: r["nulls"] for r in after})
    return frame


def analysis_snapshot(frame: DataFrame, folder: str) -> DataFrame:
    """Save the analysis frame as Parquet in a folder named with its row count."""
    rows, path = snapshot_sink(frame, folder)
    return frame.sparkSession.createDataFrame([(rows, path)], "rows bigint, path string")
