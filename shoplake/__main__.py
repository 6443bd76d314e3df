"""Command-line jobs, for ``spark-submit`` or ``python -m shoplake``.

    python -m shoplake bronze-to-silver --input /landing --output /lake/silver
    python -m shoplake silver-to-gold --input /lake/silver --output /lake/gold \\
        --processing-date 2024-03-15 [--serving-catalog-path /lake/serving]
    python -m shoplake run-for-date --input /landing --silver /lake/silver \\
        --gold /lake/gold --processing-date 2024-03-15
    python -m shoplake backfill --input /lake/silver --output /lake/gold
    python -m shoplake restate-day --input /lake/silver --output /lake/gold \\
        --processing-date 2024-02-02
    python -m shoplake audit --silver /lake/silver --gold /lake/gold
    python -m shoplake ingest --landing /landing --output /lake/silver_stream \\
        --checkpoint /lake/_checkpoints/silver

The serving export runs when SHOPLAKE_SERVING_URL is set, or when a catalog
folder is given.  Spark settings (master, memory, checkpoint folder) come
from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import logging
import sys

from shoplake.plans import layers
from shoplake.session import build_session
from shoplake.sources.serving import ServingTarget
from shoplake.streaming import ingest


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoplake", description="Shop clickstream layer jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("bronze-to-silver", help="clean raw events into Silver")
    p.add_argument("--input", required=True, help="landed CSV files (or a Parquet copy)")
    p.add_argument("--output", required=True, help="Silver folder, replaced")
    p.add_argument("--format", choices=["csv", "parquet"], default=None)

    for name, text in (("silver-to-gold", "one day of Gold from Silver, then the serving table"),
                       ("restate-day", "recompute one Gold day, leaving other days as they are")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--input", required=True, help="Silver folder")
        p.add_argument("--output", required=True, help="Gold root folder")
        p.add_argument("--processing-date", required=True, help="YYYY-MM-DD")
        p.add_argument("--serving-catalog-path", default=None)

    p = sub.add_parser("run-for-date", help="raw events to Silver to one Gold day")
    p.add_argument("--input", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)
    p.add_argument("--processing-date", required=True)
    p.add_argument("--format", choices=["csv", "parquet"], default=None)
    p.add_argument("--serving-catalog-path", default=None)

    p = sub.add_parser("backfill", help="Gold for every day present in Silver")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("audit", help="readability, rows and schema of Silver and Gold")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)

    p = sub.add_parser("ingest", help="stream landed CSV files into Silver")
    p.add_argument("--landing", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=1000)
    p.add_argument("--continuous", action="store_true",
                   help="keep running on a one-minute trigger instead of stopping when done")
    return parser


def main(argv: list[str] | None = None, spark=None) -> int:
    """Run one job; returns a process exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = spark or build_session(app_name=f"shoplake-{args.job}")

    def serving(path):
        target = ServingTarget.from_env(catalog_path=path)
        return target if (target.url or target.catalog_path) else None

    if args.job == "bronze-to-silver":
        layers.bronze_to_silver(spark, args.input, args.output, args.format)
    elif args.job == "silver-to-gold":
        layers.silver_to_gold(spark, args.input, args.output, args.processing_date,
                              serving(args.serving_catalog_path))
    elif args.job == "restate-day":
        layers.restate_gold_day(spark, spark.read.parquet(args.input), args.output,
                                args.processing_date)
    elif args.job == "run-for-date":
        layers.run_for_date(spark, args.input, args.silver, args.gold, args.processing_date,
                            serving(args.serving_catalog_path), args.format)
    elif args.job == "backfill":
        layers.gold_backfill(spark, spark.read.parquet(args.input), args.output)
    elif args.job == "audit":
        layers.layer_audit(spark, args.silver, args.gold).show(truncate=False)
    elif args.job == "ingest":
        query = ingest.start_silver_ingest(
            spark, args.landing, args.output, args.checkpoint,
            available_now=not args.continuous,
            max_files_per_trigger=args.max_files_per_trigger,
            processing_time="1 minute" if args.continuous else None)
        query.awaitTermination()
    logging.getLogger("shoplake").info("%s done", args.job)
    return 0


if __name__ == "__main__":
    sys.exit(main())
