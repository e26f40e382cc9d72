"""The daily run as a program for ``spark-submit``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from playcf.operators.similarity import SIMILARITY_MEASURES
from playcf.plans.daily import DailyConfig, first_day, run_daily
from playcf.sinks.bulk_files import write_bulk_files
from playcf.sinks.writers import write_elasticsearch
from playcf.sources.tables import read_play_log
from playcf.sources.usage_log import read_usage_log


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__)
    log = parser.add_mutually_exclusive_group(required=True)
    log.add_argument("--source", help="folder that holds play_log.parquet")
    log.add_argument("--table", help="catalogue name of the usage log")
    parser.add_argument("--store", required=True, help="lasting folder, shared by all executors, for the run's tables")
    parser.add_argument("--as-of", required=True, help="day of the run, yyyy-mm-dd")
    parser.add_argument("--method", default="cooccurrence", choices=sorted(SIMILARITY_MEASURES))
    parser.add_argument("--neighbours", type=int, default=8, help="neighbours kept per game")
    parser.add_argument("--keep-days", type=int, default=30, help="days that stored recommendations are kept")
    parser.add_argument("--shares-table", help="catalogue name for the usage shares, replaced by each run")
    parser.add_argument("--shares-buckets", type=int, help="keep that table in so many buckets by user, for joins without a shuffle")
    parser.add_argument("--elasticsearch", metavar="NODES", help="also index the recommendations there")
    parser.add_argument("--bulk-files", metavar="FOLDER", help="also write them to this new folder, as files to load into an index")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = arguments().parse_args(argv)
    spark = SparkSession.builder.appName("daily recommendations").getOrCreate()
    config = DailyConfig(as_of=args.as_of, method=args.method, k=args.neighbours)
    raw = spark.table(args.table) if args.table else read_play_log(spark, args.source)
    recs = run_daily(
        read_usage_log(raw, since=first_day(config)), config, args.store,
        keep_days=args.keep_days, shares_name=args.shares_table, shares_buckets=args.shares_buckets,
    )
    if args.elasticsearch:
        write_elasticsearch(recs, options={"es.nodes": args.elasticsearch})
    if args.bulk_files:
        write_bulk_files(recs, args.bulk_files)


if __name__ == "__main__":
    main()
