"""Run a streamed total as a job.

    python -m callboard.streaming country_product_units --source /landing/deals \\
        --checkpoint /shared/cp/country_product --changelog /shared/totals/country_product [--csv]
        [--every "1 minute"] [--max-files 100] [--compact]

Without ``--every`` the stream processes the files that have arrived and stops (for scheduled
runs); ``--compact`` then snapshots the totals so later reads skip the older batches.
"""

from __future__ import annotations

import argparse
import sys

from callboard.schemas import DEALS, SALES_FEED
from callboard.streaming import daily_sales, reports
from callboard.streaming.running_totals import compact_changelog, sales_stream

# Streamed totals over sales by name: how to start them, and their keys and schema.
STREAMS = {
    "country_product_units": (
        reports.start_country_product_units, reports.COUNTRY_PRODUCT_KEYS, reports.COUNTRY_PRODUCT_SCHEMA
    ),
    "caller_units": (reports.start_caller_units, reports.CALLER_KEYS, reports.CALLER_SCHEMA),
    "country_caller_units": (
        reports.start_country_caller_units, reports.COUNTRY_CALLER_KEYS, reports.COUNTRY_CALLER_SCHEMA
    ),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m callboard.streaming", description="Run a streamed total.")
    parser.add_argument("stream", choices=sorted([*STREAMS, "daily_sales"]))
    parser.add_argument("--source", required=True, help="folder where sales files arrive")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder in shared storage")
    parser.add_argument("--changelog", required=True, help="folder of per-batch changes")
    parser.add_argument("--csv", action="store_true", help="the arriving files are CSV exports")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--every", default=None, help='keep running with this trigger, e.g. "1 minute"')
    parser.add_argument("--compact", action="store_true", help="snapshot the totals after a one-off run")
    args = parser.parse_args(argv)
    from callboard.session import build_session

    spark = build_session("callboard-stream-" + args.stream)
    if args.stream == "daily_sales":
        start, arriving = daily_sales.start_daily_sales, SALES_FEED
    else:
        (start, keys, schema), arriving = STREAMS[args.stream], DEALS
    sales = sales_stream(spark, args.source, args.max_files, "csv" if args.csv else "parquet", arriving)
    if args.every:
        query = start(sales, args.checkpoint, args.changelog, available_now=False, processing_time=args.every)
    else:
        query = start(sales, args.checkpoint, args.changelog)
    query.awaitTermination()
    if args.compact and not args.every and args.stream == "daily_sales":
        daily_sales.compact_daily_sales(spark, args.changelog)
    elif args.compact and not args.every:
        compact_changelog(spark, args.changelog, keys, schema)
    return 0


if __name__ == "__main__":
    sys.exit(main())
