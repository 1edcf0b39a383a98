"""Command line for the report job.

    python -m retestlens.plans.report_job --source LOG --output ROOT \\
        [--site north] [--start "2025-07-07 07:00:00"] [--end "2025-08-09 07:00:00"]

or ``spark-submit --py-files retestlens.zip retestlens/plans/report_job.py ...``
on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from retestlens.operators.params import DEFAULT_END, DEFAULT_START, TOP_N
from retestlens.plans.jobs import report_job


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Build the retry and retest reports from a raw inspection log.")
    p.add_argument("--source", required=True, help="raw log (Parquet file or folder, any Hadoop URI)")
    p.add_argument("--output", required=True, help="root folder for the two report folders")
    p.add_argument("--site", default="north", help="factory site, used in the output folder names")
    p.add_argument("--start", default=DEFAULT_START, help="window start, UTC, inclusive")
    p.add_argument("--end", default=DEFAULT_END, help="window end, UTC, inclusive")
    p.add_argument("--top-n", type=int, default=TOP_N, help="how many highest-volume models to analyse")
    p.add_argument("--load-dates", type=int, nargs=2, metavar=("FIRST", "LAST"), help="load dates (yyyyMMdd) to read")
    p.add_argument("--stations", nargs="+", help="station codes to analyse; all if left out")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("retest-report").getOrCreate()
    dates = tuple(args.load_dates) if args.load_dates else None
    report_job(
        spark,
        args.source,
        args.output,
        args.site,
        args.start,
        args.end,
        top_n=args.top_n,
        load_dates=dates,
        stations=args.stations,
    )
    spark.stop()


if __name__ == "__main__":
    main()
