"""Command line for the batch jobs.

    python -m shoplens report-job  --events <shop_events path> --out <folder>
    python -m shoplens model-job   --events <shop_events path> --out <folder>
    python -m shoplens export      --events <shop_events path> --out <folder>
    python -m shoplens ingest-csv  --lines <event_files path>  --out <folder>
    python -m shoplens merge-rfm   --events <shop_events path> --out <folder>
    python -m shoplens daily       --events <shop_events path> --out <folder>

Under spark-submit, pass this file's path and the same arguments.  The
output folder must be reachable by every executor (HDFS, object store).
"""

from __future__ import annotations

import argparse
import sys

from shoplens.operators.prepare import prepared_events
from shoplens.plans.incremental import buyer_table, merge_new_batches
from shoplens.plans.model_job import run_model_job
from shoplens.plans.reporting import export_reports, partition_sizes, run_report_job, write_daily_partitions
from shoplens.session import build_session
from shoplens.sources import landed_csv
from shoplens.sources.tables import read_event_files, read_shop_events


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=["report-job", "model-job", "export", "ingest-csv", "merge-rfm", "daily"])
    parser.add_argument("--events", help="shop_events table (Parquet, or CSV with --format csv)")
    parser.add_argument("--format", default="parquet", help="format of the events table")
    parser.add_argument("--lines", help="event_files table of landed CSV lines")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(f"shoplens {args.command}", master=args.master)
    if args.command == "ingest-csv":
        load = landed_csv.ingest(read_event_files(spark, args.lines), args.out)
        print(f"load {load or 'none (no new files)'}")
        landed_csv.committed(spark, args.out, "quarantine").groupBy("reason").count().show()
        return 0
    raw = read_shop_events(spark, args.events, fmt=args.format)
    if args.command == "report-job":
        run_report_job(raw, args.out).show(truncate=False)
    elif args.command == "model-job":
        paths = run_model_job(raw, args.out)
        spark.read.parquet(paths["model_card"]).show(truncate=False)
    elif args.command == "export":
        export_reports(raw, args.out).show(truncate=False)
    elif args.command == "merge-rfm":
        version = merge_new_batches(raw, args.out)
        print(f"buyer table version {version}: {buyer_table(spark, args.out).count()} buyers")
    elif args.command == "daily":
        write_daily_partitions(prepared_events(raw), args.out)
        partition_sizes(spark, args.out).orderBy("event_date").show(400)
    return 0


if __name__ == "__main__":
    sys.exit(main())
