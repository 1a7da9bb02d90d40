"""Command line: run the batch job or print a report.

    python -m assayflow batch --data /data/exports --out /data/out
    python -m assayflow batch-csv --projects p.csv --subjects s.csv --samples r.csv --out /data/out
    python -m assayflow report cohort_summary --data /data/exports [--rows 50]

``--master`` and ``--checkpoint-dir`` configure a local session; on a cluster, submit with
spark-submit and the cluster's settings instead.
"""

from __future__ import annotations

import argparse
import sys

from assayflow.plans import anomaly, batch, deliveries, gaps, merge, profiles, search, summaries, validation
from assayflow.session import build_session

REPORT_MODULES = (summaries, profiles, search, gaps, deliveries, anomaly, merge, validation, batch)


def _report(name: str):
    for module in REPORT_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and not name.endswith("_frame"):
            return job
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="assayflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    batch_parquet = sub.add_parser("batch", help="batch job over a folder of Parquet exports")
    batch_parquet.add_argument("--data", required=True)
    batch_parquet.add_argument("--out", required=True)
    batch_csv = sub.add_parser("batch-csv", help="batch job over three headed CSV exports")
    for name in ("projects", "subjects", "samples", "out"):
        batch_csv.add_argument(f"--{name}", required=True)
    batch_csv.add_argument("--ragged", help="folder for records with too many fields, which otherwise fail the job")
    report = sub.add_parser("report", help="print one report of a folder of Parquet exports")
    report.add_argument("name")
    report.add_argument("--data", required=True)
    report.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, extra=extra)
    if args.command == "batch":
        merged = batch.run_sample_batch(spark, args.data, args.out)
        print(f"merged samples written: {merged.count()}")
    elif args.command == "batch-csv":
        merged = batch.run_sample_batch_csv(spark, args.projects, args.subjects, args.samples, args.out, args.ragged)
        print(f"merged samples written: {merged.count()}")
    else:
        _report(args.name)(spark, args.data).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
