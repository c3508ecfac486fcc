"""Run one job from the command line and write its result.

    spark-submit retentio/cli.py churn_scores s3://bucket/cx-workbook --out s3://bucket/cx-out/scores
    spark-submit retentio/cli.py tier_summary /data/cx --show

The job names are those of `retentio.plans.jobs`, `retentio.streaming.refresh`
and `retentio.streaming.ingest`. The result is written as Parquet (replacing
the target folder) or printed with --show.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def find_job(name: str):
    from retentio.plans import jobs
    from retentio.streaming import ingest, refresh

    for module in (jobs, refresh, ingest):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one churn-engine job over a source folder.")
    parser.add_argument("job", help="job name, for example churn_scores or alert_list")
    parser.add_argument("root", help="folder holding the five source sheets")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="folder to write the result to, as Parquet")
    target.add_argument("--show", action="store_true", help="print the first rows instead")
    parser.add_argument("--rows", type=int, default=20, help="rows printed with --show")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"retentio-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.root)
    if args.show:
        result.show(args.rows, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
