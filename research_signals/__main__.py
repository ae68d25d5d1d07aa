"""Run one job from the command line.

    spark-submit --py-files research_signals.zip research_signals/__main__.py <job> <tables_folder> ...
    python -m research_signals <job> <tables_folder> [--out PATH] [--show N]

Without --out the first rows are shown; with --out the result is written as a
new Parquet table at PATH (an existing PATH is an error, nothing is replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from research_signals import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="research_signals", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("tables", help="folder holding feed_pages, paper_records, repo_records, doc_snapshots")
    parser.add_argument("--out", help="write the result as a new Parquet table here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default for batch runs)")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"research_signals {args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = catalogue[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
