"""Command line: run the early default batch over a folder of input tables.

    python -m duewatch <input-folder> [--as-of YYYY-MM-DD] [--tolerance-days N]

Writes the stage tables under the session's ``spark.checkpoint.dir`` and
prints the report's row count and its duplicate check.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from duewatch.config import RunConfig
from duewatch.plans import batch


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="duewatch", description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="folder holding the six input tables as Parquet")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=RunConfig().as_of,
                        help="run date; closing dates must fall before it")
    parser.add_argument("--tolerance-days", type=int, default=RunConfig().tolerance_days)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("duewatch").getOrCreate()
    cfg = RunConfig(as_of=args.as_of, tolerance_days=args.tolerance_days)
    result = batch.run_batch(spark, args.folder, cfg)
    print(f"report rows: {result.report.count()}")
    result.duplicate_check.show(20, truncate=False)


if __name__ == "__main__":
    main()
