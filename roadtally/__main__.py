"""Command line: run the layers, one job, or the streaming ingest.

Run with ``spark-submit`` (or ``python -m roadtally`` on a machine with Spark):

    python -m roadtally layers --data DIR --silver DIR --gold DIR [--from-lines]
    python -m roadtally job NAME --data DIR [--out DIR]
    python -m roadtally ingest --landing DIR --bronze DIR --silver DIR --checkpoint DIR [--continuous]

The session comes from ``SparkSession.builder.getOrCreate()``, so master and
settings are whatever ``spark-submit`` or the environment provides.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from roadtally.plans import jobs, layers
from roadtally.session import read_lines, read_raw_tables
from roadtally.sources.parquet import write_table
from roadtally.streaming import ingest


def job_names() -> list[str]:
    """Names of the jobs runnable from the command line."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roadtally", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    lay = sub.add_parser("layers", help="raw tables (or delivered lines) to Silver to Gold")
    source = lay.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder holding <table>.parquet")
    source.add_argument("--csv", help="folder of delivered text files")
    lay.add_argument("--silver", required=True)
    lay.add_argument("--gold", required=True)
    lay.add_argument("--from-lines", action="store_true", help="parse csv_lines instead of the raw tables")

    job = sub.add_parser("job", help="run one job and show or write its result")
    job.add_argument("name", choices=job_names())
    job.add_argument("--data", required=True)
    job.add_argument("--out", help="write the result as Parquet here instead of showing it")

    ing = sub.add_parser("ingest", help="stream landing files of delivered lines into Bronze and Silver")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--bronze", required=True)
    ing.add_argument("--silver", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("roadtally").getOrCreate()
    if args.command == "layers":
        if args.csv:
            summary = layers.delivered_files_to_gold(spark, args.csv, args.silver, args.gold)
        elif args.from_lines:
            summary = layers.lines_to_gold(read_lines(spark, args.data), args.silver, args.gold)
        else:
            summary = layers.run_all_layers(read_raw_tables(spark, args.data), args.silver, args.gold)
        summary.show(truncate=False)
    elif args.command == "job":
        result = getattr(jobs, args.name)(spark, args.data)
        if args.out:
            write_table(result, args.out)
        else:
            result.show(50, truncate=False)
    else:
        lines = ingest.read_landing_lines(spark, args.landing)
        if args.continuous:
            bronze = ingest.start_bronze_ingest(lines, args.bronze, args.checkpoint, available_now=False)
            silver = ingest.start_silver_from_bronze(spark, args.bronze, args.silver, args.checkpoint, available_now=False)
            spark.streams.awaitAnyTermination()
            for q in bronze + silver:
                q.stop()
        else:
            report = ingest.run_silver_ingest(spark, args.landing, args.bronze, args.silver, args.checkpoint)
            report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
