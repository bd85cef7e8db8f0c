"""Incremental ingestion of delivered lines into Bronze and Silver.

Delivered lines (``line_id, file_name, line_no, line``) land as Parquet files
in a landing folder.  Two chained Structured Streaming stages per file kind:

* Bronze reads the landing folder and appends every parsed data line of its
  kind, typed under the declared schema.  Lines are parsed once.
* Silver reads Bronze's committed output as a stream and appends valid rows
  after a streaming ``dropDuplicates`` on the table's key, so each key is
  written at most once and later versions of a written key are dropped.
  Accidents are split by month, persons by injury code.

Both sinks are Spark's file sink, whose commit log makes each micro-batch
land exactly once, and a file-sink folder read as a stream yields only
committed files.  The key state and source offsets live in the checkpoint
folder, so a stopped run restarts where it stopped and ends as an
uninterrupted one.  The key state grows with the number of distinct keys; at
scale use the RocksDB state store provider.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.operators.cleaning import is_valid, with_derived
from roadtally.sources.delimited import parse_delimited_lines
from roadtally.sources.parquet import read_table
from roadtally.tables import CSV_LINES_SCHEMA, SPECS, TABLE_ORDER


def read_landing_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of delivered lines from a landing folder of Parquet files."""
    reader = spark.readStream.schema(CSV_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, partition_by: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def start_bronze_ingest(
    lines: DataFrame, bronze_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Append the parsed lines of each file kind to its Bronze table."""
    return [
        _start(parse_delimited_lines(lines, SPECS[name]), f"{bronze_dir}/{name}", f"{checkpoint_dir}/bronze_{name}", available_now)
        for name in TABLE_ORDER
    ]


def start_silver_from_bronze(
    spark: SparkSession, bronze_dir: str, silver_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Append the first valid version of each key from Bronze to its Silver table."""
    queries = []
    for name in TABLE_ORDER:
        spec = SPECS[name]
        bronze = spark.readStream.schema(spec.schema).parquet(f"{bronze_dir}/{name}")
        rows = with_derived(bronze.where(is_valid(spec)).dropDuplicates(list(spec.key)), spec)
        queries.append(_start(rows, f"{silver_dir}/{name}", f"{checkpoint_dir}/silver_{name}", available_now, spec.partition_column))
    return queries


def _await_all(queries: list[StreamingQuery]) -> None:
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def ingest_report(spark: SparkSession, bronze_dir: str, silver_dir: str) -> DataFrame:
    """``table_name, raw_rows, clean_rows`` over the committed Bronze and Silver tables."""
    parts = []
    for name in TABLE_ORDER:
        spec = SPECS[name]
        bronze = read_table(spark, f"{bronze_dir}/{name}", spec.schema)
        silver = read_table(spark, f"{silver_dir}/{name}", spec.clean_schema)
        parts.append(bronze.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.col("n").alias("raw_rows"), F.lit(0).cast("long").alias("clean_rows")))
        parts.append(silver.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("raw_rows"), F.col("n").alias("clean_rows")))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("raw_rows").cast("long").alias("raw_rows"), F.sum("clean_rows").cast("long").alias("clean_rows"))


def run_silver_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    silver_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest everything currently in the landing folder through Bronze to Silver, then report."""
    lines = read_landing_lines(spark, landing_dir, max_files_per_trigger)
    _await_all(start_bronze_ingest(lines, bronze_dir, checkpoint_dir))
    _await_all(start_silver_from_bronze(spark, bronze_dir, silver_dir, checkpoint_dir))
    return ingest_report(spark, bronze_dir, silver_dir)
