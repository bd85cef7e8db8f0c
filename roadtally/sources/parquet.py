"""Parquet tables of the Silver and Gold layers.

Writes replace the whole target: ``mode("overwrite")`` with static partition
overwrite set on the writer, so a rerun after a stop removes whatever a
partial run left, including partitions it no longer produces.  Before a
partitioned write, rows can be ``balanced`` on the partition column: adaptive
execution then cuts each partition value into files of about the advisory size,
however skewed the values are, instead of every task writing a small file into
every folder.  Rows read from stored files come in large parts already, and are
written without that shuffle.
Unpartitioned writes keep the row order of their input.  Reads use the
declared schema, so partition columns come back with their declared type and
an empty partitioned table reads as zero rows instead of failing inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def balanced(df: DataFrame, partition_by: str | None) -> DataFrame:
    """``df`` dealt by the partition column, if there is one, so that few files are written."""
    return df.hint("rebalance", partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; columns come back in declared order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
