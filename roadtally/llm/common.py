"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.session import new_work_dir, table_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    same rows instead of computing them again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def with_row_numbers(df: DataFrame, order_by: list[str], name: str = "row_number") -> DataFrame:
    """``df`` with gapless numbers from 0 in the order of ``order_by``.

    A range-partitioned sort gives each task a contiguous part of the order;
    only the row count of each part is gathered, so no task sees all rows.
    Input position breaks ties, which also splits a run of equal keys.
    """
    ordered = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order_by, "_tie").drop("_tie")
    placed = stored(ordered.withColumn("_place", F.monotonically_increasing_id()), "row-numbers")
    # monotonically_increasing_id is (partition << 33) + row within the partition.
    part, within = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    placed = placed.withColumn("_part", part)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_before") + within).drop(
        "_part", "_place", "_before"
    )


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
