"""Reading register tables and locating the shared work folder of a session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadtally.tables import CSV_LINES_SCHEMA, SPECS, TABLE_ORDER


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder laid out as ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw register table, its declared columns in declared order."""
    spec = SPECS[name]
    return spark.read.parquet(table_path(data_dir, name)).select(*spec.columns)


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four raw register tables of a data folder."""
    return {name: read_raw(spark, data_dir, name) for name in TABLE_ORDER}


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of delivered text lines of a data folder."""
    cols = [f.name for f in CSV_LINES_SCHEMA.fields]
    return spark.read.parquet(table_path(data_dir, "csv_lines")).select(*cols)


def shared_root(spark: SparkSession) -> str:
    """The folder for tables that jobs write on their way: ``spark.checkpoint.dir``, else the warehouse folder.

    On a cluster every executor must reach it.  Jobs leave what they write
    there, since their results are read from it; whoever owns the session
    clears the folder when no result is needed any more.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
