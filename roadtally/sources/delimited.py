"""Delimited register files: ``;``-separated, double-quoted, one header line.

Two entry points share one parsing rule:

* ``parse_delimited_lines`` parses a table of landed text lines
  (``file_name, line_no, line``) with ``from_csv``, row by row inside
  whole-stage code, so nothing leaves the JVM;
* ``read_delivered_lines`` gives such a table for a folder of delivered files,
  so files and landed lines are parsed alike, empty lines included.

Both read every field as text first and then type it with a strict rule that
keeps the row: an integer is an optional ``-`` and digits (``" -1"`` is not
one), a float uses a decimal point (``48,85`` is not one); anything else
becomes NULL.  Columns bind by position, never by header name; a short line is
padded with NULLs and extra fields are ignored.  An empty field, quoted or
not, is NULL.  Text keeps its blanks, case and Unicode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtally.functions.text import field_float, field_int
from roadtally.tables import SPECS, TABLE_ORDER, TableSpec

# Options of the delivered format; a quote inside a quoted field is doubled.
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "encoding": "UTF-8"}


def text_schema(spec: TableSpec) -> T.StructType:
    """The declared columns, all read as text."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in spec.schema.fields])


def type_fields(fields: DataFrame, spec: TableSpec) -> DataFrame:
    """Type text fields under the declared schema; a bad value becomes NULL, the row stays."""
    out = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            c = field_int(c)
        elif isinstance(f.dataType, T.FloatType):
            c = field_float(c)
        out.append(c.cast(f.dataType).alias(f.name))
    return fields.select(*out)


def lines_of_kind(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Data lines of one file kind: file name starts with the kind's prefix, header skipped."""
    return lines.where(F.col("file_name").startswith(spec.file_prefix) & (F.col("line_no") > 1))


def split_fields(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Fields of each data line of a kind, as text, bound by position."""
    schema = text_schema(spec)
    parsed = lines_of_kind(lines, spec).select(F.from_csv(F.col("line"), schema.simpleString(), CSV_OPTIONS).alias("_r"))
    return parsed.select(*[F.col("_r").getField(c).alias(c) for c in spec.columns])


def parse_delimited_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of one file kind from a table of delivered lines; one row per data line."""
    return type_fields(split_fields(lines, spec), spec)


def parse_all_kinds(lines: DataFrame) -> dict[str, DataFrame]:
    """The four typed raw tables parsed from a table of delivered lines."""
    return {name: parse_delimited_lines(lines, SPECS[name]) for name in TABLE_ORDER}


def read_delivered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of delivered files as ``file_name, line_no, line``; ``line_no`` is 1 for a file's header, else 2.

    Large files are read in parallel blocks, and a header is the first line of
    its file's first block.  Lines that repeat it are data.  They can't be told
    apart, so all are taken out, counted, and put back but for one.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"),
    )
    first = lines.where("block = 0").withColumn("at", F.monotonically_increasing_id())
    headers = first.groupBy("path").agg(F.min_by("line", "at").alias("header"))
    marked = lines.join(headers, "path", "left")
    is_header = F.col("line").eqNullSafe(F.col("header"))
    data = marked.where(~is_header).select("file_name", F.lit(2).alias("line_no"), "line")
    repeats = marked.where(is_header).groupBy("path", "file_name", "line").agg(F.count(F.lit(1)).alias("n"))
    return data.unionByName(repeats.select("file_name", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("i"), "line").select(
        "file_name", F.when(F.col("i") == 1, 1).otherwise(2).alias("line_no"), "line"
    ))


def read_delimited_files(spark: SparkSession, paths: str | list[str], spec: TableSpec) -> DataFrame:
    """Typed rows of delivered files of one kind, header line of each file skipped."""
    return parse_delimited_lines(read_delivered_lines(spark, paths), spec)


def typed_row_counts(parsed: dict[str, DataFrame]) -> DataFrame:
    """Rows of each parsed table: ``table_name, rows``."""
    parts = [parsed[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in TABLE_ORDER]
    return reduce(DataFrame.unionByName, parts)


# Parsed rows per file kind (data lines, one header line skipped per file), as SQL over csv_lines.
TYPED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*)::BIGINT AS rows FROM csv_lines "
    f"WHERE starts_with(file_name, '{SPECS[n].file_prefix}') AND line_no > 1"
    for n in TABLE_ORDER
)


def field_loss_audit(lines: DataFrame) -> DataFrame:
    """Per file kind and numeric column: non-empty fields, and how many parsed to NULL.

    ``table_name, column_name, present, lost``.  A field is present when its
    line has it and it is non-empty once its quotes are removed; it is lost
    when the typed value is NULL (a blank-padded integer, a decimal comma).
    Each line is split once; the per-column counts are one aggregation.
    """
    parts = []
    for name in TABLE_ORDER:
        spec = SPECS[name]
        fields = split_fields(lines, spec)
        numeric = spec.numeric_columns
        measures = []
        for c in numeric:
            present = F.col(c).isNotNull() & (F.col(c) != "")
            lost = present & _typed_expr(spec, c).isNull()
            measures += [F.count_if(present).alias(f"{c}__present"), F.count_if(lost).alias(f"{c}__lost")]
        agg = fields.agg(*measures)
        stack = ", ".join(f"'{c}', `{c}__present`, `{c}__lost`" for c in numeric)
        parts.append(agg.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(numeric)}, {stack}) AS (column_name, present, lost)",
        ))
    return reduce(DataFrame.unionByName, parts)


def _typed_expr(spec: TableSpec, column: str):
    dtype = spec.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.IntegerType):
        return field_int(c)
    return field_float(c)
