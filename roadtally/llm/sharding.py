"""Reproducible shuffle of a table into shards by a Feistel permutation of its row numbers.

Rows are numbered in a fixed order, and a keyed Feistel network over the
numbers 0..n-1 gives each row its place in the shuffled order.  Place ``p``
lies in shard ``p mod shards`` at slot ``p div shards``, so shard sizes differ
by one row at most, and where a row goes follows from its number alone,
without a shuffle of the data or a stored order.

The network works on pairs (left, right) of a grid of ``a x b >= n`` cells.
Places outside 0..n-1 are permuted again until they fall inside (cycle
walking).  Fewer than ``a``, about the square root of n, cells lie outside, so
few rows walk, and none for more than that many steps.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.common import read_table, with_row_numbers

ROUNDS = 6


def _network(number: Column, a: int, b: int, seed: int) -> Column:
    """One pass of ``number`` through the Feistel network over the a x b grid."""
    rounds = F.array(*[F.struct(F.lit(seed + r).alias("key"), F.lit(b if r % 2 else a).alias("size")) for r in range(ROUNDS)])
    start = F.struct(F.floor(number / b).alias("x"), F.pmod(number, F.lit(b)).alias("y"))

    def turn(pair: Column, r: Column) -> Column:
        mixed = F.pmod(pair.x + F.pmod(F.xxhash64(r.key, pair.y), r.size), r.size)
        return F.struct(pair.y.alias("x"), mixed.alias("y"))

    return F.aggregate(rounds, start, turn, lambda pair: pair.x * F.lit(b) + pair.y)


def shuffled_place(number: Column, n_rows: int, seed: int = 0) -> Column:
    """Place of row ``number`` (0..n_rows-1) in the shuffled order: a permutation of 0..n_rows-1."""
    a = isqrt(max(n_rows, 1) - 1) + 1
    b = -(-max(n_rows, 1) // a)
    number = number.cast("long")
    outside = a * b - n_rows
    if outside <= 0:
        return _network(number, a, b, seed)

    def walk(first: Column) -> Column:
        steps = F.sequence(F.lit(1), F.lit(outside))
        again = F.aggregate(steps, first, lambda p, _: F.when(p < n_rows, p).otherwise(_network(p, a, b, seed)))
        return F.when(first < n_rows, first).otherwise(again)

    return F.transform(F.array(_network(number, a, b, seed)), walk)[0]


def assign_shards(df: DataFrame, order_by: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (int, 0..n_shards-1) and ``slot`` (long, gapless from 0 in each shard).

    The assignment depends on the rows, ``order_by``, ``n_shards`` and
    ``seed`` only.  Nulls sort first; rows equal in ``order_by`` take
    neighbouring numbers.  Input columns named shard or slot are replaced.
    """
    numbered = with_row_numbers(df, order_by, "_number")
    place = shuffled_place(F.col("_number"), numbered.count(), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(n_shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long"))
        .drop("_number", "_place")
    )


def document_shards(spark, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its size in bytes plus one and the CRC-32 of its text.

    A null text counts as no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(rows, ["doc_id", "size", "text_crc32"], n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
