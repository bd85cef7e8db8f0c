"""Equi-joins on the accident id, with an explicit strategy and skew handling.

* ``join_with_strategy`` lets Spark choose (``auto``), forces a sort-merge
  join (``merge``), or broadcasts the right side (``broadcast``) only after
  checking that it holds at most ``broadcast_max_rows`` rows; beyond that it
  falls back to a sort-merge join instead of shipping an unbounded table to
  every executor.
* ``skew_join`` splits every key that holds more than its share of the large
  side's rows, which is one n-th for n parts.  At most n keys can, so the set
  is small however the rows are spread.  Rows of such a key get a salt, with as
  many values as the key has shares, and the matching rows of the other side
  are replicated once per value.  Other keys take the plain shuffle join.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

STRATEGIES = ("auto", "broadcast", "merge")
# Largest right side, in rows, that a forced broadcast accepts.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows ; each task returns its count."""
    return df.count() <= max_rows


def join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join with a chosen physical strategy; the rows never depend on it."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    if strategy == "broadcast":
        if fits_broadcast(right, broadcast_max_rows):
            return left.join(F.broadcast(right), on, how)
        log.warning("right side exceeds %d rows; using a sort-merge join instead of a broadcast", broadcast_max_rows)
        strategy = "merge"
    if strategy == "merge":
        return left.join(right.hint("merge"), on, how)
    return left.join(right, on, how)


def heavy_keys(df: DataFrame, on: Sequence[str], parts: int) -> DataFrame:
    """Key values that hold more than one ``parts``-th of the rows, with ``_shares``, the parts that they fill."""
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(*on, F.ceil(F.col("_rows") * parts / total).cast("int").alias("_shares")).where("_shares > 1")


def skew_join(big: DataFrame, small: DataFrame, on: str | Sequence[str], parts: int | None = None) -> DataFrame:
    """Inner join of ``big`` and ``small`` that splits heavy keys of ``big``.

    ``parts`` defaults to the session's number of shuffle partitions.  Output
    columns: the key columns once, then ``big``'s other columns, then
    ``small``'s.  Rows equal ``big.join(small, on)``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    parts = parts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(heavy_keys(big, keys, parts))

    # A salt from the row itself sends it to the same task again after a lost executor.
    shares = F.coalesce("_shares", F.lit(1))
    salted = big.join(hot, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(*big.columns), shares)).drop("_shares")
    replicated = small.join(hot, keys, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), (shares - 1).cast("long")))).drop("_shares")
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
