"""Deterministic, skew-proof deduplication.

``keep_first`` keeps one row per key: the row that sorts first by the other
columns in the given order, each ascending with NULLs last (text compares by
code point, which is Spark's binary UTF-8 order).  Exact repeats collapse.

It is an aggregation, not a window: the survivor is the ``min`` of a struct
that pairs each column with its NULL flag, so NULLs sort last.  ``min`` merges
partial results, so Spark combines rows map-side before the shuffle and a key
that holds a third of the table reaches its reducer as one row per map task.
A ``row_number`` window would instead pull every row of that key into one
task.  The result does not depend on input order and is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (NULL equal to NULL), fixed survivor.

    ``order_columns`` default to every non-key column in table order.  The
    output keeps the input's columns and their order.
    """
    keys = list(keys)
    if order_columns is None:
        order_columns = [c for c in df.columns if c not in keys]
    order_columns = list(order_columns)
    if not order_columns:
        return df.select(*keys).distinct()
    first = df.groupBy(*keys).agg(first_in_order(order_columns).alias("_first"))
    return first.select(
        *[F.col(c) if c in keys else survivor_field("_first", order_columns, c).alias(c) for c in df.columns]
    )


def first_in_order(order_columns: Sequence[str]) -> Column:
    """Aggregate: the row that sorts first by ``order_columns`` (ascending, NULLs last), packed.

    Read its fields back with ``survivor_field``.  Usable in batch and in
    streaming aggregations.
    """
    return F.min(
        F.struct(
            *[e for i, c in enumerate(order_columns) for e in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))]
        )
    )


def survivor_field(packed: str, order_columns: Sequence[str], column: str) -> Column:
    """Field ``column`` of a row packed by ``first_in_order``."""
    return F.col(packed).getField(f"v{list(order_columns).index(column)}")
