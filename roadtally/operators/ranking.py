"""Global ranking and ordering of report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, measure: str, rank_column: str = "rang") -> DataFrame:
    """Rank all rows by ``measure`` descending: ties share a rank, then a gap (1, 1, 3).

    The window has no partition, so it runs in one task.  It is meant for
    report rows that are already aggregated (one per department), whose number
    is bounded by the domain, not by the data volume.
    """
    w = Window.orderBy(F.desc(measure))
    return df.withColumn(rank_column, F.rank().over(w))
