"""Per-accident pre-aggregation and the measures built on it.

Every report that joins accidents to persons only needs, per accident, how
many persons it has, the sum of their injury codes and how many were killed.
Summarising persons per accident *before* the join turns a one-to-many join
into a one-to-one join: the partial aggregate runs map-side, so an accident
holding a third of all persons reaches the join as a single row, and the
accidents side (already hash-partitioned on the key by its own cleaning) is
joined without another exchange.  The sums over the summary equal the counts
over the person-level join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.arith import killed_flag
from roadtally.tables import NORMAL_WEATHER

KEY = "Num_Acc"


def persons_per_accident(persons: DataFrame) -> DataFrame:
    """``Num_Acc, n_persons, sum_grav, n_killed`` from cleaned persons."""
    return persons.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.sum(F.col("grav").cast("long")).alias("sum_grav"),
        F.sum(killed_flag("grav")).cast("long").alias("n_killed"),
    )


def vehicles_per_accident(vehicles: DataFrame) -> DataFrame:
    """``Num_Acc, n_vehicles`` from cleaned vehicles."""
    return vehicles.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_vehicles"))


def accident_casualties(accidents: DataFrame, persons: DataFrame, *accident_columns: str) -> DataFrame:
    """Accidents that have persons, with their per-accident person measures.

    One row per cleaned accident with at least one cleaned person; persons of
    accidents that are not listed drop out, as in the person-level inner join.
    """
    cols = [KEY, *dict.fromkeys(accident_columns)]
    return accidents.select(*cols).join(persons_per_accident(persons), KEY, "inner")


def casualty_measures(summary: DataFrame, *keys: str) -> DataFrame:
    """Persons, injury-code sum, killed and accidents per group of a casualty summary."""
    return summary.groupBy(*keys).agg(
        F.sum("n_persons").alias("nb_victimes"),
        F.sum("sum_grav").alias("sum_grav"),
        F.sum("n_killed").alias("nb_tues"),
        F.count(F.lit(1)).alias("nb_accidents"),
    )


def normal_weather_persons() -> Column:
    """Persons of accidents in normal weather, for summing over a casualty summary."""
    return F.when(F.col("atm") == NORMAL_WEATHER, F.col("n_persons")).otherwise(F.lit(0))
