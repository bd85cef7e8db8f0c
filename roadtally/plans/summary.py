"""One row per accident with its circumstances, vehicles and injuries: the shared base of reports.

Persons and vehicles are counted per accident once, and stored.  Reports then
read a table as long as the accidents instead of counting persons again, and
nobody counts twice in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.aggregates import KEY
from roadtally.operators.cleaning import CLEAN_TABLES_SQL

# Injury codes and the columns that count them.
INJURY_COUNTS = {1: "nb_indemnes", 2: "nb_tues", 3: "nb_hospitalises", 4: "nb_blesses_legers"}
COUNTS = ("nb_vehicules", "nb_victimes", *INJURY_COUNTS.values())
CIRCUMSTANCES = ("dep", "mois", "heure", "lum", "atm")


def accident_summary(accidents: DataFrame, places: DataFrame, vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per cleaned accident, also without place, vehicles or persons; counts are then 0.

    ``lieu`` tells whether the accident has a place, whose category may be missing.
    """
    hurt = persons.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("nb_victimes"), *[F.count_if(F.col("grav") == code).alias(name) for code, name in INJURY_COUNTS.items()]
    )
    involved = vehicles.groupBy(KEY).agg(F.count(F.lit(1)).alias("nb_vehicules"))
    joined = (
        accidents.select(KEY, *CIRCUMSTANCES)
        .join(places.select(KEY, "catr", F.lit(True).alias("lieu")), KEY, "left")
        .join(involved, KEY, "left")
        .join(hurt, KEY, "left")
    )
    return joined.select(
        KEY, *CIRCUMSTANCES, "catr", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS], F.coalesce("lieu", F.lit(False)).alias("lieu")
    )


ACCIDENT_SUMMARY_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a."Num_Acc", a.dep, a.mois, a.heure, a.lum, a.atm, l.catr,
       (SELECT COUNT(*) FROM clean_vehicles v WHERE v."Num_Acc" = a."Num_Acc")::BIGINT AS nb_vehicules,
       COUNT(p."Num_Acc")::BIGINT AS nb_victimes,
       COUNT(*) FILTER (WHERE p.grav = 1)::BIGINT AS nb_indemnes,
       COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues,
       COUNT(*) FILTER (WHERE p.grav = 3)::BIGINT AS nb_hospitalises,
       COUNT(*) FILTER (WHERE p.grav = 4)::BIGINT AS nb_blesses_legers
FROM clean_accidents a
LEFT JOIN clean_places l ON a."Num_Acc" = l."Num_Acc"
LEFT JOIN clean_persons p ON a."Num_Acc" = p."Num_Acc"
GROUP BY a."Num_Acc", a.dep, a.mois, a.heure, a.lum, a.atm, l.catr"""


def summarised_casualties(summary: DataFrame) -> DataFrame:
    """Accidents of a summary that have persons, with the measures that reports on casualties add up."""
    codes = sum((F.col(name) * code for code, name in INJURY_COUNTS.items()), F.lit(0))
    return summary.where("nb_victimes > 0").select(
        KEY, *CIRCUMSTANCES, F.col("nb_victimes").alias("n_persons"), codes.alias("sum_grav"), F.col("nb_tues").alias("n_killed")
    )
