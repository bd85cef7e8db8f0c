"""Row-level joins of the cleaned tables on the accident id.

These return the joined rows themselves (unlike the reports, which aggregate
per accident first).  Joins whose large side can hold a very heavy accident id
go through ``skew_join``, which salts the heaviest keys over many tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtally.operators.aggregates import KEY
from roadtally.operators.cleaning import CLEAN_TABLES_SQL
from roadtally.operators.joins import join_with_strategy, skew_join
from roadtally.tables import KILLED, NORMAL_WEATHER


def accidents_persons(accidents: DataFrame, persons: DataFrame, **skew_options) -> DataFrame:
    """One row per person of a cleaned accident: key once, accident columns, person columns."""
    joined = skew_join(persons, accidents, KEY, **skew_options)
    person_cols = [c for c in persons.columns if c != KEY]
    accident_cols = [c for c in accidents.columns if c != KEY]
    return joined.select(KEY, *accident_cols, *person_cols)


ACCIDENTS_PERSONS_SQL = f"""{CLEAN_TABLES_SQL}
SELECT * FROM clean_accidents a JOIN clean_persons p USING ("Num_Acc")"""


def accidents_places(accidents: DataFrame, places: DataFrame, strategy: str = "auto", **options) -> DataFrame:
    """Each cleaned accident that has a cleaned place, with the place columns appended."""
    return join_with_strategy(accidents, places, KEY, "inner", strategy, **options)


ACCIDENTS_PLACES_SQL = f"""{CLEAN_TABLES_SQL}
SELECT * FROM clean_accidents a JOIN clean_places l USING ("Num_Acc")"""


def vehicle_person_combinations(
    accidents: DataFrame, places: DataFrame, vehicles: DataFrame, persons: DataFrame, **skew_options
) -> DataFrame:
    """Every vehicle-person combination of each accident that has a place.

    Persons are not matched to their own vehicle: per accident there are
    vehicles x persons rows.  Accidents, places and vehicles are joined first
    (small per accident); persons, the large side, are joined last with heavy
    accident ids salted, so one accident's combinations spread over many tasks.
    """
    ap = accidents.select(KEY, "dep", "lum", "atm").join(places.select(KEY, "catr"), KEY)
    apv = ap.join(vehicles.select(KEY, F.col("id_vehicule").alias("veh_id_vehicule")), KEY)
    joined = skew_join(persons.select(KEY, "id_usager", "grav"), apv, KEY, **skew_options)
    return joined.select(KEY, "dep", "lum", "atm", "catr", "veh_id_vehicule", "id_usager", "grav")


VEHICLE_PERSON_COMBINATIONS_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a."Num_Acc", a.dep, a.lum, a.atm, l.catr, v.id_vehicule AS veh_id_vehicule, p.id_usager, p.grav
FROM clean_accidents a
JOIN clean_places l ON a."Num_Acc" = l."Num_Acc"
JOIN clean_vehicles v ON a."Num_Acc" = v."Num_Acc"
JOIN clean_persons p ON a."Num_Acc" = p."Num_Acc\""""

_COUNTS_SCHEMA = T.StructType([
    T.StructField("nb_lignes", T.LongType(), False),
    T.StructField("nb_tues", T.LongType(), False),
    T.StructField("nb_atm_normale", T.LongType(), False),
])


def reused_join_counts(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Materialise the accidents-persons join once and take three counts from it.

    The stored copy (only the two columns the counts read, memory then disk) is
    released afterwards, also when a count fails.  The three numbers come back
    as a one-row DataFrame.
    """
    spark = accidents.sparkSession
    pairs_df = skew_join(persons.select(KEY, "grav"), accidents.select(KEY, "atm"), KEY)
    joined = pairs_df.select("grav", "atm").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pairs = joined.count()
        killed = joined.where(F.col("grav") == KILLED).count()
        normal = joined.where(F.col("atm") == NORMAL_WEATHER).count()
    finally:
        joined.unpersist()
    return spark.createDataFrame([(pairs, killed, normal)], _COUNTS_SCHEMA)
