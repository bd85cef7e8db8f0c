"""Casualty breakdowns by attributes of the persons and their vehicles.

Each report counts the accident-person pairs of cleaned tables, like the main
reports, broken down by an attribute of the person (road-user category, age,
safety equipment, pedestrian location) or of the person's own vehicle.
Persons are summarised per accident and attribute value before joining, so an
accident holding a large share of all persons is a handful of rows in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.arith import killed_flag, rounded_ratio
from roadtally.operators.aggregates import KEY
from roadtally.operators.cleaning import CLEAN_TABLES_SQL
from roadtally.plans.reports import PAIRS_FROM_SQL, sql_rounded_ratio


def severity_by_road_user(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons involved, mean injury code and deaths per road-user category (``catu``).

    Over the accident-person pairs, like the weather report.  Persons are
    summarised per (accident, category) first, so a heavy accident contributes
    a handful of rows to the join.
    """
    per_group = persons.groupBy(KEY, "catu").agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.sum(F.col("grav").cast("long")).alias("sum_grav"),
        F.sum(killed_flag("grav")).cast("long").alias("n_killed"),
    )
    listed = per_group.join(accidents.select(KEY), KEY, "left_semi")
    m = listed.groupBy("catu").agg(
        F.sum("n_persons").alias("nb_victimes"), F.sum("sum_grav").alias("sum_grav"), F.sum("n_killed").alias("nb_tues")
    )
    return m.select(
        "catu", "nb_victimes", rounded_ratio("sum_grav", "nb_victimes").alias("gravite_moyenne"), "nb_tues"
    ).orderBy(F.asc_nulls_first("catu"))


SEVERITY_BY_ROAD_USER_SQL = f"""{CLEAN_TABLES_SQL}
SELECT p.catu, COUNT(*)::BIGINT AS nb_victimes,
       {sql_rounded_ratio('SUM(p.grav)', 'COUNT(*)')} AS gravite_moyenne,
       COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues
FROM {PAIRS_FROM_SQL} GROUP BY p.catu ORDER BY p.catu NULLS FIRST"""


# Road-user category of a pedestrian.
PEDESTRIAN = 3


def casualties_by_vehicle_category(accidents: DataFrame, vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons and deaths per category of the person's own vehicle (``catv``).

    A person's vehicle is the cleaned vehicle with the same accident id and
    vehicle id (a missing vehicle id matches nothing); persons without one are
    counted under a NULL category, and so are pedestrians, whose vehicle id is
    that of the vehicle that hit them.  Only persons of cleaned accidents count.
    Persons are summarised per (accident, vehicle id) before the one-to-one
    join with vehicles, so a bus with many passengers is one row.
    """
    own_vehicle = F.when(F.col("catu").eqNullSafe(PEDESTRIAN), None).otherwise(F.col("id_vehicule"))
    per_vehicle = persons.groupBy(KEY, own_vehicle.alias("id_vehicule")).agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum(killed_flag("grav")).cast("long").alias("n_killed")
    )
    listed = per_vehicle.join(accidents.select(KEY), KEY, "left_semi")
    with_category = listed.join(vehicles.select(KEY, "id_vehicule", "catv"), [KEY, "id_vehicule"], "left")
    return (
        with_category.groupBy("catv")
        .agg(F.sum("n_persons").cast("long").alias("nb_victimes"), F.sum("n_killed").cast("long").alias("nb_tues"))
        .orderBy(F.desc("nb_tues"), F.asc_nulls_first("catv"))
    )


CASUALTIES_BY_VEHICLE_CATEGORY_SQL = f"""{CLEAN_TABLES_SQL}
SELECT v.catv, COUNT(*)::BIGINT AS nb_victimes, COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues
FROM {PAIRS_FROM_SQL}
LEFT JOIN clean_vehicles v ON p."Num_Acc" = v."Num_Acc" AND p.id_vehicule = v.id_vehicule
  AND p.catu IS DISTINCT FROM 3
GROUP BY v.catv ORDER BY nb_tues DESC, v.catv NULLS FIRST"""


# Ages outside this range (in years at the accident) are treated as unknown.
MAX_AGE = 110


def casualties_by_age_band(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons involved and deaths per ten-year band of age at the accident.

    Age is the accident year minus the birth year; a missing year, or an age
    below 0 or above 110, gives a NULL band.  Persons are summarised per
    (accident, birth year) before the join, so a heavy accident is a few rows.
    """
    per_birth_year = persons.groupBy(KEY, "an_nais").agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum(killed_flag("grav")).cast("long").alias("n_killed")
    )
    joined = per_birth_year.join(accidents.select(KEY, "an"), KEY)
    age = F.try_subtract("an", "an_nais")
    band = F.when(age.between(0, MAX_AGE), F.floor(age / 10).cast("int") * 10)
    return (
        joined.groupBy(band.alias("age_band"))
        .agg(F.sum("n_persons").cast("long").alias("nb_victimes"), F.sum("n_killed").cast("long").alias("nb_tues"))
        .orderBy(F.asc_nulls_first("age_band"))
    )


CASUALTIES_BY_AGE_BAND_SQL = f"""{CLEAN_TABLES_SQL}
SELECT CASE WHEN a.an::BIGINT - p.an_nais BETWEEN 0 AND 110 THEN CAST(floor((a.an - p.an_nais) / 10) AS INTEGER) * 10 END
         AS age_band,
       COUNT(*)::BIGINT AS nb_victimes, COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues
FROM {PAIRS_FROM_SQL} GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def pedestrian_profile(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Pedestrians involved and killed per pedestrian location and action.

    Pedestrians are persons of road-user category 3 in cleaned accidents;
    ``actp`` is kept as delivered text.  Summarised per (accident, location,
    action) before the semi-join with the accidents.
    """
    per_group = persons.where(F.col("catu") == PEDESTRIAN).groupBy(KEY, "locp", "actp").agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum(killed_flag("grav")).cast("long").alias("n_killed")
    )
    listed = per_group.join(accidents.select(KEY), KEY, "left_semi")
    return (
        listed.groupBy("locp", "actp")
        .agg(F.sum("n_persons").cast("long").alias("nb_pietons"), F.sum("n_killed").cast("long").alias("nb_tues"))
        .orderBy(F.desc("nb_pietons"), F.asc_nulls_first("locp"), F.asc_nulls_first("actp"))
    )


PEDESTRIAN_PROFILE_SQL = f"""{CLEAN_TABLES_SQL}
SELECT p.locp, p.actp, COUNT(*)::BIGINT AS nb_pietons, COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues
FROM {PAIRS_FROM_SQL} WHERE p.catu = 3
GROUP BY p.locp, p.actp ORDER BY nb_pietons DESC, p.locp NULLS FIRST, p.actp NULLS FIRST"""


def casualties_by_safety_equipment(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons involved and killed per safety-equipment code and road-user category.

    Each distinct code among ``secu1``-``secu3`` of a person counts that person
    once (codes as delivered, -1 and 0 included); a person with no code at all
    counts once under a NULL code.  Only persons of cleaned accidents count.
    """
    codes = F.array_distinct(F.filter(F.array("secu1", "secu2", "secu3"), lambda c: c.isNotNull()))
    per_code = persons.select(KEY, "catu", "grav", F.explode_outer(codes).alias("secu"))
    per_group = per_code.groupBy(KEY, "secu", "catu").agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum(killed_flag("grav")).cast("long").alias("n_killed")
    )
    listed = per_group.join(accidents.select(KEY), KEY, "left_semi")
    return (
        listed.groupBy("secu", "catu")
        .agg(F.sum("n_persons").cast("long").alias("nb_victimes"), F.sum("n_killed").cast("long").alias("nb_tues"))
        .orderBy(F.asc_nulls_first("secu"), F.asc_nulls_first("catu"))
    )


CASUALTIES_BY_SAFETY_EQUIPMENT_SQL = f"""{CLEAN_TABLES_SQL},
codes AS (
  SELECT p."Num_Acc", p.catu, p.grav,
         list_distinct(list_filter([p.secu1, p.secu2, p.secu3], lambda c: c IS NOT NULL)) AS secus
  FROM {PAIRS_FROM_SQL}),
per_code AS (
  SELECT catu, grav, unnest(CASE WHEN len(secus) = 0 THEN [NULL::INTEGER] ELSE secus END) AS secu FROM codes)
SELECT secu, catu, COUNT(*)::BIGINT AS nb_victimes, COUNT(*) FILTER (WHERE grav = 2)::BIGINT AS nb_tues
FROM per_code GROUP BY secu, catu ORDER BY secu NULLS FIRST, catu NULLS FIRST"""


def casualties_by_trip_purpose(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons involved and killed per trip purpose and road-user category, codes as delivered."""
    per_accident = persons.groupBy(KEY, "trajet", "catu").agg(
        F.count(F.lit(1)).alias("n_persons"), F.sum(killed_flag("grav")).cast("long").alias("n_killed")
    )
    listed = per_accident.join(accidents.select(KEY), KEY, "left_semi")
    return listed.groupBy("trajet", "catu").agg(F.sum("n_persons").alias("nb_victimes"), F.sum("n_killed").alias("nb_tues"))


CASUALTIES_BY_TRIP_PURPOSE_SQL = f"""{CLEAN_TABLES_SQL}
SELECT p.trajet, p.catu, COUNT(*)::BIGINT AS nb_victimes, COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues
FROM {PAIRS_FROM_SQL} GROUP BY ALL"""


def obstacle_profile(accidents: DataFrame, vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """Vehicles per fixed and moving obstacle hit (codes as delivered), with the deaths in their accidents.

    A death counts once in each group that its accident has a vehicle in.
    """
    hit = vehicles.groupBy(KEY, "obs", "obsm").agg(F.count(F.lit(1)).alias("n_vehicles"))
    killed = persons.where(killed_flag("grav") == 1).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_killed"))
    listed = hit.join(accidents.select(KEY), KEY, "left_semi").join(killed, KEY, "left")
    return listed.groupBy("obs", "obsm").agg(
        F.sum("n_vehicles").alias("nb_vehicules"), F.coalesce(F.sum("n_killed"), F.lit(0)).alias("nb_tues")
    )


OBSTACLE_PROFILE_SQL = f"""{CLEAN_TABLES_SQL}
SELECT obs, obsm, SUM(n)::BIGINT AS nb_vehicules, COALESCE(SUM(killed), 0)::BIGINT AS nb_tues
FROM (SELECT "Num_Acc", obs, obsm, COUNT(*) AS n FROM clean_vehicles GROUP BY ALL) v
JOIN (SELECT "Num_Acc" FROM clean_accidents) USING ("Num_Acc")
LEFT JOIN (SELECT "Num_Acc", COUNT(*) AS killed FROM clean_persons WHERE grav = 2 GROUP BY ALL) USING ("Num_Acc")
GROUP BY ALL"""
