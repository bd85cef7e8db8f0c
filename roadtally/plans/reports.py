"""Report tables over the cleaned (Silver) accident register.

Every function takes cleaned DataFrames (as ``operators.cleaning`` or a Silver
read gives them) and returns a lazy DataFrame.  Reports that relate accidents
to persons pre-aggregate persons per accident (``accident_casualties``), so the
join is one-to-one and an accident holding a large share of all persons never
concentrates in one task.  Their results equal the same measures taken over the
person-level join, which the SQL constants next to each report state directly.

Column names are those of the published report tables.  Some promise more than
they compute, and the computation is kept on purpose: ``nb_victimes`` counts
everyone involved, the unharmed included; ``gravite_moyenne`` averages injury
codes that are not ordered by severity; ``nb_accidents`` counts accidents with
at least one person; ``taux_mortalite`` is deaths per 100 accidents and can
exceed 100.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.arith import guarded_rate, rounded_ratio
from roadtally.operators.aggregates import (
    KEY,
    accident_casualties,
    casualty_measures,
    normal_weather_persons,
    persons_per_accident,
    vehicles_per_accident,
)
from roadtally.operators.cleaning import CLEAN_TABLES_SQL
from roadtally.operators.joins import join_with_strategy
from roadtally.operators.ranking import rank_desc

# FROM clause of the accident-person pairs, for SQL statements of the reports.
PAIRS_FROM_SQL = 'clean_accidents a JOIN clean_persons p ON a."Num_Acc" = p."Num_Acc"'


def sql_rounded_ratio(num: str, den: str) -> str:
    """SQL of ``num / den`` rounded half up to two decimals, exactly (non-negative integers)."""
    return f"CAST(({num} * 200 + {den}) // ({den} * 2) AS DOUBLE) / 100.0"


# ---------------------------------------------------------------- weather ----


def severity_by_weather(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons involved, mean injury code and persons killed per weather code."""
    return weather_severity(accident_casualties(accidents, persons, "atm"))


def weather_severity(casualties: DataFrame) -> DataFrame:
    """``severity_by_weather`` from persons already summarised per accident."""
    m = casualty_measures(casualties, "atm")
    return m.select(
        "atm",
        "nb_victimes",
        rounded_ratio("sum_grav", "nb_victimes").alias("gravite_moyenne"),
        "nb_tues",
    ).orderBy(F.asc_nulls_first("atm"))


SEVERITY_BY_WEATHER_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.atm, COUNT(*)::BIGINT AS nb_victimes,
       {sql_rounded_ratio('SUM(p.grav)', 'COUNT(*)')} AS gravite_moyenne,
       COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues
FROM {PAIRS_FROM_SQL} GROUP BY a.atm ORDER BY a.atm NULLS FIRST"""


def mean_severity_by_weather(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Unrounded mean injury code per weather code."""
    m = casualty_measures(accident_casualties(accidents, persons, "atm"), "atm")
    return m.select("atm", (F.col("sum_grav").cast("double") / F.col("nb_victimes")).alias("avg_grav"))


MEAN_SEVERITY_BY_WEATHER_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.atm, AVG(p.grav)::DOUBLE AS avg_grav FROM {PAIRS_FROM_SQL} GROUP BY a.atm"""


def mean_severity_by_lighting(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Mean injury code per lighting code, rounded half up to two decimals."""
    m = casualty_measures(accident_casualties(accidents, persons, "lum"), "lum")
    return m.select("lum", rounded_ratio("sum_grav", "nb_victimes").alias("gravite_moyenne"))


MEAN_SEVERITY_BY_LIGHTING_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.lum, {sql_rounded_ratio('SUM(p.grav)', 'COUNT(*)')} AS gravite_moyenne
FROM {PAIRS_FROM_SQL} GROUP BY a.lum"""


# ------------------------------------------------------------ road, light ----


def fatalities_by_road_light(
    accidents: DataFrame,
    places: DataFrame,
    vehicles: DataFrame,
    persons: DataFrame,
    per_person: bool = False,
) -> DataFrame:
    """Killed persons per road category (of the place) and lighting (of the accident).

    By default each death counts once per vehicle of its accident, as the
    four-table join on the accident id alone counts it.  With ``per_person``
    each death counts once.  Either way only accidents with a place and at
    least one vehicle contribute.  The join is evaluated per accident: killed
    persons times vehicles, never the vehicle-person combinations themselves.
    """
    killed = persons_per_accident(persons).where("n_killed > 0").select(KEY, "n_killed")
    base = (
        accidents.select(KEY, "lum")
        .join(places.select(KEY, "catr"), KEY)
        .join(vehicles_per_accident(vehicles), KEY)
        .join(killed, KEY)
    )
    return road_light_deaths(base, per_person)


def road_light_deaths(accidents: DataFrame, per_person: bool = False) -> DataFrame:
    """``fatalities_by_road_light`` from accidents with a place, vehicles and deaths: ``catr, lum, n_vehicles, n_killed``."""
    weight = F.col("n_killed") if per_person else F.col("n_killed") * F.col("n_vehicles")
    return (
        accidents.groupBy("catr", "lum")
        .agg(F.sum(weight).cast("long").alias("nb_tues"))
        .orderBy(F.desc("nb_tues"), F.asc_nulls_first("catr"), F.asc_nulls_first("lum"))
    )


FATALITIES_BY_ROAD_LIGHT_SQL = f"""{CLEAN_TABLES_SQL}
SELECT l.catr, a.lum, COUNT(*)::BIGINT AS nb_tues
FROM clean_accidents a
JOIN clean_places l ON a."Num_Acc" = l."Num_Acc"
JOIN clean_vehicles v ON a."Num_Acc" = v."Num_Acc"
JOIN clean_persons p ON a."Num_Acc" = p."Num_Acc"
WHERE p.grav = 2
GROUP BY l.catr, a.lum ORDER BY nb_tues DESC, l.catr NULLS FIRST, a.lum NULLS FIRST"""

FATALITIES_BY_ROAD_LIGHT_PER_PERSON_SQL = f"""{CLEAN_TABLES_SQL}
SELECT l.catr, a.lum, COUNT(*)::BIGINT AS nb_tues
FROM clean_accidents a
JOIN clean_places l ON a."Num_Acc" = l."Num_Acc"
JOIN clean_persons p ON a."Num_Acc" = p."Num_Acc"
WHERE p.grav = 2 AND EXISTS (SELECT 1 FROM clean_vehicles v WHERE v."Num_Acc" = a."Num_Acc")
GROUP BY l.catr, a.lum ORDER BY nb_tues DESC, l.catr NULLS FIRST, a.lum NULLS FIRST"""


def accidents_by_department_road(
    accidents: DataFrame,
    places: DataFrame,
    strategy: str = "auto",
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Accidents per department and road category; rows do not depend on ``strategy``."""
    kwargs = {} if broadcast_max_rows is None else {"broadcast_max_rows": broadcast_max_rows}
    joined = join_with_strategy(
        accidents.select(KEY, "dep"), places.select(KEY, "catr"), KEY, strategy=strategy, **kwargs
    )
    return road_counts(joined)


def road_counts(accidents: DataFrame) -> DataFrame:
    """``accidents_by_department_road`` from accidents that already have their ``catr``."""
    return (
        accidents.groupBy("dep", "catr")
        .agg(F.count(F.lit(1)).alias("nb"))
        .orderBy(F.desc("nb"), F.asc_nulls_first("dep"), F.asc_nulls_first("catr"))
    )


ACCIDENTS_BY_DEPARTMENT_ROAD_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.dep, l.catr, COUNT(*)::BIGINT AS nb
FROM clean_accidents a JOIN clean_places l ON a."Num_Acc" = l."Num_Acc"
GROUP BY a.dep, l.catr ORDER BY nb DESC, a.dep NULLS FIRST, l.catr NULLS FIRST"""


# ------------------------------------------------------------ departments ----


def _department_measures(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    return casualty_measures(accident_casualties(accidents, persons, "dep"), "dep")


def department_ranking(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Accidents with persons, deaths, rank by accidents and deaths per 100 accidents."""
    return ranked_departments(accident_casualties(accidents, persons, "dep"))


def ranked_departments(casualties: DataFrame) -> DataFrame:
    """``department_ranking`` from persons already summarised per accident."""
    m = casualty_measures(casualties, "dep").select("dep", "nb_accidents", "nb_tues")
    return (
        rank_desc(m, "nb_accidents")
        .withColumn("taux_mortalite", guarded_rate("nb_tues", "nb_accidents"))
        .orderBy(F.asc("rang"), F.asc_nulls_first("dep"))
    )


_DEPARTMENTS_SQL = f"""dept AS (
  SELECT a.dep, COUNT(DISTINCT a."Num_Acc")::BIGINT AS nb_accidents,
         COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues
  FROM {PAIRS_FROM_SQL} GROUP BY a.dep)"""

DEPARTMENT_RANKING_SQL = f"""{CLEAN_TABLES_SQL},
{_DEPARTMENTS_SQL}
SELECT dep, nb_accidents, nb_tues,
       CAST(RANK() OVER (ORDER BY nb_accidents DESC) AS INTEGER) AS rang,
       CASE WHEN nb_accidents > 0 THEN {sql_rounded_ratio('nb_tues * 100', 'nb_accidents')} ELSE 0.0 END
         AS taux_mortalite
FROM dept ORDER BY rang, dep NULLS FIRST"""


def department_ranking_top(accidents: DataFrame, persons: DataFrame, k: int = 15) -> DataFrame:
    """The first ``k`` rows of the department ranking, by rank then department code."""
    return department_ranking(accidents, persons).limit(k)


DEPARTMENT_RANKING_TOP_SQL = DEPARTMENT_RANKING_SQL + " LIMIT 15"


def department_ranking_approx(accidents: DataFrame, persons: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Department ranking on an approximate distinct accident count (HyperLogLog++).

    The estimate keeps a fixed-size sketch per department instead of the set
    of accident ids, for inputs where the exact distinct count is too costly.
    ``rsd`` is the target relative standard deviation of the estimate.
    """
    pairs = accident_casualties(accidents, persons, "dep")
    m = pairs.groupBy("dep").agg(
        F.approx_count_distinct(KEY, rsd).cast("double").alias("nb_accidents_approx"),
        F.sum("n_killed").alias("nb_tues"),
    )
    return rank_desc(m, "nb_accidents_approx").orderBy(F.asc("rang"), F.asc_nulls_first("dep"))


def deaths_by_department(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons killed per department, 0 where a department has persons but no death."""
    return _department_measures(accidents, persons).select("dep", "nb_tues")


DEATHS_BY_DEPARTMENT_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.dep, COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues FROM {PAIRS_FROM_SQL} GROUP BY a.dep"""


def accidents_with_persons_by_department(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct accidents per department among accidents with at least one person."""
    return _department_measures(accidents, persons).select("dep", "nb_accidents")


ACCIDENTS_WITH_PERSONS_BY_DEPARTMENT_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.dep, COUNT(DISTINCT a."Num_Acc")::BIGINT AS nb_accidents FROM {PAIRS_FROM_SQL} GROUP BY a.dep"""


def department_profile(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons, distinct accidents, deaths and rounded mean injury code per department."""
    m = _department_measures(accidents, persons)
    return m.select(
        "dep",
        "nb_victimes",
        "nb_accidents",
        "nb_tues",
        rounded_ratio("sum_grav", "nb_victimes").alias("gravite_moyenne"),
    )


DEPARTMENT_PROFILE_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.dep, COUNT(*)::BIGINT AS nb_victimes, COUNT(DISTINCT a."Num_Acc")::BIGINT AS nb_accidents,
       COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues,
       {sql_rounded_ratio('SUM(p.grav)', 'COUNT(*)')} AS gravite_moyenne
FROM {PAIRS_FROM_SQL} GROUP BY a.dep"""


def department_accident_rank(accidents: DataFrame) -> DataFrame:
    """Cleaned accidents per department, ranked highest first over all departments."""
    m = accidents.groupBy("dep").agg(F.count(F.lit(1)).alias("nb_accidents"))
    return rank_desc(m, "nb_accidents")


DEPARTMENT_ACCIDENT_RANK_SQL = f"""{CLEAN_TABLES_SQL}
SELECT dep, COUNT(*)::BIGINT AS nb_accidents,
       CAST(RANK() OVER (ORDER BY COUNT(*) DESC) AS INTEGER) AS rang
FROM clean_accidents GROUP BY dep"""


# ---------------------------------------------------- department x month ----


def casualties_by_department_month(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons involved and killed per department and month."""
    return monthly_casualties(accident_casualties(accidents, persons, "dep", "mois"))


def monthly_casualties(casualties: DataFrame) -> DataFrame:
    """``casualties_by_department_month`` from persons already summarised per accident."""
    m = casualty_measures(casualties, "dep", "mois")
    return m.select("dep", "mois", "nb_victimes", "nb_tues").orderBy(
        F.desc("nb_victimes"), F.asc_nulls_first("dep"), F.asc_nulls_first("mois")
    )


CASUALTIES_BY_DEPARTMENT_MONTH_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.dep, a.mois, COUNT(*)::BIGINT AS nb_victimes,
       COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues
FROM {PAIRS_FROM_SQL} GROUP BY a.dep, a.mois ORDER BY nb_victimes DESC, a.dep NULLS FIRST, a.mois"""


def death_rate_by_department_month(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Deaths per 100 persons involved per department and month, guarded and rounded."""
    m = casualty_measures(accident_casualties(accidents, persons, "dep", "mois"), "dep", "mois")
    return m.select("dep", "mois", "nb_victimes", "nb_tues", guarded_rate("nb_tues", "nb_victimes").alias("taux"))


DEATH_RATE_BY_DEPARTMENT_MONTH_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.dep, a.mois, COUNT(*)::BIGINT AS nb_victimes,
       COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues,
       CASE WHEN COUNT(*) > 0
            THEN {sql_rounded_ratio('COUNT(*) FILTER (WHERE p.grav = 2) * 100', 'COUNT(*)')} ELSE 0.0 END AS taux
FROM {PAIRS_FROM_SQL} GROUP BY a.dep, a.mois"""


def casualties_by_hour(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons involved and killed per derived hour of the accident (no range check)."""
    m = casualty_measures(accident_casualties(accidents, persons, "heure"), "heure")
    return m.select("heure", "nb_victimes", "nb_tues").orderBy(F.asc_nulls_first("heure"))


CASUALTIES_BY_HOUR_SQL = f"""{CLEAN_TABLES_SQL}
SELECT a.heure, COUNT(*)::BIGINT AS nb_victimes, COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues
FROM {PAIRS_FROM_SQL} GROUP BY a.heure ORDER BY a.heure NULLS FIRST"""


# ----------------------------------------------------------------- counts ----


def segment_counts(accidents: DataFrame, persons: DataFrame) -> DataFrame:
    """One row: accident-person pairs, persons killed, persons in normal weather."""
    s = accident_casualties(accidents, persons, "atm")
    return s.agg(
        F.coalesce(F.sum("n_persons"), F.lit(0)).cast("long").alias("nb_lignes"),
        F.coalesce(F.sum("n_killed"), F.lit(0)).cast("long").alias("nb_tues"),
        F.coalesce(F.sum(normal_weather_persons()), F.lit(0)).cast("long").alias("nb_atm_normale"),
    )


SEGMENT_COUNTS_SQL = f"""{CLEAN_TABLES_SQL}
SELECT COUNT(*)::BIGINT AS nb_lignes, COUNT(*) FILTER (WHERE p.grav = 2)::BIGINT AS nb_tues,
       COUNT(*) FILTER (WHERE a.atm = 1)::BIGINT AS nb_atm_normale
FROM {PAIRS_FROM_SQL}"""


def vehicle_categories(vehicles: DataFrame) -> DataFrame:
    """Cleaned vehicles per category, most frequent first, ties by category (NULL first)."""
    return (
        vehicles.groupBy("catv")
        .agg(F.count(F.lit(1)).alias("nb"))
        .orderBy(F.desc("nb"), F.asc_nulls_first("catv"))
    )


VEHICLE_CATEGORIES_SQL = f"""{CLEAN_TABLES_SQL}
SELECT catv, COUNT(*)::BIGINT AS nb FROM clean_vehicles GROUP BY catv ORDER BY nb DESC, catv NULLS FIRST"""


def busiest_accidents(vehicles: DataFrame, persons: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accidents with most cleaned persons, with their cleaned vehicle count."""
    p = persons_per_accident(persons).select(KEY, F.col("n_persons").alias("nb_persons"))
    v = vehicles_per_accident(vehicles)
    return (
        p.join(v, KEY, "left")
        .select(KEY, "nb_persons", F.coalesce(F.col("n_vehicles"), F.lit(0)).alias("nb_vehicles"))
        .orderBy(F.desc("nb_persons"), F.asc(KEY))
        .limit(k)
    )


BUSIEST_ACCIDENTS_SQL = f"""{CLEAN_TABLES_SQL}
SELECT p."Num_Acc", p.nb_persons, COALESCE(v.n, 0)::BIGINT AS nb_vehicles
FROM (SELECT "Num_Acc", COUNT(*)::BIGINT AS nb_persons FROM clean_persons GROUP BY 1) p
LEFT JOIN (SELECT "Num_Acc", COUNT(*) AS n FROM clean_vehicles GROUP BY 1) v ON p."Num_Acc" = v."Num_Acc"
ORDER BY p.nb_persons DESC, p."Num_Acc" LIMIT 10"""


def death_totals_reconciliation(
    accidents: DataFrame, places: DataFrame, vehicles: DataFrame, persons: DataFrame
) -> DataFrame:
    """One row: total deaths as each report counts them.

    The first four agree by construction; the four-table report counts each
    death once per vehicle, so it is at least its per-person variant.
    """
    totals = {
        "by_weather": severity_by_weather(accidents, persons),
        "by_department": department_ranking(accidents, persons),
        "by_segment": segment_counts(accidents, persons),
        "by_department_month": casualties_by_department_month(accidents, persons),
        "by_road_light": fatalities_by_road_light(accidents, places, vehicles, persons),
        "by_road_light_per_person": fatalities_by_road_light(accidents, places, vehicles, persons, per_person=True),
    }
    tagged = [df.select(F.lit(name).alias("report"), F.col("nb_tues").cast("long").alias("n")) for name, df in totals.items()]
    stacked = reduce(DataFrame.unionByName, tagged)
    return stacked.agg(
        *[F.coalesce(F.sum(F.when(F.col("report") == name, F.col("n"))), F.lit(0)).cast("long").alias(name) for name in totals]
    )


DEATH_TOTALS_RECONCILIATION_SQL = f"""{CLEAN_TABLES_SQL}
SELECT
  (SELECT COUNT(*) FROM {PAIRS_FROM_SQL} WHERE p.grav = 2)::BIGINT AS by_weather,
  (SELECT COUNT(*) FROM {PAIRS_FROM_SQL} WHERE p.grav = 2)::BIGINT AS by_department,
  (SELECT COUNT(*) FROM {PAIRS_FROM_SQL} WHERE p.grav = 2)::BIGINT AS by_segment,
  (SELECT COUNT(*) FROM {PAIRS_FROM_SQL} WHERE p.grav = 2)::BIGINT AS by_department_month,
  (SELECT COUNT(*) FROM clean_accidents a
     JOIN clean_places l ON a."Num_Acc" = l."Num_Acc"
     JOIN clean_vehicles v ON a."Num_Acc" = v."Num_Acc"
     JOIN clean_persons p ON a."Num_Acc" = p."Num_Acc" WHERE p.grav = 2)::BIGINT AS by_road_light,
  (SELECT COUNT(*) FROM clean_accidents a
     JOIN clean_places l ON a."Num_Acc" = l."Num_Acc"
     JOIN clean_persons p ON a."Num_Acc" = p."Num_Acc"
     WHERE p.grav = 2 AND EXISTS (SELECT 1 FROM clean_vehicles v WHERE v."Num_Acc" = a."Num_Acc"))::BIGINT
     AS by_road_light_per_person"""
