"""Row-level views and profiles of the raw register tables.

These expose the building blocks of cleaning on the raw data, so that a data
team can inspect what each rule does before it is applied: how time texts
split and parse, which rows each filter keeps, how injury codes are spread.
Distinct-value views aggregate first (a partial aggregate per map task), so a
value repeated across the whole table costs one row per task, not a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.arith import killed_flag
from roadtally.functions.text import hour_of, hour_text, time_pieces, whole_number
from roadtally.operators.cleaning import CLEAN_TABLES_SQL, HOUR_OF_SQL, has_key, in_ranges, with_derived
from roadtally.operators.dedup import keep_first
from roadtally.tables import ACCIDENTS, KILLED, PLACES, VEHICLES


def time_text_pieces(accidents: DataFrame) -> DataFrame:
    """Each distinct raw time text with its pieces between ':' (empty pieces kept)."""
    return accidents.select("hrmn").distinct().select("hrmn", time_pieces("hrmn").alias("parts"))


TIME_TEXT_PIECES_SQL = "SELECT DISTINCT hrmn, string_split(hrmn, ':') AS parts FROM accidents"


def hour_texts(accidents: DataFrame) -> DataFrame:
    """Each distinct raw time text with the text before its first ':' (blanks kept)."""
    return accidents.select("hrmn").distinct().select("hrmn", hour_text("hrmn").alias("hour_text"))


HOUR_TEXTS_SQL = "SELECT DISTINCT hrmn, split_part(hrmn, ':', 1) AS hour_text FROM accidents"


def hours(accidents: DataFrame) -> DataFrame:
    """Each distinct raw time text with the hour it gives (no range check, never fails)."""
    return accidents.select("hrmn").distinct().select("hrmn", hour_of("hrmn").alias("heure"))


HOURS_SQL = f"SELECT hrmn, {HOUR_OF_SQL} AS heure FROM (SELECT DISTINCT hrmn FROM accidents)"


def milestone_numbers(places: DataFrame) -> DataFrame:
    """Each distinct raw milestone text with the whole number it denotes, else NULL."""
    return places.select("pr").distinct().select("pr", whole_number("pr").alias("pr_int"))


MILESTONE_NUMBERS_SQL = (
    "SELECT pr, CASE WHEN regexp_full_match(trim(pr), '[+-]?[0-9]+') THEN TRY_CAST(trim(pr) AS INTEGER) END "
    "AS pr_int FROM (SELECT DISTINCT pr FROM places)"
)


def accidents_with_hour(accidents: DataFrame) -> DataFrame:
    """Every raw accident row with the derived hour column appended."""
    return with_derived(accidents.select(*ACCIDENTS.columns), ACCIDENTS)


ACCIDENTS_WITH_HOUR_SQL = f"SELECT *, {HOUR_OF_SQL} AS heure FROM accidents"


def vehicles_with_accident(vehicles: DataFrame) -> DataFrame:
    """Raw vehicle rows whose accident id is present; repeats and missing vehicle ids stay."""
    return vehicles.where(has_key(VEHICLES))


VEHICLES_WITH_ACCIDENT_SQL = 'SELECT * FROM vehicles WHERE "Num_Acc" IS NOT NULL'


def accidents_in_calendar_range(accidents: DataFrame) -> DataFrame:
    """Raw accident rows with month 1-12 and day 1-31 (NULL fails, no calendar check)."""
    return accidents.where(in_ranges(ACCIDENTS))


ACCIDENTS_IN_CALENDAR_RANGE_SQL = "SELECT * FROM accidents WHERE mois BETWEEN 1 AND 12 AND jour BETWEEN 1 AND 31"


def persons_killed(persons: DataFrame) -> DataFrame:
    """Cleaned persons with injury code 2."""
    return persons.where(F.col("grav") == KILLED)


PERSONS_KILLED_SQL = f"{CLEAN_TABLES_SQL}\nSELECT * FROM clean_persons WHERE grav = 2"


def killed_flags(persons: DataFrame) -> DataFrame:
    """Every raw person row flagged 1 if killed, else 0 (NULL or invalid codes give 0)."""
    return persons.select("Num_Acc", "id_usager", "grav", killed_flag("grav").alias("est_tue"))


KILLED_FLAGS_SQL = 'SELECT "Num_Acc", id_usager, grav, CASE WHEN grav = 2 THEN 1 ELSE 0 END AS est_tue FROM persons'


def injury_code_counts(persons: DataFrame) -> DataFrame:
    """Raw person rows per injury code, NULL and invalid codes included."""
    return persons.groupBy("grav").agg(F.count(F.lit(1)).alias("rows"))


INJURY_CODE_COUNTS_SQL = "SELECT grav, COUNT(*)::BIGINT AS rows FROM persons GROUP BY grav"


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeats and NULLs included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS rows FROM {t}"
    for t in ("accidents", "places", "vehicles", "persons", "csv_lines")
)


# Speed limits above this many km/h do not exist on the network.
MAX_SPEED_LIMIT = 130
# Code of a value that was not stated.
NOT_STATED = -1


def speed_limit_profile(places: DataFrame) -> DataFrame:
    """Cleaned places per speed-limit value, each value classed.

    ``vma, status, nb``: status is ``missing`` (NULL), ``not_stated`` (-1),
    ``implausible`` (other values <= 0 or above 130 km/h) or ``ok``.
    """
    vma = F.col("vma")
    status = (
        F.when(vma.isNull(), F.lit("missing"))
        .when(vma == NOT_STATED, F.lit("not_stated"))
        .when((vma <= 0) | (vma > MAX_SPEED_LIMIT), F.lit("implausible"))
        .otherwise(F.lit("ok"))
    )
    return (
        places.groupBy("vma").agg(F.count(F.lit(1)).alias("nb"))
        .select("vma", status.alias("status"), "nb")
        .orderBy(F.asc_nulls_first("vma"))
    )


SPEED_LIMIT_PROFILE_SQL = f"""{CLEAN_TABLES_SQL}
SELECT vma, CASE WHEN vma IS NULL THEN 'missing' WHEN vma = -1 THEN 'not_stated'
                 WHEN vma <= 0 OR vma > 130 THEN 'implausible' ELSE 'ok' END AS status,
       COUNT(*)::BIGINT AS nb
FROM clean_places GROUP BY vma ORDER BY vma NULLS FIRST"""


def places_one_per_accident_id(places: DataFrame) -> DataFrame:
    """One raw place row per accident id value (NULL is one value), first by the other columns."""
    return keep_first(places.select(*PLACES.columns), PLACES.key)


def vehicles_one_per_key(vehicles: DataFrame) -> DataFrame:
    """One raw vehicle row per (accident id, vehicle id), NULL equal to NULL in either part."""
    return keep_first(vehicles.select(*VEHICLES.columns), VEHICLES.key)


def _first_row_sql(spec) -> str:
    order = ", ".join(f'"{c}" ASC NULLS LAST' for c in spec.order_columns)
    part = ", ".join(f'"{k}"' for k in spec.key)
    cols = ", ".join(f'"{c}"' for c in spec.columns)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _rn "
        f"FROM {spec.name}) WHERE _rn = 1"
    )


PLACES_ONE_PER_ACCIDENT_ID_SQL = _first_row_sql(PLACES)
VEHICLES_ONE_PER_KEY_SQL = _first_row_sql(VEHICLES)
