"""Validation and deduplication of raw register tables (the Silver rules).

Cleaning validates first and deduplicates second, so an invalid repeat can
never evict a valid row: a row is kept when its accident id is present and
every declared range check passes (NULL fails), and then one row survives per
key, chosen by ``keep_first``.  Accidents also gain the derived ``heure``.
The outcome is one of the outcomes the delivered files allow and is
repeatable, whatever the input order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.text import hour_of
from roadtally.operators.dedup import keep_first
from roadtally.tables import ACCIDENTS, PERSONS, PLACES, VEHICLES, TableSpec


def has_key(spec: TableSpec) -> Column:
    """The accident id, first part of every key, is present."""
    return F.col(spec.key[0]).isNotNull()


def in_ranges(spec: TableSpec) -> Column:
    """Every declared range check passes; NULL fails."""
    checks = [F.col(c).between(lo, hi) for c, lo, hi in spec.ranges]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def is_valid(spec: TableSpec) -> Column:
    """Row may enter Silver: key present and in range, never NULL."""
    return F.coalesce(has_key(spec) & in_ranges(spec), F.lit(False))


def with_derived(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the columns derived at cleaning time (the hour of an accident)."""
    if spec.name == ACCIDENTS.name:
        return df.withColumn("heure", hour_of("hrmn"))
    return df


def clean(raw: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Validate, then keep one row per key; declared columns plus derived ones.

    With ``columns`` only the key and these are returned.  The surviving row
    is chosen column by column in table order, so no column after the last
    one asked for can change their values, and none is read.
    """
    valid = raw.where(is_valid(spec))
    if columns is None:
        return with_derived(keep_first(valid.select(*spec.columns), spec.key, spec.order_columns), spec)
    needed = {"hrmn" if c == "heure" else c for c in columns}
    last = max((i for i, c in enumerate(spec.order_columns, 1) if c in needed), default=0)
    order = list(spec.order_columns)[:last]
    kept = keep_first(valid.select(*spec.key, *order), spec.key, order)
    if "heure" in columns:
        kept = with_derived(kept, spec)
    return kept.select(*dict.fromkeys([*spec.key, *columns]))


def clean_accidents(raw: DataFrame) -> DataFrame:
    """One row per accident id, month 1-12 and day 1-31 (no calendar check), plus ``heure``."""
    return clean(raw, ACCIDENTS)


def clean_places(raw: DataFrame) -> DataFrame:
    """One road segment per accident id: the first in column order."""
    return clean(raw, PLACES)


def clean_vehicles(raw: DataFrame) -> DataFrame:
    """One row per (accident id, vehicle id); a missing vehicle id is one value."""
    return clean(raw, VEHICLES)


def clean_persons(raw: DataFrame) -> DataFrame:
    """One row per (accident id, person id) with injury code 1 to 4."""
    return clean(raw, PERSONS)


CLEANERS = {
    ACCIDENTS.name: clean_accidents,
    PLACES.name: clean_places,
    VEHICLES.name: clean_vehicles,
    PERSONS.name: clean_persons,
}


def reject_reason(spec: TableSpec) -> Column:
    """Why a raw row cannot enter Silver: ``null_key``, ``invalid`` or NULL if valid."""
    return (
        F.when(~has_key(spec), F.lit("null_key"))
        .when(~F.coalesce(in_ranges(spec), F.lit(False)), F.lit("invalid"))
    )


def _quoted(cols) -> str:
    return ", ".join(f'"{c}"' for c in cols)


# SQL form of the hour rule: text before the first ':', blanks trimmed, whole number or NULL.
HOUR_OF_SQL = (
    "CASE WHEN regexp_full_match(trim(split_part(hrmn, ':', 1)), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(split_part(hrmn, ':', 1)) AS INTEGER) END"
)


def clean_table_sql(spec: TableSpec) -> str:
    """SQL (DuckDB dialect) of ``clean(raw, spec)`` over a view named like the table."""
    conds = [f'"{spec.key[0]}" IS NOT NULL'] + [f'"{c}" BETWEEN {lo} AND {hi}' for c, lo, hi in spec.ranges]
    order = ", ".join(f'"{c}" ASC NULLS LAST' for c in spec.order_columns)
    derived = f", {HOUR_OF_SQL} AS heure" if spec.name == ACCIDENTS.name else ""
    return (
        f"clean_{spec.name} AS (SELECT {_quoted(spec.columns)}{derived} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {_quoted(spec.key)} ORDER BY {order}) AS _rn "
        f"FROM {spec.name} WHERE {' AND '.join(conds)}) WHERE _rn = 1)"
    )


# Common table expressions clean_accidents, clean_places, clean_vehicles and
# clean_persons over the raw views accidents, places, vehicles and persons.
CLEAN_TABLES_SQL = "WITH " + ",\n".join(clean_table_sql(s) for s in (ACCIDENTS, PLACES, VEHICLES, PERSONS))

# Each cleaned table on its own, as SQL over the raw views.
CLEAN_ACCIDENTS_SQL = f"{CLEAN_TABLES_SQL}\nSELECT * FROM clean_accidents"
CLEAN_PLACES_SQL = f"{CLEAN_TABLES_SQL}\nSELECT * FROM clean_places"
CLEAN_VEHICLES_SQL = f"{CLEAN_TABLES_SQL}\nSELECT * FROM clean_vehicles"
CLEAN_PERSONS_SQL = f"{CLEAN_TABLES_SQL}\nSELECT * FROM clean_persons"
