"""A small register that every rule of cleaning and every report can be checked on by hand.

All values are made up for the tests.  Columns not given are NULL.
"""

from __future__ import annotations

from roadtally.tables import ACCIDENTS, PERSONS, PLACES, VEHICLES

ACCIDENT_ROWS = [
    # Num_Acc, jour, mois, hrmn, lum, dep, atm
    ("A1", 5, 1, "07:30", 1, "75", 1),    # two vehicles, one death
    ("A1", 5, 1, "07:30", 1, "75", 1),    # exact repeat
    ("A2", 31, 2, "23:05", 3, "75", 2),   # 31 February is kept
    ("A3", 1, 12, "00:00", 1, "2A", 1),   # range bounds, text department
    ("A4", 9, 6, None, 1, "2A", None),    # no time, no weather
    ("A5", 9, 6, "xx:10", 5, "01", 1),    # bad time, leading zero, no place
    ("A6", 9, 6, "12:00", 1, "01", 1),    # no person, no vehicle
    ("A7", 9, 13, "12:00", 1, "01", 1),   # bad month
    ("A8", 0, 6, "12:00", 1, "01", 1),    # bad day
    (None, 9, 6, "12:00", 1, "01", 1),    # no id
]
PLACE_ROWS = [("A1", 3), ("A1", 4), ("A2", 4), ("A3", 3), ("A4", 1), ("A6", 1), (None, 1)]
VEHICLE_ROWS = [("A1", "V1"), ("A1", "V2"), ("A1", "V2"), ("A2", "V3"), ("A3", "V4"), ("A4", None), ("A4", None),
                ("A5", "V5"), (None, "V9")]
PERSON_ROWS = [("A1", "U1", 2), ("A1", "U2", 1), ("A1", "U2", 1), ("A2", "U3", 2), ("A2", "U4", 4), ("A3", "U5", 3),
               ("A3", "U6", -1), ("A4", "U7", 4), ("A5", "U8", 2), ("A7", "U9", 2), (None, "U0", 2)]


def _frame(spark, spec, names, rows):
    cols = spec.columns
    full = [tuple(dict(zip(names, r)).get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, spec.schema)


def raw_tables(spark):
    return {
        "accidents": _frame(spark, ACCIDENTS, ["Num_Acc", "jour", "mois", "hrmn", "lum", "dep", "atm"], ACCIDENT_ROWS),
        "places": _frame(spark, PLACES, ["Num_Acc", "catr"], PLACE_ROWS),
        "vehicles": _frame(spark, VEHICLES, ["Num_Acc", "id_vehicule"], VEHICLE_ROWS),
        "persons": _frame(spark, PERSONS, ["Num_Acc", "id_usager", "grav"], PERSON_ROWS),
    }
