"""Declared layout of the four accident-register tables.

Each delivered file kind maps to one table. A ``TableSpec`` carries what every
job needs to know about a table: its declared schema (columns bind by
position, all nullable), its deduplication key, the range checks a row must
pass to be kept, the column the Silver copy is split by, and the prefix of the
delivered file names.  Column names are those of the register, because they
are the data contract with upstream producers and downstream readers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
FLOAT = T.FloatType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """How one register table is typed, validated, keyed and stored."""

    name: str
    file_prefix: str
    schema: T.StructType
    key: tuple[str, ...]
    # (column, low, high): the row is valid only if low <= column <= high (NULL fails).
    ranges: tuple[tuple[str, int, int], ...] = ()
    partition_column: str | None = None
    derived: tuple[tuple[str, T.DataType], ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def order_columns(self) -> list[str]:
        """Columns that pick the survivor among rows sharing a key, in table order."""
        return [c for c in self.columns if c not in self.key]

    @property
    def numeric_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if not isinstance(f.dataType, T.StringType)]

    @property
    def clean_schema(self) -> T.StructType:
        """Schema of the cleaned (Silver) table: raw columns plus derived ones."""
        return T.StructType(
            list(self.schema.fields) + [T.StructField(n, t, True) for n, t in self.derived]
        )


# Accidents: the `caract` files, one row per accident.
ACCIDENTS = TableSpec(
    name="accidents",
    file_prefix="caract-",
    schema=_schema(
        ("Num_Acc", STRING), ("jour", INT), ("mois", INT), ("an", INT), ("hrmn", STRING),
        ("lum", INT), ("dep", STRING), ("com", STRING), ("agg", INT), ("int", INT),
        ("atm", INT), ("col", INT), ("adr", STRING), ("lat", FLOAT), ("long", FLOAT),
    ),
    key=("Num_Acc",),
    ranges=(("mois", 1, 12), ("jour", 1, 31)),
    partition_column="mois",
    derived=(("heure", INT),),
)

# Places: the `lieux` files, road segments of an accident.
PLACES = TableSpec(
    name="places",
    file_prefix="lieux-",
    schema=_schema(
        ("Num_Acc", STRING), ("catr", INT), ("voie", STRING), ("v1", STRING), ("v2", STRING),
        ("circ", INT), ("nbv", INT), ("vosp", INT), ("prof", INT), ("pr", STRING),
        ("pr1", STRING), ("plan", INT), ("lartpc", STRING), ("larrout", STRING),
        ("surf", INT), ("infra", INT), ("situ", INT), ("vma", INT),
    ),
    key=("Num_Acc",),
)

# Vehicles: the `vehicules` files, vehicles involved in an accident.
VEHICLES = TableSpec(
    name="vehicles",
    file_prefix="vehicules-",
    schema=_schema(
        ("Num_Acc", STRING), ("id_vehicule", STRING), ("num_veh", STRING), ("senc", INT),
        ("catv", INT), ("obs", INT), ("obsm", INT), ("choc", INT), ("manv", INT),
        ("motor", INT), ("occutc", INT),
    ),
    key=("Num_Acc", "id_vehicule"),
)

# Persons: the `usagers` files, everyone involved; the largest table.
PERSONS = TableSpec(
    name="persons",
    file_prefix="usagers-",
    schema=_schema(
        ("Num_Acc", STRING), ("id_usager", STRING), ("id_vehicule", STRING), ("num_veh", STRING),
        ("place", INT), ("catu", INT), ("grav", INT), ("sexe", INT), ("an_nais", INT),
        ("trajet", INT), ("secu1", INT), ("secu2", INT), ("secu3", INT), ("locp", INT),
        ("actp", STRING), ("etatp", INT),
    ),
    key=("Num_Acc", "id_usager"),
    ranges=(("grav", 1, 4),),
    partition_column="grav",
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (ACCIDENTS, PLACES, VEHICLES, PERSONS)}
TABLE_ORDER: tuple[str, ...] = ("accidents", "places", "vehicles", "persons")

# Injury code of a person killed in the accident.
KILLED = 2
# Weather code of normal conditions.
NORMAL_WEATHER = 1

# Raw table of delivered text lines (one row per line of a delivered file).
CSV_LINES_SCHEMA = _schema(
    ("line_id", T.LongType()), ("file_name", STRING), ("line_no", INT), ("line", STRING),
)
