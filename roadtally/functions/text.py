"""Column expressions over text fields: time pieces, hour and integer parsing.

All are built from Spark built-ins so they stay inside whole-stage codegen and
never fail on bad input: text that is not a number gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that denotes a whole number once surrounding blanks are removed.
_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
# Integer field of a delivered file: an optional minus sign and digits, nothing else.
_FIELD_INT = r"^-?[0-9]+$"
# Float field of a delivered file: decimal point notation, optional exponent.
_FIELD_FLOAT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_pieces(hrmn: str | Column) -> Column:
    """Pieces of a time text between ':' characters, empty pieces kept."""
    return F.split(_col(hrmn), ":", -1)


def hour_text(hrmn: str | Column) -> Column:
    """Text before the first ':' (all of it when there is none), blanks kept."""
    return F.substring_index(_col(hrmn), ":", 1)


def whole_number(text: str | Column) -> Column:
    """Integer denoted by a text, blanks around it ignored, optional sign.

    NULL when the text is not a whole number within 32-bit range.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("int"))


def hour_of(hrmn: str | Column) -> Column:
    """Hour of day from an ``HH:MM`` text, with no range check.

    ``25:10`` gives 25 and ``0730`` gives 730; ``xx:10`` and NULL give NULL.
    """
    return whole_number(hour_text(hrmn))


def field_int(text: str | Column) -> Column:
    """Strict integer parse of a delimited-file field (``" -1"`` is not one)."""
    t = _col(text)
    return F.when(t.rlike(_FIELD_INT), t.try_cast("int"))


def field_float(text: str | Column) -> Column:
    """Strict float parse of a delimited-file field (a decimal comma is not one)."""
    t = _col(text)
    return F.when(t.rlike(_FIELD_FLOAT), t.try_cast("float"))
