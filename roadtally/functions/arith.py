"""Exact arithmetic on counts: rounded ratios, guarded rates and flags.

Report measures are ratios of non-negative integers.  Dividing in floating
point and then rounding can land just below a tie (14.375 stored as
14.37499...), so these helpers round the exact ratio with integer division:
``round(a / b, 2) = floor((200 a + b) / (2 b)) / 100``, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.tables import KILLED


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Integer division of longs (SQL ``div``), exact for non-negative inputs."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def rounded_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals, exactly.

    Both inputs are non-negative integers; a zero or NULL denominator gives NULL.
    """
    a = _col(numerator).cast("long")
    b = _col(denominator).cast("long")
    unit = 10**scale
    scaled = int_div(a * (2 * unit) + b, b * 2)
    return F.when(b > 0, scaled.cast("double") / F.lit(float(unit)))


def guarded_rate(count: str | Column, total: str | Column, per: int = 100, scale: int = 2) -> Column:
    """``per * count / total`` rounded half up, or 0.0 unless ``total`` is positive."""
    c = _col(count).cast("long")
    t = _col(total).cast("long")
    return F.when(t > 0, rounded_ratio(c * per, t, scale)).otherwise(F.lit(0.0))


def killed_flag(grav: str | Column = "grav") -> Column:
    """1 for a person killed (injury code 2), else 0, also for NULL or invalid codes."""
    return F.when(_col(grav) == KILLED, 1).otherwise(0)
