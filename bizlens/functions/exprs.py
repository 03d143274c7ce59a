"""Small column-expression helpers.

Everything here builds a `Column` from Spark built-ins so the expressions stay
inside whole-stage code generation; nothing evaluates in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month", "quarter", "year")


def nsum(c: Column | str) -> Column:
    """NULL-skipping sum that is 0.0 (not NULL) over no values."""
    return F.coalesce(F.sum(c).cast("double"), F.lit(0.0))


def period_floor(d: Column | str, period: str) -> Column:
    """First day of the period holding date `d`.

    Weeks start on Sunday (Spark's `dayofweek` is 1 for Sunday); quarters
    start in January, April, July and October.
    """
    d = F.col(d) if isinstance(d, str) else d
    if period == "day":
        return d
    if period == "week":
        return F.date_sub(d, F.dayofweek(d) - 1)
    if period in ("month", "quarter", "year"):
        return F.trunc(d, period)
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
