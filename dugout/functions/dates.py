"""Date expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_iso_date(col: Column | str) -> Column:
    """Text of a real calendar date in ``yyyy-MM-dd`` form as DATE, else NULL.

    Empty text, ``NaT``, impossible days such as ``2019-02-30`` and short
    forms such as ``2019-2-3`` all give NULL, never an error.

    A cast reads dates faster than a pattern does. It also takes other forms, but
    none of this length with both hyphens in place and a digit at the end.
    """
    text = _c(col)
    shaped = ((F.length(text) == 10) & (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
              & text.substr(10, 1).between("0", "9") & (text >= "0001"))
    return F.when(shaped, text.try_cast("date"))


def yyyymmdd_to_date(col: Column | str) -> Column:
    """An integer ``yyyyMMdd`` value as DATE (NULL when it is not a real day)."""
    return F.try_to_date(_c(col).cast("string"), "yyyyMMdd")


def date_to_yyyymmdd(col: Column | str) -> Column:
    """A DATE as the integer ``yyyyMMdd``."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_DAY)).cast("int"))


def season_of(col: Column | str) -> Column:
    """Season (calendar year) of a DATE as INT."""
    return F.year(_c(col)).cast("int")
