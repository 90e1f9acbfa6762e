"""Numeric expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so averages skip it like a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def coerce_double(col: Column | str) -> Column:
    """Text or number as DOUBLE; unparsable text and NaN become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return nan_to_null(F.trim(c.cast("string")).try_cast("double"))
