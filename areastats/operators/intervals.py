"""Service intervals: who was active in a window or in a calendar year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ts(value: str | dt.date) -> F.Column:
    text = value.isoformat() if isinstance(value, dt.date) else value
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def overlaps(start_col: str, end_col: str, lo, hi, open_end_active: bool) -> F.Column:
    """``start <= hi and end >= lo``; an open end (NULL) counts as active only when asked.
    A NULL start never overlaps.  Bounds compare as timestamps at midnight."""
    ends = F.col(end_col) >= _ts(lo)
    if open_end_active:
        ends = ends | F.col(end_col).isNull()
    return (F.col(start_col) <= _ts(hi)) & ends


def active_between(df: DataFrame, start_col: str, end_col: str, lo, hi,
                   open_end_active: bool) -> DataFrame:
    """Rows whose interval overlaps ``[lo, hi]``."""
    return df.filter(overlaps(start_col, end_col, lo, hi, open_end_active))


def first_year_served(start_col: str) -> F.Column:
    """First year Y with ``start <= Y-12-31 00:00``."""
    year = F.year(start_col)
    last_day = F.make_timestamp_ntz(year, F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0))
    return F.when(F.col(start_col) <= last_day, year).otherwise(year + 1)


def active_years(df: DataFrame, start_col: str, end_col: str, first_year: int,
                 last_year: int, year_col: str = "year") -> DataFrame:
    """One row per input row and calendar year Y in ``[first_year, last_year]`` in which
    it was active: ``start <= Y-12-31 00:00`` and (``end >= Y-01-01`` or end NULL).

    The years are generated per row from its own bounds (at most the width of
    the requested span), so no table of years is joined against every row.
    """
    first = first_year_served(start_col)
    last = F.coalesce(F.year(end_col), F.lit(last_year))
    lo = F.greatest(first, F.lit(first_year))
    hi = F.least(last, F.lit(last_year))
    with_span = df.filter(F.col(start_col).isNotNull()).withColumn("_lo", lo).withColumn("_hi", hi)
    return (with_span.filter(F.col("_lo") <= F.col("_hi"))
            .withColumn(year_col, F.explode(F.sequence("_lo", "_hi")))
            .drop("_lo", "_hi"))
