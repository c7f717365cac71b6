"""Scalar column expressions.

All of these are built from Spark's own functions, so they run inside
whole-stage code generation with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_to_int(col: Column) -> Column:
    """Text to integer; NULL for text that does not read as an integer.

    ``try_cast`` rather than ``cast``: under ANSI mode a plain cast raises on the
    first unreadable value, and the optimizer may evaluate it before a filter
    that would have removed that value.
    """
    return col.try_cast("bigint")


def drop_last_chars(col: Column, n: int) -> Column:
    """The text without its last ``n`` characters (empty when shorter)."""
    return col.substr(F.lit(1), F.greatest(F.length(col) - F.lit(n), F.lit(0)))


def money_to_int(col: Column) -> Column:
    """Money text such as ``$51,713`` to the integer 51713; NULL when unreadable."""
    return F.translate(col, "$,", "").try_cast("bigint")


def round_half_even(col: Column, digits: int) -> Column:
    """Round as NumPy does: scale, round halves to even, scale back."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def polygon_geojson(col: Column, digits: int = 4) -> Column:
    """GeoJSON Polygon text of rings of ``[lon, lat]`` points, coordinates rounded
    half away from zero to ``digits`` places; NULL polygon gives NULL."""
    rounded = F.transform(col, lambda ring: F.transform(
        ring, lambda point: F.transform(point, lambda v: F.round(v, digits))))
    return F.when(col.isNotNull(), F.to_json(F.struct(
        F.lit("Polygon").alias("type"), rounded.alias("coordinates"))))


def year_start(year: Column) -> Column:
    """January 1 of ``year`` as a date."""
    return F.make_date(year.cast("int"), F.lit(1), F.lit(1))
