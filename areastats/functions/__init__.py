"""Column expressions (JVM-side, inside whole-stage codegen) used by the operators."""

from areastats.functions.columns import (
    drop_last_chars, money_to_int, polygon_geojson, round_half_even, text_to_int, year_start,
)
