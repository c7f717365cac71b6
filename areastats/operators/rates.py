"""Yearly counts, per-capita rates and their alignment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def from_year(date_col: str, min_year: int | None) -> F.Column:
    """Predicate ``year(date) >= min_year`` written as a plain range on the column,
    so the Parquet reader can skip row groups by their statistics."""
    if min_year is None:
        return F.col(date_col).isNotNull()
    return F.col(date_col) >= F.lit(f"{int(min_year):04d}-01-01 00:00:00").cast("timestamp_ntz")


def yearly_counts(df: DataFrame, date_col: str, by: Sequence[str] = (),
                  min_year: int | None = None, year_col: str = "year",
                  count_col: str = "complaints") -> DataFrame:
    """Rows per ``by`` keys and calendar year of ``date_col``; NULL dates dropped."""
    return (df.filter(from_year(date_col, min_year))
            .groupBy(*by, F.year(date_col).alias(year_col))
            .agg(F.count(F.lit(1)).alias(count_col)))


def rate_over(count: F.Column, denominator: F.Column) -> F.Column:
    """``count / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, count.cast("double") / denominator.cast("double"))


def with_constant_denominator(df: DataFrame, key: str, denominators: Mapping[str, float],
                              count_col: str, out_col: str = "rate") -> DataFrame:
    """Divide ``count_col`` by a per-key constant (for example a side's population)."""
    lookup = F.create_map(*[x for k, v in denominators.items()
                            for x in (F.lit(k), F.lit(float(v)))])
    return df.withColumn(out_col, F.col(count_col).cast("double") / lookup[F.col(key)])


def side_by_side(long_df: DataFrame, key: str, side_col: str, value_col: str,
                 sides: Sequence[tuple[str, str]]) -> DataFrame:
    """Align per-side values on ``key``: one column per side, only keys present on all sides.

    One conditional aggregate instead of a self join per side.
    ``sides`` lists ``(side value, output column)`` in output order.
    """
    aggs = [F.max(F.when(F.col(side_col) == F.lit(s), F.col(value_col))).alias(out)
            for s, out in sides]
    wide = long_df.groupBy(key).agg(*aggs)
    cond = None
    for _, out in sides:
        c = F.col(out).isNotNull()
        cond = c if cond is None else cond & c
    return wide.filter(cond)


def population_by_area(population: DataFrame) -> DataFrame:
    """``area_id, population`` summed over all rows of an area."""
    return population.groupBy("area_id").agg(F.sum("count").alias("population"))
