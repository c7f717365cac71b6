"""Shares of a total and comparisons of two distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, group_cols: Sequence[str], value_col: str,
                   total_col: str = "total", share_col: str = "share") -> DataFrame:
    """Add the group total of ``value_col`` and ``value / total`` as a double.

    Meant for already aggregated rows (one per group and label), where a window
    over the group is one small pass instead of a join to a second aggregate.
    NULL group keys form their own group.
    """
    w = Window.partitionBy(*group_cols)
    return (df.withColumn(total_col, F.sum(value_col).over(w))
            .withColumn(share_col, F.when(F.col(total_col) != 0,
                                          F.col(value_col).cast("double") / F.col(total_col))))


def rounded_share(df: DataFrame, group_col: str, label_col: str, part_col: str,
                  digits: int = 4, out_col: str = "share") -> DataFrame:
    """``group, label, round(part / group total, digits)`` (halves away from zero)."""
    shared = share_of_total(df, [group_col], part_col, "_total", "_share")
    return shared.select(group_col, label_col, F.round("_share", digits).alias(out_col))


def compare_distributions(left: DataFrame, right: DataFrame, keys: Sequence[str],
                          fill_zero: bool = False) -> DataFrame:
    """Full outer join of two distributions on ``keys`` with one coalesced key column each;
    the value of a side missing a label is NULL (0 with ``fill_zero``)."""
    out = left.join(right, list(keys), "full")
    if fill_zero:
        values = [c for c in out.columns if c not in keys]
        out = out.fillna(0, subset=values)
    return out


def group_counts(df: DataFrame, keys: Sequence[str], out_col: str = "cnt") -> DataFrame:
    """Rows per key combination (NULL keys form groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))
