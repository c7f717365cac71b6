"""Distributions over labels and categories, and medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions import money_to_int


def distinct_ids_per_label(df: DataFrame, id_col: str, label_col: str,
                           by: Sequence[str] = (), out_col: str = "complaints",
                           approx_rsd: float | None = None) -> DataFrame:
    """Number of distinct ids per label (and ``by`` keys); NULL and '' labels dropped.

    Exact form: distinct ``(by, label, id)`` first, deduplicated map-side before
    the shuffle, then a count per label.  With ``approx_rsd`` a HyperLogLog++
    sketch per label replaces the distinct step, so memory per label is fixed
    however many ids a label has.
    """
    labelled = df.filter(F.col(label_col).isNotNull() & (F.col(label_col) != F.lit("")))
    if approx_rsd is not None:
        return labelled.groupBy(*by, label_col).agg(
            F.approx_count_distinct(id_col, approx_rsd).alias(out_col))
    return (labelled.select(*by, label_col, id_col).distinct()
            .groupBy(*by, label_col).agg(F.count(F.lit(1)).alias(out_col)))


def category_distribution(links: DataFrame, categories: DataFrame, label_cols: Sequence[str],
                          count_col: str, by: Sequence[str] = (), id_col: str = "allegation_id",
                          category_id: str = "allegation_category_id",
                          out_col: str = "count") -> DataFrame:
    """Complaints per category label(s), largest first within ``by``.

    Distinct (complaint, category id) pairs are counted per category id first,
    so only one row per (``by``, category id) meets the category table, which
    is small.  A pair counts when its
    ``count_col`` label is not NULL; NULL labels form their own row with 0.
    Pairs with a NULL or unknown category id drop out.
    """
    pairs = links.select(*by, id_col, category_id).distinct()
    per_id = pairs.groupBy(*by, category_id).agg(F.count(F.lit(1)).alias("_n"))
    dims = categories.select(F.col("id").alias(category_id),
                             *dict.fromkeys([*label_cols, count_col]))
    joined = per_id.join(dims, category_id)
    counted = F.when(F.col(count_col).isNotNull(), F.col("_n")).otherwise(F.lit(0))
    out = joined.groupBy(*by, *label_cols).agg(F.sum(counted).cast("long").alias(out_col))
    return out.orderBy(*by, F.desc(out_col), *label_cols)


def income_values(df: DataFrame, text_col: str, out_col: str = "income") -> DataFrame:
    """Money text read as integers; unreadable or NULL values dropped."""
    return (df.withColumn(out_col, money_to_int(F.col(text_col)))
            .filter(F.col(out_col).isNotNull()).drop(text_col))


def median_per_side(df: DataFrame, side_col: str, value_col: str, sides: Sequence[str],
                    exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """One row with ``<side>_median_<value_col>`` per side (NULL when a side has no value).

    Exact: continuous median (mean of the middle pair).  Approximate: Greenwald-
    Khanna sketch with rank error at most ``1/accuracy`` of the count.
    """
    aggs = []
    for side in sides:
        v = F.when(F.col(side_col) == F.lit(side), F.col(value_col)).cast("double")
        m = F.percentile(v, 0.5) if exact else F.percentile_approx(v, 0.5, accuracy)
        aggs.append(m.cast("double").alias(f"{side}_median_{value_col}"))
    return df.agg(*aggs)
