"""Column profiles and summary statistics, all in long form (one row per column).

Columns are unpivoted into ``(column, value)`` pairs so one aggregation with a
single shuffle keyed by column name covers any number of columns.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def split_kinds(df: DataFrame) -> tuple[list[str], list[str]]:
    """Numeric and categorical column names, from the schema alone."""
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    return numeric, [f.name for f in df.schema.fields if f.name not in numeric]


def long_values(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
                as_type: str = "double") -> DataFrame:
    """``ids..., column, value`` with every listed column's value cast to one type."""
    casted = df.select(*ids, *[F.col(c).cast(as_type).alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), "column", "value")


def _schema_table(df: DataFrame) -> DataFrame:
    rows = [(f.name, f.dataType.simpleString(), "numeric" if is_numeric(f.dataType)
             else "categorical", i) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column string, type string, kind string, pos int")


def null_counts(df: DataFrame) -> DataFrame:
    """``column, rows, nulls`` in one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.sum(F.col(c).isNull().cast("long")).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    return wide.unpivot(["__rows"], df.columns, "column", "nulls") \
        .withColumnRenamed("__rows", "rows") \
        .withColumn("nulls", F.coalesce(F.col("nulls"), F.lit(0)).cast("long"))


def table_profile(df: DataFrame) -> DataFrame:
    """``column, type, kind, rows, nulls`` per column."""
    joined = null_counts(df).join(F.broadcast(_schema_table(df)), "column")
    return joined.orderBy("pos").select("column", "type", "kind", "rows", "nulls")


def null_profile(df: DataFrame) -> DataFrame:
    """``column, nulls, any_null`` per column (blank text is not NULL)."""
    return null_counts(df).select("column", "nulls", (F.col("nulls") > 0).alias("any_null"))


def duplicate_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows_before, rows_after, removed`` for exact duplicate rows
    (NULLs equal NULLs).  One grouping pass; copies collapse map-side."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
                      F.count(F.lit(1)).alias("rows_after")) \
        .withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def quartiles(value: F.Column, exact: bool = True, accuracy: int = 10_000) -> F.Column:
    """Array of the 25th, 50th and 75th percentiles.

    Exact: linear interpolation between order statistics; it keeps each group's
    distinct values in memory, which suits modelling panels and other tables of
    bounded size.  Approximate: a fixed-size sketch per group with rank error at
    most ``1/accuracy`` of the count, for columns of unbounded size.
    """
    probs = [0.25, 0.5, 0.75]
    return F.percentile(value, probs) if exact else F.percentile_approx(value, probs, accuracy)


def describe_columns(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column."""
    vals = long_values(df, cols).filter(F.col("value").isNotNull())
    stats = vals.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        quartiles(F.col("value"), exact).cast("array<double>").alias("_q"),
        F.max("value").alias("max"))
    return _all_columns(df, cols, stats).select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max")


def _all_columns(df: DataFrame, cols: Sequence[str], stats: DataFrame) -> DataFrame:
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(stats, "column", "left")


def box_stats(values: DataFrame, group_cols: Sequence[str], value_col: str = "value",
              exact: bool = True) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR of the box) and the
    number of values outside the fences, per group.  Two passes: quartiles, then
    a join of the (small, size-checked) per-group fences back to the values."""
    vals = values.filter(F.col(value_col).isNotNull())
    quart = vals.groupBy(*group_cols).agg(
        quartiles(F.col(value_col), exact).cast("array<double>").alias("_q")) \
        .select(*group_cols, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"))
    fences = quart.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
        .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = F.col(value_col)
    # NULL group values (a NULL level) are a group of their own, so match them null-safely.
    renamed = fences.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(group_cols)],
                            "q1", "median", "q3", "_lo", "_hi")
    cond = None
    for i, c in enumerate(group_cols):
        eq = vals[c].eqNullSafe(renamed[f"_k{i}"])
        cond = eq if cond is None else cond & eq
    keyed = vals.join(renamed, cond, "inner")
    out = keyed.groupBy(*group_cols, "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), v)).alias("outliers"))
    return out


def equal_width_histogram(values: DataFrame, value_col: str, bins: int = 20) -> DataFrame:
    """``bin, lo, hi, count, density`` for ``bins`` equal-width bins over [min, max];
    the maximum falls in the last bin, empty bins are listed with count 0."""
    vals = values.select(F.col(value_col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    lo_hi = vals.agg(F.min("x"), F.max("x"), F.count("x")).first()
    spark = values.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo_hi[2] == 0:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lo"),
                               F.lit(None).cast("double").alias("hi"),
                               F.lit(0).cast("long").alias("count"),
                               F.lit(None).cast("double").alias("density"))
    lo, hi, total = float(lo_hi[0]), float(lo_hi[1]), int(lo_hi[2])
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = all_bins.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    density = (F.col("count") / F.lit(total * width)) if width > 0 else F.lit(None)
    return out.withColumn("density", density.cast("double")).orderBy("bin")


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``col_a, col_b, r`` for every pair with ``col_a < col_b``, all pairs in one pass;
    rows where either value is NULL are left out of that pair; NULL for a constant."""
    pairs = [(a, b) for a, b in itertools.combinations(sorted(cols), 2)]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        r = F.corr(xa, xb)
        aggs.append(F.when(F.isnan(r), F.lit(None)).otherwise(r).alias(f"{a}\u0001{b}"))
    wide = df.agg(*aggs)
    long = wide.unpivot([], [f"`{a}\u0001{b}`" for a, b in pairs], "pair", "r")
    return long.select(F.split("pair", "\u0001")[0].alias("col_a"),
                       F.split("pair", "\u0001")[1].alias("col_b"), "r")


def column_skew(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-corrected skewness ``g1 * sqrt(n(n-1)) / (n-2)`` per column, most skewed first;
    NULL when fewer than 3 values or no spread."""
    vals = long_values(df, cols).filter(F.col("value").isNotNull())
    stats = vals.groupBy("column").agg(F.count("value").alias("n"),
                                       F.skewness("value").alias("g1"),
                                       F.var_pop("value").alias("m2"))
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("m2") > 0),
                  F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    out = _all_columns(df, cols, stats).select(
        "column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), skew.alias("skew"))
    return out.orderBy(F.desc_nulls_last("skew"), "column")


def value_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column, value, count, share`` per value of each column, NULL a value of its own."""
    vals = long_values(df, cols, as_type="string")
    counts = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    # Every row gives one value per column, so a column's counts sum to the row
    # count.  The totals are one row per column and are broadcast back, so a
    # column with very many distinct values never lands in a single task.
    totals = counts.groupBy("column").agg(F.sum("count").alias("_rows"))
    return counts.join(F.broadcast(totals), "column").select(
        "column", "value", "count", (F.col("count") / F.col("_rows")).alias("share"))


def dominant_values(df: DataFrame, cols: Sequence[str], threshold: float = 0.90) -> DataFrame:
    """``column, top_share, dominant``: the largest value share per column, NULL a value."""
    shares = value_shares(df, cols)
    return shares.groupBy("column").agg(F.max("share").alias("top_share")) \
        .withColumn("dominant", F.col("top_share") > F.lit(threshold))
