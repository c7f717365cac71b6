"""Preparing a table for modelling: reproducible splits and folds, one-hot
encoding, standardisation and Box-Cox power transforms.

``fit`` steps return small DataFrames or dictionaries (one entry per feature or
level); ``apply`` steps are plain column expressions, so transformed tables
never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.operators.profile import long_values

# Rows are numbered inside hash buckets: 2 ** BUCKET_BITS of them at most.
BUCKET_BITS = 14


def stable_row_index(df: DataFrame, key_cols: Sequence[str], out_col: str = "_idx",
                     bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Number the rows 0..n-1 in a fixed pseudo-random order given only by the keys.

    The order is (64-bit hash of the keys, keys), so the index depends neither on how
    the data is partitioned nor on the number of buckets.  A bucket is a range of
    hashes (their first ``bucket_bits`` bits, at least one); bucket offsets come from a
    running sum over the bucket counts, and rows are numbered within their bucket only,
    so no step ever puts the whole table in one task.
    """
    h = F.xxhash64(*[F.col(c) for c in key_cols])
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 64 - bucket_bits))
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_size").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *key_cols)) - 1
    return (hashed.join(offsets.select("_b", "_off"), "_b")
            .withColumn(out_col, F.col("_off") + within)
            .drop("_h", "_b", "_off"))


def hash_split(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2,
               out_col: str = "split") -> DataFrame:
    """Label exactly ``ceil(test_fraction * n)`` rows 'test' and the rest 'train'."""
    n = df.count()
    n_test = math.ceil(test_fraction * n - 1e-9)
    indexed = stable_row_index(df, key_cols)
    return indexed.withColumn(out_col, F.when(F.col("_idx") < n_test, F.lit("test"))
                              .otherwise(F.lit("train"))).drop("_idx")


def kfold_assign(df: DataFrame, key_cols: Sequence[str], k: int = 5,
                 out_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row; fold sizes differ by at most one."""
    indexed = stable_row_index(df, key_cols)
    return indexed.withColumn(out_col, F.pmod(F.col("_idx"), F.lit(k)).cast("int")).drop("_idx")


def one_hot_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature, level, rank`` of the kept levels: distinct non-NULL values as text in
    ascending order, the first one dropped."""
    vals = long_values(df, cols, as_type="string").filter(F.col("value").isNotNull())
    levels = vals.select(F.col("column").alias("feature"), F.col("value").alias("level")).distinct()
    ranked = levels.withColumn("rank", F.row_number().over(
        Window.partitionBy("feature").orderBy("level")))
    return ranked.filter(F.col("rank") > 1)


def one_hot_long(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str],
                 levels: DataFrame | None = None) -> DataFrame:
    """``ids..., feature, level, value``: 1 where the row's value equals the kept level, else 0.

    Levels are fitted on ``df`` unless given (fit on training rows, apply to
    test rows: unseen values then give 0 everywhere)."""
    levels = one_hot_levels(df, cols) if levels is None else levels
    vals = long_values(df, cols, ids=id_cols, as_type="string") \
        .withColumnRenamed("column", "feature")
    joined = vals.join(levels.select("feature", "level"), "feature")
    return joined.select(*id_cols, "feature", "level",
                         F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0))
                         .alias("value"))


def indicator_columns(levels: DataFrame) -> list[tuple[str, str, str]]:
    """``(feature, level, wide column name)`` of the kept levels, in a fixed order.
    The level table has one row per kept level, so it is small by construction."""
    rows = levels.select("feature", "level").orderBy("feature", "level").collect()
    return [(r["feature"], r["level"], f"{r['feature']}__{r['level']}") for r in rows]


def one_hot_wide(df: DataFrame, indicators: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add one 0/1 column per kept level (NULL values give 0)."""
    cols = [F.coalesce((F.col(f).cast("string") == F.lit(level)).cast("int"), F.lit(0)).alias(name)
            for f, level, name in indicators]
    return df.select("*", *cols)


def standard_scale_fit(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (one aggregation)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scaled(col: str, mean: float | None, std: float | None) -> F.Column:
    """``(x - mean) / std``; 0 when std is 0; NULL stays NULL."""
    x = F.col(col).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def standard_scale_long(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str],
                        fit: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """``ids..., feature, scaled`` per row and feature."""
    fit = standard_scale_fit(df, cols) if fit is None else fit
    wide = df.select(*id_cols, *[scaled(c, *fit[c]).alias(c) for c in cols])
    return wide.unpivot(list(id_cols), list(cols), "feature", "scaled")


def boxcox_value(x: F.Column, lam: F.Column) -> F.Column:
    """``(x^lam - 1) / lam``, or ``ln x`` at lam = 0."""
    return F.when(lam == 0, F.log(x)).otherwise((F.pow(x, lam) - 1) / lam)


def _power_spreads(df: DataFrame, powers: dict[str, np.ndarray], centres: dict[str, float]) -> dict[str, np.ndarray]:
    """Population variance of each column after each of its ``powers``.  Every partition adds up
    its own values, taken from the transformed centre to keep the sums exact."""
    cols = list(powers)

    def transformed(values: np.ndarray, lam: np.ndarray) -> np.ndarray:
        safe = np.where(lam == 0, 1.0, lam)
        return np.where(lam == 0, np.log(values), (values ** safe - 1) / safe)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {c: np.zeros((3, len(powers[c]))) for c in cols}
        for batch in batches:
            for c in cols:
                values = batch[c].dropna().to_numpy(dtype=float)[:, None]
                away = transformed(values, powers[c]) - transformed(np.array([[centres[c]]]), powers[c])
                sums[c] += [np.full(len(powers[c]), float(len(values))), away.sum(0), (away ** 2).sum(0)]
        for c in cols:
            yield pd.DataFrame({"column": c, "i": np.arange(len(powers[c])), "n": sums[c][0], "s": sums[c][1], "q": sums[c][2]})

    partial = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(
        add_up, "column string, i int, n double, s double, q double")
    found = {c: np.zeros(len(powers[c])) for c in cols}
    for column, i, n, s, q in partial.groupBy("column", "i").agg(F.sum("n"), F.sum("s"), F.sum("q")).collect():
        found[column][i] = q / n - (s / n) ** 2
    return found


def boxcox_fit(df: DataFrame, cols: Sequence[str], lo: float = -5.0, hi: float = 5.0,
               grid: int = 41, rounds: int = 5, digits: int = 6) -> dict[str, float | None]:
    """Box-Cox power maximising the profile log-likelihood
    ``(lam - 1) * sum(ln x) - n/2 * ln(var_pop(y_lam))`` per column, within [lo, hi].

    Each round evaluates a grid of powers for every column in one pass, then narrows every
    interval around its best point; five rounds of 41 points pin lam to about 2e-7.  The
    result is rounded to ``digits`` places: below that the likelihood differences are
    smaller than the rounding noise of the sums, whose order varies between runs.  Columns
    with a value <= 0 get None; without columns the result is empty.
    """
    if not cols:
        return {}
    logs = [F.sum(F.log(F.when(F.col(c) > 0, F.col(c).cast("double")))).alias(f"log_{c}") for c in cols]
    base = df.agg(*[F.count(c).alias(f"n_{c}") for c in cols], *[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in cols], *logs).first()
    active = [c for c in cols if base[f"min_{c}"] is not None and base[f"min_{c}"] > 0]
    fitted: dict[str, float | None] = {c: None for c in cols}
    bounds = {c: (lo, hi) for c in active}
    centres = {c: math.exp(base[f"log_{c}"] / base[f"n_{c}"]) for c in active}
    for _ in range(rounds if active else 0):
        powers = {c: np.linspace(*bounds[c], grid) for c in active}
        for c, spread in _power_spreads(df, powers, centres).items():
            with np.errstate(divide="ignore"):
                likelihood = (powers[c] - 1) * base[f"log_{c}"] - base[f"n_{c}"] / 2 * np.log(np.maximum(spread, 0))
            # Without any spread every power is as good; the first one is taken.
            best = int(np.argmax(np.where(spread > 0, likelihood, -np.inf)))
            fitted[c], width = float(powers[c][best]), powers[c][1] - powers[c][0]
            bounds[c] = max(lo, fitted[c] - width), min(hi, fitted[c] + width)
    return {c: (None if v is None else round(v, digits)) for c, v in fitted.items()}


def boxcox_long(df: DataFrame, id_cols: Sequence[str], lambdas: dict[str, float | None]) -> DataFrame:
    """``ids..., feature, value`` transformed with each feature's fitted power; no rows if
    no feature has one."""
    keep = [c for c, lam in lambdas.items() if lam is not None]
    if not keep:
        return df.select(*id_cols, F.lit("").alias("feature"), F.lit(0.0).alias("value")).filter(F.lit(False))
    wide = df.select(*id_cols, *[boxcox_value(F.col(c).cast("double"), F.lit(lambdas[c])).alias(c)
                                 for c in keep])
    return wide.unpivot(list(id_cols), keep, "feature", "value")
