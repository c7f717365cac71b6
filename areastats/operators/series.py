"""Panels of regular yearly series: grids, splits, lags, backtest folds and forecasts.

A panel holds many series side by side (``series_id, ts, value``); every step
is partitioned by series, so the work spreads over series and a single series
never has to leave its task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regular_yearly(df: DataFrame, id_col: str, year_col: str, value_col: str) -> DataFrame:
    """``series_id, ts, value`` with one row per year from each series' first to last
    year; years without a row get NULL."""
    spans = df.groupBy(id_col).agg(F.min(year_col).alias("_lo"), F.max(year_col).alias("_hi"))
    grid = spans.select(id_col, F.explode(F.sequence("_lo", "_hi")).alias(year_col))
    values = df.select(id_col, year_col, F.col(value_col).cast("double").alias("value"))
    joined = grid.join(values, [id_col, year_col], "left")
    return joined.select(F.col(id_col).alias("series_id"),
                         F.make_date(F.col(year_col).cast("int"), F.lit(1), F.lit(1)).alias("ts"),
                         "value")


def train_test(df: DataFrame, cut: str, ts_col: str = "ts", out_col: str = "split") -> DataFrame:
    """Label rows with ``ts <= cut`` 'train', later ones 'test'."""
    return df.withColumn(out_col, F.when(F.col(ts_col) <= F.lit(cut).cast("date"), F.lit("train"))
                         .otherwise(F.lit("test")))


def lag_matrix(df: DataFrame, k: int, id_col: str = "series_id", ts_col: str = "ts",
               value_col: str = "value") -> DataFrame:
    """``series_id, ts, y, lag_1..lag_k`` for positions with k earlier rows and no NULL."""
    w = Window.partitionBy(id_col).orderBy(ts_col)
    lags = [F.lag(value_col, i).over(w).alias(f"lag_{i}") for i in range(1, k + 1)]
    out = df.select(id_col, ts_col, F.col(value_col).alias("y"), *lags)
    return out.dropna(subset=["y"] + [f"lag_{i}" for i in range(1, k + 1)])


def expanding_folds(train: DataFrame, initial: int = 10, id_col: str = "series_id",
                    ts_col: str = "ts") -> DataFrame:
    """Expanding-window folds of each series: with rows numbered 1..m in time order,
    fold f = 1..m-initial trains on rows 1..initial-1+f and tests row initial+f.

    Each row lists the folds it belongs to by arithmetic on its own position,
    so no table of folds is joined against the rows.
    """
    w = Window.partitionBy(id_col).orderBy(ts_col)
    numbered = train.select(id_col, ts_col, F.row_number().over(w).alias("_r"),
                            F.count(F.lit(1)).over(Window.partitionBy(id_col)).alias("_m"))
    folds = F.col("_m") - F.lit(initial)
    first_fold = F.greatest(F.col("_r") - F.lit(initial - 1), F.lit(1))
    train_rows = numbered.filter(first_fold <= folds).select(
        id_col, ts_col, F.explode(F.sequence(first_fold, folds)).alias("fold"),
        F.lit("train").alias("role"))
    test_rows = numbered.filter(F.col("_r") > F.lit(initial)).select(
        id_col, ts_col, (F.col("_r") - F.lit(initial)).alias("fold"), F.lit("test").alias("role"))
    out = train_rows.unionByName(test_rows)
    return out.select(id_col, F.col("fold").cast("int"), ts_col, "role")


def later(day: dt.date, years: int) -> dt.date:
    """The same day some years later."""
    return (pd.Timestamp(day) + pd.DateOffset(years=years)).date()


def inputs_on(series: pd.DataFrame, day: dt.date, exog: list[str]) -> np.ndarray | None:
    """Further inputs of one series on a day, None if one is missing; empty without ``exog``."""
    if not exog:
        return np.zeros(0)
    found = series.loc[series["ts"] == day, exog].dropna().to_numpy(dtype=float)
    return found[0] if len(found) else None


def _linear_ar_forecast(pdf: pd.DataFrame, lags: int, steps: int, min_rows: int, exog: list[str]) -> pd.DataFrame:
    known = pdf.dropna(subset=["value", *exog]).sort_values("ts")
    y, inputs, out = known["value"].to_numpy(dtype=float), known[exog].to_numpy(dtype=float), []
    if len(y) >= max(min_rows, lags + 1):
        rows = np.array([np.concatenate([[1.0], y[t - lags:t][::-1], inputs[t]]) for t in range(lags, len(y))])
        coef, *_ = np.linalg.lstsq(rows, y[lags:], rcond=None)
        history = list(y)
        for step in range(1, steps + 1):
            day = later(known["ts"].iloc[-1], step)
            coming = inputs_on(pdf, day, exog)
            if coming is None:
                break
            history.append(float(np.concatenate([[1.0], history[-1:-lags - 1:-1], coming]) @ coef))
            out.append((known["series_id"].iloc[0], step, day, history[-1]))
    return pd.DataFrame(out, columns=["series_id", "step", "ts", "prediction"])


def forecast_linear_ar(train: DataFrame, lags: int = 3, steps: int = 4, min_rows: int = 5,
                       id_col: str = "series_id", exog_cols: Sequence[str] = ()) -> DataFrame:
    """Recursive ``steps``-ahead forecasts from ``y_t = c + sum a_i y_{t-i} + sum b_j x_{j,t}``
    fitted by least squares per series; one pandas group per series.

    ``exog_cols`` are the further inputs x.  With them, ``train`` also has a row for each year
    to forecast, with its inputs and a NULL value; forecasts end before the first year
    without them.  Other years without a value or an input are left out.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return _linear_ar_forecast(pdf, lags, steps, min_rows, list(exog_cols))
    return (train.select(F.col(id_col).alias("series_id"), "ts", "value", *exog_cols)
            .groupBy("series_id")
            .applyInPandas(fit, "series_id string, step int, ts date, prediction double"))


def forecast_errors(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """``series_id, n, mse`` of predictions against the test values with the same ts."""
    pairs = predictions.join(test.select("series_id", "ts", "value"), ["series_id", "ts"]) \
        .filter(F.col("value").isNotNull())
    return pairs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("value") - F.col("prediction"), 2)).alias("mse"))
