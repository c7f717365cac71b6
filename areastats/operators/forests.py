"""Random-forest autoregression of yearly series: each value from those before it.

A series is one short group, fitted on its own; all series run in parallel.  A forecast
needs a tree's mean at one point only, so a tree is grown along the way to that point.
Every column is tried at every split.  Such a tree cut at a depth is the tree grown to
that depth, and the first trees of a forest are a smaller forest, so one pass serves all
sizes and depths.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.operators.series import inputs_on, later

SEED = 123


def best_split(x: np.ndarray, y: np.ndarray) -> tuple[int, float] | None:
    """Column and threshold with the smallest squared error, None where no split helps.
    Of errors that differ by rounding only, the first column and threshold."""
    if len(y) < 2 or y.min() == y.max():
        return None
    order = np.argsort(x, axis=0, kind="stable")
    ranked = np.take_along_axis(x, order, axis=0)
    below = np.cumsum((y - y.mean())[order], axis=0)[:-1]
    n_below = np.arange(1, len(y))[:, None]
    gain = below ** 2 * (1 / n_below + 1 / (len(y) - n_below))
    gain[ranked[:-1] == ranked[1:]] = -1.0
    if gain.max() < 0:
        return None
    column, row = np.argwhere(gain.T >= gain.max() * (1 - 1e-9))[0]
    return int(column), float(ranked[row:row + 2, column].mean())


def node_means(x: np.ndarray, y: np.ndarray, point: np.ndarray, depth: int) -> list[float]:
    """Mean of the rows that share ``point``'s node after 0, 1, ... ``depth`` splits."""
    means = [y.mean()]
    while len(means) <= depth:
        split = best_split(x, y)
        if split is None:
            return means + means[-1:] * (depth + 1 - len(means))
        column, threshold = split
        same = (x[:, column] <= threshold) == (point[column] <= threshold)
        x, y = x[same], y[same]
        means.append(y.mean())
    return means


def next_value(values: np.ndarray, recent: np.ndarray, trees: int, depth: int,
               inputs: np.ndarray | None = None, coming: np.ndarray | None = None) -> np.ndarray:
    """What each tree fitted on ``values`` expects after the values ``recent``, by depth:
    shape (trees, depth + 1).  ``inputs`` has a row of further inputs for each value and
    ``coming`` those of the time to predict."""
    lags = len(recent)
    x, y = np.lib.stride_tricks.sliding_window_view(values, lags)[:-1], values[lags:]
    if inputs is not None:
        x, recent = np.hstack([x, inputs[lags:]]), np.append(recent, coming)
    samples = np.random.default_rng(SEED).integers(len(y), size=(trees, len(y)))
    return np.array([node_means(x[rows], y[rows], recent, depth) for rows in samples])


def backtest(train: DataFrame, lag_counts: Sequence[int], tree_counts: Sequence[int],
             depths: Sequence[int], initial: int, exog_cols: Sequence[str] = ()) -> DataFrame:
    """``series_id, lags, trees, depth, mse, best`` for every candidate and series.

    The error is that of forecasts one year ahead, refitted as the training years grow
    from the first ``initial`` ones (more than the lags).  ``best`` marks the smallest
    error; of equal ones, the fewest lags, trees and levels.  Columns ``exog_cols`` are
    further inputs, known for the year to forecast.  Years without a value or an input are
    left out; a series of ``initial`` values or fewer has a NULL error.
    """
    exog = list(exog_cols)

    def errors(series: pd.DataFrame) -> pd.DataFrame:
        known = series.dropna(subset=["value", *exog]).sort_values("ts")
        values, inputs = known["value"].to_numpy(dtype=float), known[exog].to_numpy(dtype=float)
        lags = int(series["lags"].iloc[0])
        squares = []
        for end in range(initial, len(values)):
            means = next_value(values[:end], values[end - lags:end], max(tree_counts), max(depths), inputs[:end], inputs[end])
            squares.append([(means[:n, d].mean() - values[end]) ** 2 for n in tree_counts for d in depths])
        out = pd.DataFrame([(n, d) for n in tree_counts for d in depths], columns=["trees", "depth"])
        out["mse"] = np.mean(squares, axis=0) if squares else np.nan
        return out.assign(series_id=series["series_id"].iloc[0], lags=lags)

    candidates = train.select("series_id", "ts", "value", *exog, F.explode(F.array(*map(F.lit, lag_counts))).alias("lags"))
    scores = candidates.groupBy("series_id", "lags").applyInPandas(
        errors, "series_id string, lags int, trees int, depth int, mse double")
    order = Window.partitionBy("series_id").orderBy(F.asc_nulls_last("mse"), "lags", "trees", "depth")
    return scores.withColumn("best", F.row_number().over(order) == 1)


def forecast(train: DataFrame, steps: int, exog_cols: Sequence[str] = ()) -> DataFrame:
    """``series_id, step, ts, prediction``: yearly forecasts, each feeding the next.

    ``train`` names the forest of each series in columns ``lags``, ``trees`` and ``depth``.
    NULL values are left out; a series without more values than lags has no forecast.
    With further inputs ``exog_cols``, ``train`` also has a row for each year to forecast,
    with its inputs and a NULL value; forecasts end before the first year without them.
    """
    exog = list(exog_cols)

    def extend(series: pd.DataFrame) -> pd.DataFrame:
        known = series.dropna(subset=["value", *exog]).sort_values("ts")
        lags, trees, depth = (int(series[name].iloc[0]) for name in ("lags", "trees", "depth"))
        values, inputs, rows = known["value"].to_numpy(dtype=float), known[exog].to_numpy(dtype=float), []
        recent = values[-lags:]
        for step in range(1, steps + 1 if len(values) > lags else 1):
            day = later(known["ts"].iloc[-1], step)
            coming = inputs_on(series, day, exog)
            if coming is None:
                break
            prediction = float(next_value(values, recent, trees, depth, inputs, coming)[:, depth].mean())
            recent = np.append(recent[1:], prediction)
            rows.append((series["series_id"].iloc[0], step, day, prediction))
        return pd.DataFrame(rows, columns=["series_id", "step", "ts", "prediction"])

    return train.groupBy("series_id").applyInPandas(
        extend, "series_id string, step int, ts date, prediction double")
