"""Forests on short series against trees grown in full, and the jobs built on them."""

import datetime as dt

import numpy as np
import pytest

from areastats.operators import forests
from areastats.plans import forecasting
from areastats.sources.versions import current_table, table_path


def predict(x, y, point, depth):
    """A tree grown level by level over every possible split, in plain Python."""
    found = None
    for column in range(len(x[0])):
        for low, high in zip(sorted({r[column] for r in x}), sorted({r[column] for r in x})[1:]):
            cut = (low + high) / 2
            sides = [[v for r, v in zip(x, y) if (r[column] <= cut) == left] for left in (True, False)]
            error = sum(sum((v - sum(s) / len(s)) ** 2 for v in s) for s in sides)
            if found is None or error < found[0] - 1e-9:
                found = (error, column, cut)
    if depth == 0 or found is None or len(set(y)) == 1:
        return sum(y) / len(y)
    _, column, cut = found
    rows = [(r, v) for r, v in zip(x, y) if (r[column] <= cut) == (point[column] <= cut)]
    return predict([r for r, _ in rows], [v for _, v in rows], point, depth - 1)


def test_trees_match_plain_ones():
    chance = np.random.default_rng(5)
    for _ in range(20):
        x, y, point = chance.normal(size=(12, 3)), chance.normal(size=12), chance.normal(size=3)
        means = forests.node_means(x, y, point, 4)
        assert means == pytest.approx([predict(x.tolist(), y.tolist(), point, d) for d in range(5)])


def yearly(spark, series):
    rows = [(name, dt.date(2000 + i, 1, 1), v) for name, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ts date, value double")


def test_backtest_error_is_that_of_refitted_forecasts(spark):
    values = [float(v) for v in (3, 5, 4, 6, 8, 7, 9, 12, 10, 11, 13, 12)]
    train = yearly(spark, {"long": values, "short": [1.0, 2.0], "gap": [None, *values]})
    found = forests.backtest(train, [2, 3], [5, 20], [1, 3], 9).collect()
    errors = {(r.series_id, r.lags, r.trees, r.depth): r.mse for r in found}
    assert len(errors) == 3 * 8
    squares = []
    for end in range(9, 12):
        x = [values[i:i + 2] for i in range(end - 2)]
        draws = np.random.default_rng(forests.SEED).integers(end - 2, size=(20, end - 2))[:5]
        trees = [predict([x[i] for i in d], [values[i + 2] for i in d], values[end - 2:end], 3) for d in draws]
        squares.append((np.mean(trees) - values[end]) ** 2)
    assert errors["long", 2, 5, 3] == errors["gap", 2, 5, 3] == pytest.approx(np.mean(squares))
    assert errors["short", 2, 5, 3] is None
    best = {r.series_id: r for r in found if r.best}
    assert best["long"].mse == min(v for k, v in errors.items() if k[0] == "long") and len(best) == 3
    ahead = forests.forecast(train.join(spark.createDataFrame(list(best.values())), "series_id"), 4).collect()
    assert sorted((r.series_id, r.ts.year) for r in ahead) == [("gap", y) for y in range(2013, 2017)] + [("long", y) for y in range(2012, 2016)]
    assert all(3 <= r.prediction <= 13 for r in ahead)


def test_headcount_forecast(spark, sf001):
    runs = [forecasting.headcount_forecast(spark, sf001).sort("series_id", "year").collect() for _ in range(2)]
    assert runs[0] == runs[1]
    assert [(r.series_id, r.year) for r in runs[0]] == [(s, y) for s in ("north", "south") for y in range(2015, 2019)]
    assert current_table(spark, table_path(spark, "headcount_backtest")).count() == 2 * 18
    errors = {r.series_id: r.mse for r in current_table(spark, table_path(spark, "headcount_forecast_error")).collect()}
    for side in ("north", "south"):
        assert errors[side] == pytest.approx(np.mean([(r.actual - r.prediction) ** 2 for r in runs[0] if r.series_id == side]))


def test_report_covers_every_stored_series(spark, sf001):
    found = forecasting.forecast_report(spark, sf001).collect()
    assert {r.series_id for r in found} == {f"{side}_{kind}" for side in ("north", "south") for kind in ("cr_per_capita", "police_count")}
    assert {r.section for r in found} == {f"{m}_{k}" for m in ("linear", "forest", "searched_forest") for k in ("forecast", "mse")}
