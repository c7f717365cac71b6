"""Forecasts with further inputs, and one forest for many series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from areastats.operators import forests, pooled_forest, series
from areastats.plans import complaint_models, forecasting
from areastats.sources.versions import current_table, table_path


def yearly(spark, rows):
    return spark.createDataFrame([("a", dt.date(2000 + k, 1, 1), v, x) for k, (v, x) in enumerate(rows)],
                                 "series_id string, ts date, value double, x double")


def test_linear_forecast_uses_the_input_of_each_year(spark):
    # value = 2 + value before / 2 + 3 x, so the forecasts can be computed by hand.
    inputs, values = [1.0, 4.0, 2.0, 0.0, 5.0, 3.0, 1.0, 2.0], [10.0]
    for x in inputs[1:]:
        values.append(2 + values[-1] / 2 + 3 * x)
    coming = [7.0, 1.0]
    table = yearly(spark, [*zip(values, inputs), *((None, x) for x in coming), (None, None), (None, 5.0)])
    found = series.forecast_linear_ar(table, 1, 4, exog_cols=["x"]).orderBy("step").collect()
    first = 2 + values[-1] / 2 + 3 * 7
    assert [r.prediction for r in found] == pytest.approx([first, 2 + first / 2 + 3 * 1])
    assert [r.ts.year for r in found] == [2008, 2009]  # no input is known for 2010


def test_forest_forecast_uses_the_input_of_each_year(spark):
    rows = [(100.0 if k % 3 == 0 else 0.0, float(k % 3 == 0)) for k in range(16)]
    table = yearly(spark, [*rows, (None, 0.0), (None, 1.0)]).withColumns({"lags": F.lit(1), "trees": F.lit(50), "depth": F.lit(3)})
    low, high = [r.prediction for r in forests.forecast(table, 2, ["x"]).orderBy("step").collect()]
    assert low < 20 and high > 80
    errors = forests.backtest(yearly(spark, rows), [1], [50], [3], 10, ["x"]).collect() + forests.backtest(yearly(spark, rows), [1], [50], [3], 10).collect()
    assert errors[0].mse < errors[1].mse


def test_headcount_forecast_by_complaints(spark, sf001):
    found = forecasting.headcount_forecast_by_complaints(spark, sf001).collect()
    heads = {(r.series_id, r.ts.year): r.value for r in forecasting.headcount_series(forecasting.Tables(spark, sf001)).collect()}
    assert {(r.series_id, r.year) for r in found} == {(side, year) for side in ("north", "south") for year in range(2015, 2019)}
    for r in found:
        known = [v for (side, year), v in heads.items() if side == r.series_id and year <= 2014]
        assert r.actual == heads[r.series_id, r.year] and min(known) <= r.prediction <= max(known)
    assert current_table(spark, table_path(spark, "headcount_by_complaints_backtest")).count() == 2 * 18
    assert current_table(spark, table_path(spark, "headcount_by_complaints_error")).count() == 2 * 2


def test_one_forest_beats_separate_ones_on_related_series(spark):
    """Made-up series of eight values that all follow the same rule around a level of their own."""
    chance = random.Random(4)
    rows = []
    for k in range(10_000):
        level = chance.choice([1.0, 5.0, 20.0])
        values = [level * chance.uniform(0.5, 1.5)]
        for _ in range(8):
            values.append(level + 0.8 * (level - values[-1]) + chance.gauss(0, 0.05 * level))
        rows.append((k, values[:-1], values[-1]))
    table = spark.createDataFrame(rows, "series_id long, values array<double>, next double")
    pooled = pooled_forest.forecast(pooled_forest.fit(table, 2), table, 2, 1).join(table.select("series_id", "next"), "series_id")
    few = table.filter("series_id < 200").select(F.col("series_id").cast("string"), F.posexplode("values").alias("at", "value")).select(
        "series_id", F.make_date(F.col("at") + 2000, F.lit(1), F.lit(1)).alias("ts"), "value", F.lit(2).alias("lags"), F.lit(50).alias("trees"), F.lit(3).alias("depth"))
    separate = forests.forecast(few, 1).join(table.select("series_id", "next"), "series_id")
    error = F.avg(F.pow(F.col("prediction") - F.col("next"), 2))
    assert pooled.count() == 10_000
    assert pooled.filter("series_id < 200").agg(error).first()[0] < 0.7 * separate.agg(error).first()[0]


def test_officer_complaint_forecast(spark, sf001):
    found = complaint_models.officer_complaint_forecast(spark, sf001)
    again = complaint_models.officer_complaint_forecast(spark, sf001)
    assert found.exceptAll(again).isEmpty()
    before = complaint_models.officer_year_complaints(complaint_models.Tables(spark, sf001)).filter("year = 2014").select(
        "officer_id", F.col("complaints").alias("last"))
    row = found.join(before, "officer_id", "left").na.fill(0, ["last"]).agg(
        F.avg(F.pow(F.col("prediction") - F.col("actual"), 2)), F.avg(F.pow(F.col("last") - F.col("actual"), 2)), F.min("prediction")).first()
    assert row[0] < row[1] and row[2] >= 0
    assert current_table(spark, table_path(spark, "officer_complaint_forecast_error")).count() == 4
