"""Forecasting jobs: yearly complaint-rate series per side, split at a cut date,
lag matrices, expanding-window backtests, linear and random-forest recursive
forecasts, their errors and a backtested parameter search.  The same search forecasts
the number of officers on each side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions import round_half_even
from areastats.operators import forests, series
from areastats.plans import district_reports, side_reports
from areastats.sources.tables import Tables
from areastats.sources.versions import replace_table, table_path

CUT = "2014-01-01"
LAGS = 6
AR_LAGS = 3
STEPS = 4
INITIAL_TRAIN = 10
# Backtested search space: lag counts, forest sizes and tree depths.
LAG_GRID = [3, 5]
TREE_GRID = [100, 300, 500]
DEPTH_GRID = [3, 5, 10]
# Years of the headcount series.
HEADCOUNT_YEARS = (2000, 2018)


def regular_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly side rates (all years) on a regular yearly grid, missing years NULL."""
    counts = side_reports.side_yearly_counts(Tables(spark, base_dir), min_year=None)
    with_rate = side_reports.rates.with_constant_denominator(
        counts, "side", side_reports.SIDE_POPULATION, "complaints")
    return series.regular_yearly(with_rate, "side", "year", "rate")


def ts_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regular series split at 2014-01-01 into training and test rows."""
    return series.train_test(regular_series(spark, base_dir), CUT)


def _train(spark, base_dir) -> DataFrame:
    return ts_train_test(spark, base_dir).filter(F.col("split") == "train").drop("split")


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' value with its previous six values."""
    return series.lag_matrix(regular_series(spark, base_dir), LAGS)


def expanding_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding-window backtest folds of each series' training part."""
    return series.expanding_folds(_train(spark, base_dir), INITIAL_TRAIN)


def forecast_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-step recursive forecasts from a three-lag linear autoregression per series."""
    return series.forecast_linear_ar(_train(spark, base_dir), AR_LAGS, STEPS)


def forecast_mse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared error of the linear forecasts on each series' test years."""
    split = ts_train_test(spark, base_dir).persist()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    preds = series.forecast_linear_ar(train, AR_LAGS, STEPS)
    return series.forecast_errors(preds, test)


def _six_lag_forest(train: DataFrame) -> DataFrame:
    sized = train.withColumns({"lags": F.lit(LAGS), "trees": F.lit(100), "depth": F.lit(10)})
    return forests.forecast(sized, STEPS)


def _search(train: DataFrame, exog_cols: Sequence[str] = ()) -> DataFrame:
    return forests.backtest(train, LAG_GRID, TREE_GRID, DEPTH_GRID, INITIAL_TRAIN, exog_cols)


def _refit(train: DataFrame, search: DataFrame) -> DataFrame:
    """Forecasts of each series by its best candidate, fitted on all its training years."""
    return forests.forecast(train.join(search.filter("best"), "series_id"), STEPS)


def forecast_rf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-step recursive forecasts from a random forest on six lags, one per series."""
    return _six_lag_forest(_train(spark, base_dir))


def forecast_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backtest error of every forest (lags, trees, depth) per side, and in the row of the
    best one its four-step forecast after a refit on all training years."""
    train = _train(spark, base_dir).checkpoint()
    search = _search(train).checkpoint()
    refit = _refit(train, search).groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "ts", "prediction"))).alias("refit_forecast"),
        F.lit(True).alias("best"))
    return search.join(refit, ["series_id", "best"], "left").select(*search.columns, "refit_forecast")


def headcount_series(t: Tables) -> DataFrame:
    """``series_id, ts, value``: officers active per year in each side's district units."""
    first, last = HEADCOUNT_YEARS
    years = t.spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    counts = years.join(district_reports.side_unit_headcounts(t, first, last), "year", "left").na.fill(0)
    return counts.select(F.make_date("year", F.lit(1), F.lit(1)).alias("ts"), "north", "south").unpivot(
        "ts", ["north", "south"], "series_id", "value")


def headcount_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Officers per side four years ahead, next to the true numbers.  The tables
    headcount_backtest (error of every candidate) and headcount_forecast_error (error on
    the test years) are replaced."""
    split = series.train_test(headcount_series(Tables(spark, base_dir)), CUT).checkpoint()
    train, test = (split.filter(F.col("split") == name).drop("split") for name in ("train", "test"))
    search = replace_table(_search(train), table_path(spark, "headcount_backtest"))
    predictions = _refit(train, search).checkpoint()
    replace_table(series.forecast_errors(predictions, test), table_path(spark, "headcount_forecast_error"))
    return (test.join(predictions, ["series_id", "ts"]).join(search.filter("best"), "series_id")
            .select("series_id", F.year("ts").alias("year"), "lags", "trees", "depth",
                    F.col("value").alias("actual"), "prediction"))


def headcount_forecast_by_complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Officers per side four years ahead, forecast from earlier headcounts and from the
    year's complaints per 10,000 people, next to the true numbers.

    The complaint rates of the forecast years are taken as known.  The tables
    headcount_by_complaints_backtest (error of every candidate) and
    headcount_by_complaints_error (error on the test years with and without the complaint
    rate) are replaced.
    """
    t, rate = Tables(spark, base_dir), ["complaints_per_10k"]
    per_side = side_reports.annual_rate_by_side(spark, base_dir).select(
        F.col("side").alias("series_id"), F.make_date("year", F.lit(1), F.lit(1)).alias("ts"),
        (10000.0 * round_half_even(F.col("rate"), 4)).alias(rate[0]))
    split = series.train_test(headcount_series(t).join(per_side, ["series_id", "ts"], "left").na.fill(0.0, rate), CUT).checkpoint()
    train, test = (split.filter(F.col("split") == name).drop("split") for name in ("train", "test"))
    search = replace_table(_search(train, rate), table_path(spark, "headcount_by_complaints_backtest"))
    coming = train.unionByName(test.withColumn("value", F.lit(None).cast("double")))
    predictions = forests.forecast(coming.join(search.filter("best"), "series_id"), STEPS, rate).checkpoint()
    without = _refit(train, _search(train))
    errors = [series.forecast_errors(found, test).withColumn("with_complaints", F.lit(kind))
              for found, kind in ((predictions, True), (without, False))]
    replace_table(errors[0].unionByName(errors[1]), table_path(spark, "headcount_by_complaints_error"))
    return (test.join(predictions, ["series_id", "ts"]).join(search.filter("best"), "series_id")
            .select("series_id", F.year("ts").alias("year"), "lags", "trees", "depth", *rate,
                    F.col("value").cast("long").alias("actual"), "prediction"))


def rate_file_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """``series_id, year, value, police_count``: the rate-and-headcount series per side,
    rate per 10,000 people after rounding the rate to four places (halves to even)."""
    wide = district_reports.rate_headcount_series(spark, base_dir)
    sides = [("north", "north_cr_per_capita", "north_police_count"),
             ("south", "south_cr_per_capita", "south_police_count")]
    parts = [wide.select(F.lit(s).alias("series_id"), "year",
                         (F.lit(10000.0) * round_half_even(F.col(rate), 4)).alias("value"),
                         F.col(count).alias("police_count")) for s, rate, count in sides]
    return parts[0].unionByName(parts[1])


def scaled_rate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly side rates per 10,000 people with the side's district headcount."""
    return rate_file_series(spark, base_dir)


def forecast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of every column of the rate-and-headcount file and their test errors.

    Rows ``series_id, section, step, ts, value``: the forecasts of a linear
    autoregression, of a forest on six lags and of the forest with the smallest backtest
    error, then the mean squared error of each on the test years.
    """
    stored = district_reports.rate_headcount_series(spark, base_dir)
    names = [name for name in stored.columns if name != "year"]
    values = stored.select(F.make_date("year", F.lit(1), F.lit(1)).alias("ts"),
                           *[F.col(name).cast("double").alias(name) for name in names])
    split = series.train_test(values.unpivot("ts", names, "series_id", "value"), CUT).checkpoint()
    train, test = (split.filter(F.col("split") == name).drop("split") for name in ("train", "test"))
    linear = series.forecast_linear_ar(train, AR_LAGS, STEPS).withColumn("model", F.lit("linear"))
    fixed = _six_lag_forest(train).withColumn("model", F.lit("forest"))
    searched = _refit(train, _search(train)).withColumn("model", F.lit("searched_forest"))
    forecasts = linear.unionByName(fixed).unionByName(searched).checkpoint()
    errors = forecasts.join(test, ["series_id", "ts"]).filter(F.col("value").isNotNull()).groupBy("series_id", "model").agg(
        F.avg(F.pow(F.col("value") - F.col("prediction"), 2)).alias("mse"))
    return forecasts.select("series_id", F.concat("model", F.lit("_forecast")).alias("section"), "step", "ts",
                            F.col("prediction").alias("value")).unionByName(
        errors.select("series_id", F.concat("model", F.lit("_mse")).alias("section"), F.lit(None).cast("int").alias("step"),
                      F.lit(None).cast("date").alias("ts"), F.col("mse").alias("value")))


# Reference SQL (DuckDB) for the series jobs whose result is fixed.
def _regular_series_body() -> str:
    return "WITH" + side_reports._SIDE_TAGS + """,
yearly AS (
  SELECT city_side AS series_id, CAST(extract(year FROM incident_date) AS INT) AS year,
         count(*) / CASE city_side WHEN 'north' THEN 1039581.0::DOUBLE ELSE 4453195.0::DOUBLE END AS value
  FROM tags WHERE city_side IS NOT NULL AND incident_date IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT series_id, unnest(generate_series(min(year), max(year))) AS year FROM yearly GROUP BY series_id),
reg AS (
  SELECT g.series_id, make_date(g.year::INT, 1, 1) AS ts, y.value
  FROM grid g LEFT JOIN yearly y ON y.series_id = g.series_id AND y.year = g.year)"""


REGULAR_SERIES_SQL = _regular_series_body() + "\nSELECT series_id, ts, value FROM reg"

TS_TRAIN_TEST_SQL = _regular_series_body() + f"""
SELECT series_id, ts, value, CASE WHEN ts <= DATE '{CUT}' THEN 'train' ELSE 'test' END AS split FROM reg"""

LAG_FEATURES_SQL = _regular_series_body() + """,
lagged AS (
  SELECT series_id, ts, value AS y,
         lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3,
         lag(value, 4) OVER w AS lag_4, lag(value, 5) OVER w AS lag_5, lag(value, 6) OVER w AS lag_6
  FROM reg WINDOW w AS (PARTITION BY series_id ORDER BY ts))
SELECT * FROM lagged
WHERE y IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
  AND lag_4 IS NOT NULL AND lag_5 IS NOT NULL AND lag_6 IS NOT NULL"""

EXPANDING_FOLDS_SQL = _regular_series_body() + f""",
tr AS (SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS r,
              count(*) OVER (PARTITION BY series_id) AS m
       FROM reg WHERE ts <= DATE '{CUT}'),
folds AS (SELECT DISTINCT series_id, m, unnest(generate_series(1, m - {INITIAL_TRAIN})) AS fold
          FROM tr WHERE m > {INITIAL_TRAIN})
SELECT f.series_id, f.fold::INT AS fold, t.ts, CASE WHEN t.r = {INITIAL_TRAIN} + f.fold THEN 'test' ELSE 'train' END AS role
FROM folds f JOIN tr t ON t.series_id = f.series_id AND t.r <= {INITIAL_TRAIN} + f.fold"""

SCALED_RATE_SERIES_SQL = """
WITH s AS (""" + district_reports.RATE_HEADCOUNT_SERIES_SQL + """)
SELECT 'north' AS series_id, year, 10000 * round_even(north_cr_per_capita, 4) AS value,
       north_police_count AS police_count FROM s
UNION ALL
SELECT 'south', year, 10000 * round_even(south_cr_per_capita, 4), south_police_count FROM s"""
