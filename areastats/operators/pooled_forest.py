"""One random forest for many short series: each value from the ones before it.

The forest learns from the pooled lag rows of all series, so series too short for a model
of their own share what they have in common.  The mean of a series' earlier values tells
the forest which kind of series a row belongs to.  Spark grows the trees over all
executors; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 123


def _features(values: Column, lags: int, facts: Sequence[str]) -> Column:
    """The last ``lags`` values, the mean of all values, and further facts (NULL: -1)."""
    recent = F.slice(values, -lags, lags)
    mean = F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)
    return array_to_vector(F.concat(recent, F.array(mean, *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in facts])))


def fit(series: DataFrame, lags: int, facts: Sequence[str] = (), trees: int = 40, depth: int = 7) -> RandomForestRegressionModel:
    """A forest that predicts a value of any series from those before it.

    ``series`` has ``series_id``, the regular ``values`` (array of doubles without NULLs) and
    columns ``facts`` that describe a series.  Series without more values than ``lags``
    teach nothing.  Rows are put in a fixed order first, so equal input gives equal trees.
    """
    ends = F.when(F.size("values") > lags, F.sequence(F.lit(lags), F.size("values") - 1))
    rows = series.select("series_id", "values", *facts, F.explode(ends).alias("at")).select(
        "series_id", "at", F.get("values", F.col("at")).alias("label"),
        _features(F.slice("values", F.lit(1), F.col("at")), lags, facts).alias("features"))
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixed = rows.repartition(parts, "series_id").sortWithinPartitions("series_id", "at", "label").checkpoint()
    forest = RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=SEED, featureSubsetStrategy="onethird", minInstancesPerNode=5)
    return forest.fit(fixed)


def forecast(model: RandomForestRegressionModel, series: DataFrame, lags: int, steps: int, facts: Sequence[str] = ()) -> DataFrame:
    """``series_id, step, prediction``: the next ``steps`` values of each series with at least
    ``lags`` values, each prediction feeding the next one."""
    known = series.filter(F.size("values") >= lags).select("series_id", "values", *facts)
    for _ in range(steps):
        known = model.transform(known.withColumn("features", _features(F.col("values"), lags, facts))).select(
            "series_id", F.concat("values", F.array("prediction")).alias("values"), *facts)
    return known.select("series_id", F.posexplode(F.slice("values", -steps, steps)).alias("at", "prediction")).select(
        "series_id", (F.col("at") + 1).alias("step"), "prediction")
