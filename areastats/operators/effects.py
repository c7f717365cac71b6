"""Effects of many overlapping levels, such as units, officers and years, fitted together.

The fit is a penalised least-squares problem with one unknown for each level.  Its matrix is
never built: a conjugate-gradient solver only needs the matrix times a vector, which every
partition computes from its own rows.  One factor, usually the one with most levels, is
solved for within its rows and needs no unknowns at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 1e-10
MOST_STEPS = 1000


def conjugate_gradient(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Solve ``times(x) = right`` for a symmetric positive matrix with roughly this diagonal."""
    x, rest = np.zeros(len(right)), right.copy()
    scaled = rest / diagonal
    way, size, first = scaled, rest @ scaled, right @ (right / diagonal)
    for _ in range(MOST_STEPS):
        if size <= first * TOLERANCE ** 2:
            return x
        product = times(way)
        step = size / (way @ product)
        x, rest = x + step * way, rest - step * product
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    raise RuntimeError(f"no solution after {MOST_STEPS} steps; is a factor without penalty a sum of others?")


def fit_effects(rows: DataFrame, y_col: str, factors: Mapping[str, float], absorbed: str, absorbed_penalty: float) -> DataFrame:
    """``factor, level, effect``, where y is the sum of one effect from each factor and of the
    effect of ``absorbed``, plus an error.

    The effects minimise the squared errors plus each factor's penalty times its squared
    effects.  Levels are compared as text; NULL is a level like any other.  The effects of
    all factors are held on the driver, those of ``absorbed`` are not; its levels may be any
    number, but the rows of each must fit into one task.
    """
    spark, names = rows.sparkSession, list(factors)
    level = F.inline(F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("level")) for name in names]))
    levels = rows.select(level).groupBy("factor", "level").count().withColumn(
        "at", F.row_number().over(Window.partitionBy("factor").orderBy("level")).cast("long") - 1).checkpoint()
    known = sorted(levels.collect(), key=lambda r: (names.index(r.factor), r["at"]))
    starts = {name: next((k for k, r in enumerate(known) if r.factor == name), 0) for name in names}
    numbered = rows.select(F.col(absorbed).alias("_of"), F.col(y_col).cast("double").alias("_y"),
                           *[F.col(name).cast("string").alias(f"_{name}") for name in names])
    for name in names:
        mine = levels.filter(F.col("factor") == name).select(F.col("level").alias("_level"), (F.col("at") + starts[name]).alias(name))
        numbered = numbered.join(mine, F.col(f"_{name}").eqNullSafe(F.col("_level"))).drop("_level", f"_{name}")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = numbered.select(F.xxhash64("_of").alias("of"), F.col("_y").alias("y"), *names).repartition(parts, "of").checkpoint()

    def summed(vector: np.ndarray | None) -> np.ndarray:
        """The matrix without penalties times ``vector``; for None, the right side of the equations."""
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
            if table is None:
                return
            _, group = np.unique(table["of"].to_numpy(), return_inverse=True)
            at = [table[name].to_numpy() for name in names]
            value = table["y"].to_numpy() if vector is None else sum(vector[k] for k in at)
            value = value - (np.bincount(group, value) / (np.bincount(group) + absorbed_penalty))[group]
            total = sum(np.bincount(k, value, len(known)) for k in at)
            touched = np.unique(np.concatenate(at))
            yield pa.RecordBatch.from_arrays([pa.array(touched), pa.array(total[touched])], ["at", "total"])

        found = np.zeros(len(known))
        for k, total in stored.mapInArrow(add_up, "at long, total double").groupBy("at").agg(F.sum("total")).collect():
            found[k] = total
        return found

    penalty = np.array([float(factors[r.factor]) for r in known])
    diagonal = np.array([r["count"] for r in known], float) + penalty
    effects = conjugate_gradient(lambda v: summed(v) + penalty * v, summed(None), diagonal) if known else []
    return spark.createDataFrame([(r.factor, r.level, float(x)) for r, x in zip(known, effects)],
                                 "factor string, level string, effect double")
