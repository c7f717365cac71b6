"""Exact percentiles of columns of any size.

A percentile lies between two neighbours in the order of all values.  To find them
without sorting the table or holding a column in one task, every pass over the rows
narrows the range in which each neighbour must lie:

1. A sketch of the values in the range gives cuts a thousandth apart.
2. The next pass counts exactly what lies below the two cuts around the neighbour.
3. Once a range holds few values, a last pass lists and orders them.

A pass shrinks a range about 250 times, so a trillion values take five or six passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.session import new_run_dir
from areastats.sources.files import write_parquet

# Cuts of a range, and the inverse of the sketch's largest error, well below their distance.
CUTS = 1_000
ACCURACY = 10_000
# Values that one group may list for each neighbour.
LISTED = 10_000


def _sketch(value: Column) -> Column:
    return F.percentile_approx(value, [k / CUTS for k in range(1, CUTS)], ACCURACY)


def _inside(low: Column, high: Column) -> Column:
    """Whether ``_v`` lies between two limits; null means no limit."""
    return (low.isNull() | (F.col("_v") > low)) & (high.isNull() | (F.col("_v") < high))


def _narrowed(rank: Column, low: Column, high: Column, below: Column, inside: Column, cuts: Column) -> Column:
    """The next range for the value at ``rank`` (from 0), and the most values it can hold.

    ``below`` values are at most ``low`` and ``inside`` lie in the range.  A rank outside
    belongs to a limit itself, which becomes an empty range above that limit."""
    place = F.floor((rank - below + 1) * CUTS / inside).cast("int")
    few = inside <= LISTED
    narrow = F.struct(rank.alias("rank"), F.when(few, low).otherwise(F.coalesce(F.get(cuts, place - 2), low)).alias("low"),
                      F.when(few, high).otherwise(F.coalesce(F.get(cuts, place + 1), high)).alias("high"),
                      F.when(few, inside).otherwise(F.ceil(inside * 4 / CUTS)).alias("most"))

    def settled(limit: Column) -> Column:
        return F.struct(rank.alias("rank"), limit.alias("low"), limit.alias("high"), F.lit(0).cast("long").alias("most"))

    return F.when(rank < below, settled(low)).when(rank >= below + inside, settled(high)).otherwise(narrow)


def exact_percentiles(values: DataFrame, by: Sequence[str], column: str, probabilities: Sequence[float]) -> DataFrame:
    """``by``, count and ``percentiles``: an array with the percentile of ``column`` for each
    probability, interpolated between neighbours as Spark's ``percentile`` does.

    Null values are left out, and groups without any other value have no row.  Null keys form a
    group of their own.  NaN is the largest value.  Writes small tables to the shared folder.
    """
    run = new_run_dir(values.sparkSession, "percentiles")
    rows = values.select(F.struct(F.lit(0).alias("_all"), *by).alias("_by"), F.col(column).cast("double").alias("_v")).filter("_v IS NOT NULL")
    places = [(F.col("count") - 1) * F.lit(float(p)) for p in probabilities]
    ranks = [edge(place).cast("long") for place in places for edge in (F.floor, F.ceil)]
    none, zero = F.lit(None).cast("double"), F.lit(0).cast("long")
    found = rows.groupBy("_by").agg(F.count("*").alias("count"), _sketch(F.col("_v")).alias("cuts")).select(
        "_by", "count", F.array(*[_narrowed(r, none, none, zero, F.col("count"), F.col("cuts")) for r in ranks]).alias("ranges"))
    each = range(len(ranks))
    passes = 0
    while True:
        found = write_parquet(found, f"{run}/{passes}")
        most = found.agg(F.max(F.array_max(F.transform("ranges", lambda x: x["most"])))).first()[0] or 0
        last, passes = most <= LISTED, passes + 1
        joined = rows.join(found, "_by").groupBy("_by", "count", "ranges")
        limits = [(F.col("ranges")[k]["low"], F.col("ranges")[k]["high"]) for k in each]
        chosen = [F.when(_inside(*x), F.col("_v")) for x in limits]
        counted = joined.agg(
            *[F.count_if(F.col("_v") <= low).alias(f"below{k}") for k, (low, _) in enumerate(limits)],
            *[F.count(x).alias(f"inside{k}") for k, x in enumerate(chosen)],
            *[(F.sort_array(F.collect_list(x)) if last else _sketch(x)).alias(f"values{k}") for k, x in enumerate(chosen)])
        if last:
            break
        found = counted.select("_by", "count", F.array(*[
            _narrowed(ranks[k], *limits[k], F.col(f"below{k}"), F.col(f"inside{k}"), F.col(f"values{k}")) for k in each]).alias("ranges"))
    neighbours = [F.when(ranks[k] < F.col(f"below{k}"), limits[k][0])
                  .when(ranks[k] >= F.col(f"below{k}") + F.col(f"inside{k}"), limits[k][1])
                  .otherwise(F.get(f"values{k}", (ranks[k] - F.col(f"below{k}")).cast("int"))) for k in each]
    between = []
    for k, place in enumerate(places):
        low, high, part = neighbours[2 * k], neighbours[2 * k + 1], place - F.floor(place)
        between.append(F.when(low == high, low).otherwise((1 - part) * low + part * high))
    return counted.select(*[F.col("_by")[name].alias(name) for name in by], "count", F.array(*between).alias("percentiles"))
