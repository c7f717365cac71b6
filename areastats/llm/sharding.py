"""Reproducible shuffle of a table into shards of equal row counts.

Every row gets a global number, and a keyed permutation of those numbers gives its
place in the shuffled order; shard and slot follow from the place by arithmetic.  The
same rows, seed and shard count give the same shards on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered inside hash buckets, so the table of bucket offsets has at most this
# many rows.
BUCKET_BITS = 14
ROUNDS = 4
SHORT_WALK = 64


def number_rows(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` as struct ``row`` with a gapless ``number`` from 0 and the ``total``.

    The order is that of a hash of ``key``, which should tell rows apart; rows that
    share a key are ordered by their other columns.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.xxhash64(key).alias("hash"))
    keyed = keyed.withColumn("bucket", F.shiftrightunsigned("hash", 64 - BUCKET_BITS))
    sizes = (rows.select(F.shiftrightunsigned(F.xxhash64(key), 64 - BUCKET_BITS).alias("bucket"))
             .groupBy("bucket").agg(F.count("*").alias("size")))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
                           F.sum("size").over(everything).alias("total"))
    inside = Window.partitionBy("bucket").orderBy("hash", "row")
    return (keyed.join(F.broadcast(offsets), "bucket")
            .select("row", (F.col("offset") + F.row_number().over(inside) - 1).alias("number"), "total"))


def _feistel(value: Column, side: Column, seed: int) -> Column:
    """A permutation of 0 to side² - 1: each round adds a hash of one half to the other."""
    left, right = F.floor(value / side), value % side
    for step in range(ROUNDS):
        key = F.pmod(F.xxhash64(right, F.lit(seed), F.lit(step)), side)
        left, right = right, (left + key) % side
    return left * side + right


def shuffled_place(number: Column, total: Column, seed: int) -> Column:
    """Where row ``number`` of ``total`` stands after the shuffle: a permutation of 0 to
    total - 1.

    The permutation works on the next square; a value beyond the table is permuted
    again until it falls inside.  All values beyond the table bound the length of such
    a walk, and nearly every walk ends within its first steps.
    """
    side = F.ceil(F.sqrt(total))

    def walk(start: Column, steps: Column) -> Column:
        return F.when(start < total, start).otherwise(F.aggregate(
            F.sequence(F.lit(1).cast("long"), steps), start,
            lambda at, _: F.when(at < total, at).otherwise(_feistel(at, side, seed))))

    first = _feistel(number, side, seed)
    return walk(walk(first, F.lit(SHORT_WALK).cast("long")), F.greatest(side * side - total, F.lit(1)))


def shard_rows(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Row counts of shards differ by one at most.  Null keys are keys like any other,
    repeated rows take a slot each, an empty table stays empty, and columns already
    called shard or slot are replaced.
    """
    numbered = number_rows(rows.drop("shard", "slot"), key)
    placed = numbered.withColumn("place", shuffled_place(F.col("number"), F.col("total"), seed))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).alias("slot"))
