"""Connected components of a graph that no machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.sources.files import write_parquet


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """Columns node and root, the smallest node that can be reached, for every node with
    edges but the roots.  ``edges`` has two columns of one ordered type, without nulls.

    Each round ties the larger neighbours of a node, then the smaller ones, to the
    smallest; the number of rounds grows with the logarithm of the longest path.  Rounds
    are written below ``folder``, so a lost executor costs one round at most.
    """
    current = edges.toDF("node", "root").filter("node != root")
    seen, number = None, 0
    while True:
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.filter("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())
        down = larger.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        least = down.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (down.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                   .unionByName(least.withColumnRenamed("least", "root")).filter("node != root").distinct())
        current = write_parquet(smaller, f"{folder}/round-{number}")
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == seen:
            return current
        seen, number = state, number + 1
