"""Mixing overlapping sources to target weights.

A document can belong to several sources.  Documents are summed up by the set of
sources they belong to, and a minimum-cost flow routes the words of these sets to the
quotas of the sources.  Each further use of a set costs more than the one before, so
documents are repeated only where a quota needs it.  What a set has to give is then
drawn from its documents in a seeded order.

The network holds one node for each source and each set that occurs: it follows the
catalogue of sources, not the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.flow import Network
from areastats.session import new_run_dir
from areastats.sources.files import write_parquet

# The seeded order is cut first between hash buckets, then inside one of them.
BUCKET_BITS = 12


def targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Shares of ``total`` by weight, none above ``most`` times the size of its source;
    what a full source can't take is shared again by weight among the others."""
    found, open_sources, left = {}, [s for s in sizes if weights[s] > 0], total
    while open_sources:
        each = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if each * weights[s] > most * sizes[s]]
        for s in full or open_sources:
            found[s] = float(most * sizes[s]) if full else each * weights[s]
            left -= found[s]
        open_sources = [s for s in open_sources if s not in found] if full else []
    return {s: found.get(s, 0.0) for s in sizes}


def route(capacity: dict[tuple, int], quotas: dict, most: int) -> dict[tuple, int]:
    """Words to take from each set of sources so that the quotas are met, at the least
    repetition.  ``capacity`` has the words of each set."""
    network = Network()
    uses = {group: [network.connect("all", ("set", group), words, 2 * n) for n in range(most)]
            for group, words in capacity.items()}
    for group in capacity:
        for source in group:
            network.connect(("set", group), ("source", source), most * capacity[group])
    for source, quota in quotas.items():
        network.connect(("source", source), "mix", round(quota))
    network.send("all", "mix")
    return {group: sum(map(network.flow, edges)) for group, edges in uses.items()}


def mix_sources(documents: DataFrame, key: str, sources: Column, size: Column, weigh,
                most: int = 3, seed: int = 0) -> DataFrame:
    """How often each document goes into the mix.

    ``sources`` is an array of source names (null is a source too), ``size`` the words of
    a document, and ``weigh`` turns the sorted source names, null last, into weights.
    The mix is as large as all documents together; no document is used more than
    ``most`` times.

    Returns key, size, sources, taken (size times uses) and, of the first source,
    source_size and target.  Documents without words take no part; an empty table gives
    an empty result.  Rows that repeat a key count as one document each, used alike.
    """
    spark = documents.sparkSession
    names = F.array_sort(F.array_distinct(sources))
    sized = write_parquet(documents.select(
        F.col(key).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), names.alias("sources"),
        F.xxhash64(F.lit(seed), key).alias("ticket")), f"{new_run_dir(spark, 'mixing')}/sizes")
    summed = sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    capacity = {tuple(row.sources): row.size for row in summed}
    every = sorted({s for group in capacity for s in group}, key=lambda s: (s is None, s or ""))
    held = {s: sum(words for group, words in capacity.items() if s in group) for s in every}
    quotas = targets(held, dict(zip(every, weigh(every))), sum(capacity.values()), most)
    given = route(capacity, quotas, most)

    plan = spark.createDataFrame(
        [(list(group), held[group[0]], quotas[group[0]], given[group] // max(words, 1), given[group] % max(words, 1))
         for group, words in capacity.items()],
        "sources array<string>, source_size long, target double, uses long, rest long")
    # The catalogue of sources bounds the plan, so every executor can hold it.
    planned = (sized.withColumn("group", F.to_json("sources"))
               .join(F.broadcast(plan.withColumn("group", F.to_json("sources")).drop("sources")), "group"))
    drawn = _draw(planned)
    return drawn.select(F.col("key").alias(key), "size", "sources", "source_size", "target",
                        (F.col("size") * (F.col("uses") + F.col("drawn").cast("long"))).alias("taken"))


def _draw(planned: DataFrame) -> DataFrame:
    """Mark documents as drawn so that their sizes come to ``rest`` in every group: the
    first ones in ticket order, then the one document whose change fits best."""
    bucket = F.shiftrightunsigned("ticket", 64 - BUCKET_BITS)
    planned = planned.withColumn("bucket", bucket)
    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut = (planned.groupBy("group", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
           .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
           .filter(F.col("before") <= F.col("rest"))
           .groupBy("group").agg(F.max("bucket").alias("cut"), F.max("before").alias("before")))
    planned = planned.join(F.broadcast(cut), "group")
    inside = (Window.partitionBy("group").orderBy("ticket", "key", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edge = planned.filter(F.col("bucket") == F.col("cut"))
    edge = edge.withColumn("drawn", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2 < F.col("rest"))
    drawn = planned.filter(F.col("bucket") != F.col("cut")).withColumn(
        "drawn", F.col("bucket") < F.col("cut")).unionByName(edge)

    gap = (drawn.groupBy("group").agg((F.first("rest") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0)))
                                      .alias("gap")))
    drawn = drawn.join(F.broadcast(gap), "group")
    change = F.when(F.col("drawn"), -F.col("size")).otherwise(F.col("size"))
    left = F.abs(F.col("gap") - change)
    best = (drawn.filter(left < F.abs("gap")).groupBy("group")
            .agg(F.min(F.struct(left.alias("left"), "ticket", "key")).alias("best")))
    drawn = drawn.join(F.broadcast(best), "group", "left")
    changes = F.coalesce(F.col("best.ticket") == F.col("ticket"), F.lit(False)) & F.col("best.key").eqNullSafe(F.col("key"))
    return drawn.withColumn("drawn", F.col("drawn") != changes)
