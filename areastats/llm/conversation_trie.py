"""Conversations that begin alike, as a tree of their openings with totals for every subtree.

A node is a distinct opening: the first so many turns of some conversation.  Its totals
add up values of all nodes below it.  To get them, the tree is cut into bands of a fixed
height:

1. Every node sends its values to its ancestors in its own band only.
2. The roots of the bands form a smaller tree, which is totalled in the same way.
3. Every band root sends its complete total to its ancestors in the band above.

So no value is sent to more ancestors than a band is high, and the number of steps grows
with the logarithm of the depth.

An opening is known by 128 bits, which combine a hash of each turn and its place; with a
billion openings the chance that any two share them is below 1 in 10 ** 20.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.session import new_run_dir
from areastats.sources.files import write_parquet

BAND = 16
# Turns of one conversation that a task numbers at once.
RUN = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def number_turns(turns: DataFrame, conversation: str, turn: str, *ties: str) -> DataFrame:
    """Add ``place``: 1 for the first turn of each conversation, null turn numbers first.

    Equal turn numbers stand in the order of the columns ``ties``.  A long conversation is
    numbered in parts, so it doesn't gather in one task.
    """
    run = F.coalesce(F.floor(F.col(turn) / RUN), F.lit(-(1 << 62)))
    within = Window.partitionBy(conversation, "_run").orderBy(F.asc_nulls_first(turn), *ties)
    before = Window.partitionBy("_of").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    earlier = turns.groupBy(F.col(conversation).alias("_of"), run.alias("_from")).count().select(
        "_of", "_from", F.sum("count").over(before).alias("_earlier")).filter("_earlier > 0")
    placed = turns.withColumn("_run", run).withColumn("_place", F.row_number().over(within))
    joined = placed.join(earlier, placed[conversation].eqNullSafe(earlier["_of"]) & (placed["_run"] == earlier["_from"]), "left")
    return joined.select(*[placed[c] for c in turns.columns], (F.col("_place") + F.coalesce("_earlier", F.lit(0))).alias("place"))


def _two_hashes(*columns: str | Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *columns).alias(name) for seed, name in enumerate("ab")]


def _openings(turns: DataFrame, conversations: DataFrame | None, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conversation, depth, node, words``: every opening of each conversation, from the empty
    one on, and the words of its last turn."""
    content = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    hashed = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), *_two_hashes(*content),
                          F.regexp_count(content[1], F.lit(WORD)).cast("long").alias("words"))
    placed = number_turns(hashed, "conversation", "turn", "a", "b").select(
        "conversation", "place", *_two_hashes("place", "a", "b"), "words")
    everyone = hashed.select("conversation")
    if conversations is not None:
        everyone = everyone.union(conversations.select(conversation))
    zero = F.lit(0).cast("long")
    roots = everyone.distinct().select("conversation", zero.alias("place"), zero.alias("a"), zero.alias("b"), zero.alias("words"))
    bands = placed.unionByName(roots).groupBy("conversation", F.expr(f"place div {BAND}").alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "words"))).alias("steps"),
        F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"))
    above = Window.partitionBy("conversation").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.withColumns({f"from_{k}": F.coalesce(F.bit_xor(f"all_{k}").over(above), zero) for k in "ab"})

    def opening(step: Column, at: Column) -> Column:
        def combined(name: str) -> Column:
            return F.aggregate(F.slice("steps", F.lit(1), at + 1), F.col(f"from_{name}"),
                               lambda found, x: found.bitwiseXOR(x[name])).alias(name)

        return F.struct(step["place"].alias("depth"), F.struct(combined("a"), combined("b")).alias("node"), step["words"].alias("words"))

    return bands.select("conversation", F.inline(F.transform("steps", opening)))


def _ancestors(openings: DataFrame, height: int) -> DataFrame:
    """For the nodes at multiples of ``height``: ``node``, its ``path`` from the root of its band
    down to itself, and for a band's root the nodes ``above`` it in the next band."""
    order = Window.partitionBy("conversation").orderBy("band")
    bands = (openings.filter(F.col("depth") % height == 0)
             .groupBy("conversation", F.expr(f"depth div {height * BAND}").alias("band"))
             .agg(F.sort_array(F.collect_list(F.struct("depth", "node")))["node"].alias("nodes"))
             .withColumn("above", F.lag("nodes").over(order)))
    return (bands.select("nodes", "above", F.posexplode("nodes").alias("at", "node"))
            .select("node", F.slice("nodes", F.lit(1), F.col("at") + 1).alias("path"), F.when(F.col("at") == 0, F.col("above")).alias("above"))
            .groupBy("node").agg(F.first("path").alias("path"), F.first("above").alias("above")))


def _sums(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows.groupBy("node").agg(*[F.sum(name).alias(name) for name in names])


def subtree_totals(values: DataFrame, ancestors: list[DataFrame], folder: str) -> DataFrame:
    """``node`` and the sum of every other column of ``values`` over its subtree.

    ``ancestors`` has the paths in the tree itself, then in the tree of its bands' roots and
    so on; the last of these trees is no higher than one band.
    """
    names = [name for name in values.columns if name != "node"]
    paths, *higher = ancestors
    inside = _sums(values.join(paths, "node").select(F.explode("path").alias("node"), *names), names)
    if not higher:
        return inside
    inside = write_parquet(inside, f"{folder}/inside-{len(higher)}")
    roots = inside.join(higher[0].select("node"), "node", "left_semi")
    complete = subtree_totals(roots, higher, folder).join(paths.filter("above IS NOT NULL"), "node")
    return _sums(inside.unionByName(complete.select(F.explode("above").alias("node"), *names)), names)


def build_trie(turns: DataFrame, conversation: str, turn: str, role: str, text: str,
               conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of openings as two tables.

    Nodes: node, depth, parent, n_convs (conversations that begin so), first_conv and
    parent_conv (smallest conversation of the node and of its parent), n_children, n_leaves
    (nodes without children in the subtree) and saved_tokens (words that need no second
    reading in the subtree if every opening is read once).
    Endings: node and conversation, for each conversation that ends with this opening.

    ``conversations`` may list conversations that have no turns.  A null role or text counts
    as empty, null turn numbers come first, and equal ones stand in a fixed order.  Repeated
    rows are turns of their own.  A null conversation is one like any other; without any
    conversation both tables are empty.
    """
    folder = new_run_dir(turns.sparkSession, "conversation_trie")
    openings = write_parquet(_openings(turns, conversations, conversation, turn, role, text), f"{folder}/openings")
    deepest, heights = openings.agg(F.max("depth")).first()[0] or 0, [1]
    while deepest // heights[-1] >= BAND:
        heights.append(heights[-1] * BAND)
    ancestors = [write_parquet(_ancestors(openings, height), f"{folder}/ancestors-{height}") for height in heights]
    parent = F.when(F.size("path") > 1, F.try_element_at("path", F.lit(-2))).otherwise(F.try_element_at("above", F.lit(-1)))
    nodes = openings.groupBy("node").agg(F.min("depth").alias("depth"), F.min("words").alias("words"),
                                         F.count("*").alias("n_convs"), F.min("conversation").alias("first_conv"))
    nodes = write_parquet(nodes.join(ancestors[0].select("node", parent.alias("parent")), "node"), f"{folder}/nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"])
    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first_conv").alias("parent_conv"))
    found = nodes.drop("words").join(subtree_totals(values, ancestors, folder), "node").join(parents, "parent", "left")
    last = openings.groupBy("conversation").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    return found, last.select("node", "conversation")


def list_digests(endings: DataFrame) -> DataFrame:
    """``node, digest``: SHA-256 of each node's conversations, ascending and joined by commas.

    Long lists are put together in many tasks; the one that takes the digest reads finished
    pieces and never holds a whole list.
    """
    kind = endings.schema["conversation"].dataType.simpleString()
    node = "node struct<a: long, b: long>"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (pc.struct_field(batch["node"], k).to_numpy() for k in (0, 1))
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else np.zeros(0, int)
            names = pc.fill_null(batch["conversation"].cast(pa.string()), "")
            lists = pa.ListArray.from_arrays(np.append(starts, len(a)).astype(np.int32), names)
            first = pa.array(starts)
            yield pa.RecordBatch.from_arrays([batch["node"].take(first), batch["conversation"].take(first), pc.binary_join(lists, ",")],
                                             ["node", "first", "names"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        for batch in batches:
            done = []
            for key, names in zip(batch["node"].to_pylist(), batch["names"].to_pylist()):
                if key == current:
                    state.update(b"," + names.encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = key, hashlib.sha256(names.encode())
            yield _digest_rows(done)
        if state:
            yield _digest_rows([(current, state.hexdigest())])

    pieces = endings.repartitionByRange("node", "conversation").sortWithinPartitions("node", "conversation").mapInArrow(
        join, f"{node}, first {kind}, names string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, f"{node}, digest string")


def _digest_rows(done: list[tuple[dict, str]]) -> pa.RecordBatch:
    nodes = pa.array([x[0] for x in done], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    return pa.RecordBatch.from_arrays([nodes, pa.array([x[1] for x in done], pa.string())], ["node", "digest"])
