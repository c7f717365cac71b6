"""Texts that share most of their word n-grams.

1. The owners of hash ranges count in how many documents each n-gram occurs (see
   ``token_blocks``).  An n-gram that no other document has can't be shared, so a document
   with too many of those has no partner and is settled.
2. In the order from rare to frequent, two partners must have one of their first n-grams
   in common.  Documents connected by such n-grams form a family.
3. The sets of a family are stored in a prefix tree and searched for partners there.

Nothing is left out: every pair of partners lies in one family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm import token_blocks
from areastats.llm.components import connected
from areastats.llm.memory import gives_back
from areastats.llm.prefix_tree import linked_groups
from areastats.llm.selection import chosen_rows
from areastats.llm.token_blocks import Block, Question
from areastats.session import new_run_dir
from areastats.sources.files import write_parquet

# One in 64 n-grams may share its hash while documents are counted.  It then passes for
# shared, which costs a little work and changes no result.
SPARE_BITS = 6
# Sets that a task searches at once.  A larger family is dealt over several tasks, which
# take two parts of it each.
FAMILY_BYTES = 24_000_000


def shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every document, ordered by document: its number and the hash.
    A text with fewer words is one n-gram as a whole."""
    hashes = block.hashes[block.words]
    starts = np.cumsum(block.lengths) - block.lengths
    document = np.repeat(np.arange(len(starts)), block.lengths)
    found = token_blocks.sequence_hashes(hashes, words)
    document = document[:len(found)]
    whole = np.arange(len(found)) + words <= (starts + block.lengths)[document]
    documents, found = [document[whole]], [found[whole]]
    for length in range(1, words):
        short = np.flatnonzero(block.lengths == length)
        documents.append(short)
        found.append(token_blocks.sequence_hashes(hashes, length)[starts[short]])
    document, found = np.concatenate(documents), np.concatenate(found)
    order = np.lexsort((found, document))
    document, found = document[order], found[order]
    new = np.append(True, (document[1:] != document[:-1]) | (found[1:] != found[:-1]))[:len(found)]
    return document[new], found[new]


def _candidates(words: int, percent: int, bits: int):
    """For a block with its answers: every document with the size of its set and, where it
    may have a partner, the n-grams other documents have too, from rare to frequent."""

    @gives_back
    def candidates(group: pa.Table) -> pa.Table:
        own = group.filter(pc.equal(group["level"], 0))
        block = Block.unpack(own["words"][0].as_py())
        document, found = shingles(block, words)
        _, at = np.unique(token_blocks.cut(found, bits), return_inverse=True)
        holders = token_blocks.gathered(group, 1, 1)[0][at]
        texts = len(block.lengths)
        size = np.bincount(document, minlength=texts)
        shared = np.bincount(document[holders > 1], minlength=texts)
        least = -(-percent * size // 100)
        open_ = (size > 0) & (shared >= least)
        sums = [np.zeros(texts, np.uint64) for _ in range(2)]
        for total, salt in zip(sums, (1, 2)):
            np.add.at(total, document, token_blocks.scramble(found + np.uint64(salt)))
        use = open_[document] & (holders > 1)
        document, found, holders = document[use], found[use], holders[use]
        order = np.lexsort((found, holders, document))
        found = found[order]
        ends = np.cumsum(np.where(open_, shared, 0))
        first = size - least + 1 - (size - shared)
        sets, starts, same = [None] * texts, [None] * texts, [None] * texts
        for k in np.flatnonzero(open_):
            mine = found[ends[k] - shared[k]:ends[k]]
            sets[k] = mine.astype("<u8").tobytes()
            starts[k] = mine[:first[k]].astype(np.int64)
            same[k] = sums[0][k].tobytes() + sums[1][k].tobytes()
        return pa.table({
            "row": own["row"].combine_chunks().flatten(), "key": own["key"].combine_chunks().flatten(),
            "n_shingles": pa.array(size, pa.int64()), "same": pa.array(same, pa.binary()),
            "shingles": pa.array(sets, pa.binary()), "starts": pa.array(starts, pa.list_(pa.int64()))})

    return candidates


def _families(candidates: DataFrame, run: str) -> DataFrame:
    """Documents that rare n-grams connect: row and family."""
    starts = candidates.select("row", F.explode("starts").alias("shingle"))
    first = starts.groupBy("shingle").agg(F.min("row").alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    edges = starts.join(first, "shingle").filter("row != first").select("row", "first").distinct()
    found = connected(edges, f"{run}/families").select(F.col("node").alias("row"), F.col("root").alias("family"))
    return write_parquet(found.unionByName(found.select(F.col("family").alias("row"), "family").distinct()), f"{run}/family")


def _search(percent: int):
    """Groups of partners in each family of a task."""

    @gives_back
    def search(members: pa.Table) -> pa.Table:
        members = members.sort_by([("family", "ascending"), ("row", "ascending")])
        rows, family = members["row"].to_numpy(), members["family"].to_numpy()
        sizes, sets = members["n_shingles"].to_numpy(), [np.frombuffer(x.as_py(), "<u8") for x in members["shingles"]]
        cuts = [0, *(np.flatnonzero(family[1:] != family[:-1]) + 1).tolist(), len(rows)]
        found = [a + linked_groups(sets[a:b], sizes[a:b], percent) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"row": rows, "linked": rows[np.concatenate(found)]})

    return search


def _links(members: DataFrame, percent: int, run: str) -> DataFrame:
    """Pairs (row, linked) that connect all partners.  ``members`` has families and sets."""
    spark = members.sparkSession
    held = F.octet_length("shingles")
    parts = members.groupBy("family").agg(F.ceil(F.sum(held) / FAMILY_BYTES).alias("parts"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                (members.agg(F.sum(held)).first()[0] or 0) // FAMILY_BYTES + 1)
    dealt = members.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    small = dealt.filter("parts = 1").withColumn("task", F.array(F.pmod(F.xxhash64("family"), F.lit(tasks))))
    large = (dealt.filter("parts > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .filter("other != part")
             .withColumn("task", F.array("family", F.least("part", "other"), F.greatest("part", "other"))))
    found = small.unionByName(large, allowMissingColumns=True).select("task", "family", "row", "n_shingles", "shingles")
    found = write_parquet(found.groupBy("task").applyInArrow(_search(percent), "row long, linked long")
                          .filter("row != linked"), f"{run}/links")
    if parts.filter("parts > 1").isEmpty():
        return found
    return connected(found, f"{run}/parts").toDF("row", "linked")


def find_similar(documents: DataFrame, key: str, text: str, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of word n-grams overlap by ``percent`` of their union,
    directly or through others.

    Returns key, n_shingles (size of the set), component (smallest key of the group),
    kept (true for one row of each group, one with the smallest key) and ``content``, a hash of
    the text that tells apart rows with equal keys.  Texts without words are alone in
    their group, repeated rows are documents like any other, and null keys come after all
    others.  An empty table gives an empty result.
    """
    run = new_run_dir(documents.sparkSession, "jaccard_join")
    rows = documents.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("content")).alias("key"),
                            F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    blocks = token_blocks.cut_blocks(rows, {"key": kind, "row": "bigint"}, "text", f"{run}/blocks")
    size = token_blocks.text_size(blocks)
    bits = token_blocks.enough_bits(size, SPARE_BITS)

    def questions(block: Block, _: dict) -> Iterator[Question]:
        found = shingles(block, words)[1]
        yield Question.of(1, bits, found, [np.ones(len(found), bool)])

    asked = token_blocks.ask(blocks, [], questions, size)
    marked = write_parquet(
        blocks.select("block", F.lit(0).cast("long").alias("level"), "words", "key", "row")
        .unionByName(token_blocks.total(asked, 1, {1: bits}, size), allowMissingColumns=True).groupBy("block")
        .applyInArrow(_candidates(words, percent, bits), f"row long, key {kind}, n_shingles long, same binary, "
                                                         "shingles binary, starts array<long>"), f"{run}/marked")
    # Of equal sets only one looks for partners.
    open_ = marked.filter("same IS NOT NULL")
    smallest = F.min(F.struct(F.col("key.key").isNull(), "key.key", "row")).alias("smallest")
    equal = write_parquet(open_.groupBy("same").agg(F.min("row").alias("first"), smallest), f"{run}/equal")
    single = open_.join(equal.select(F.col("first").alias("row")), "row", "left_semi")
    members = single.select("row", "n_shingles", "shingles").join(_families(single, run), "row")
    links = _links(members, percent, run)
    groups = equal.join(links.withColumnRenamed("row", "first"), "first", "left").select(
        "same", "smallest", F.coalesce("linked", "first").alias("group"))
    of_group = groups.groupBy("group").agg(F.min("smallest").alias("smallest"))
    of_text = groups.select("same", "group").join(of_group, "group").select("same", "smallest")
    found = open_.select("row", "same").join(of_text, "same").select("row", "smallest")
    return marked.select("row", "key", "n_shingles").join(found, "row", "left").select(
        F.col("key.key").alias(key), "n_shingles",
        F.when(F.col("smallest").isNull(), F.col("key.key")).otherwise(F.col("smallest.key")).alias("component"),
        F.coalesce(F.col("smallest.row") == F.col("row"), F.lit(True)).alias("kept"), F.col("key.content").alias("content"))


def drop_similar(documents: DataFrame, key: str, text: str, words: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``documents`` without those that resemble one that stays."""
    found = find_similar(documents, key, text, words, percent)
    found = write_parquet(found.select(F.col(key).alias("key"), "content", "kept"),
                          f"{new_run_dir(documents.sparkSession, 'jaccard_join')}/verdicts")
    return chosen_rows(documents, found, key, F.xxhash64(text))
