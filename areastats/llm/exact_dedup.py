"""Exact copies by an exchange of compressed fingerprints.

1. Every block of documents sorts its 48-bit fingerprints and sends them, in Golomb
   code, to the owners of the hash ranges.
2. An owner sees which fingerprints more than one document has, and answers each block
   with a bitmap.
3. Only the documents marked there are shuffled with their texts and compared byte by
   byte.

Of equal texts the document with the largest key stays.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm import hashlists
from areastats.llm.selection import chosen_rows, sift
from areastats.session import new_run_dir
from areastats.sources.files import write_parquet

FINGERPRINT_BITS = 48
# Rows whose fingerprints a task sorts at once, and fingerprints that an owner should get.
BLOCK_ROWS = 500_000
OWNER_ROWS = 4_000_000
LEAST_OWNER_BITS = 5


def _send(owner_bits: int):
    """Turn batches (key, digest, row, fingerprint, part) into one row for each block and owner."""
    shift = np.uint64(FINGERPRINT_BITS - owner_bits)

    def messages(rows: pa.Table, number: int) -> pa.RecordBatch:
        prints = rows["fingerprint"].to_numpy().astype(np.uint64)
        order = np.argsort(prints, kind="stable")
        rows, prints = rows.take(pa.array(order)), prints[order]
        values, first, times = np.unique(prints, return_index=True, return_counts=True)
        owners, starts = np.unique(values >> shift, return_index=True)
        stops = np.append(starts[1:], len(values))
        bounds = np.append(first[starts], len(prints)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(bounds, rows[name].combine_chunks()) for name in ("key", "digest", "row")]
        return pa.RecordBatch.from_arrays([
            pa.array([f"{rows['part'][0].as_py()}-{number}"] * len(owners)), pa.array(owners.astype(np.int64)),
            pa.array([hashlists.pack(values[a:b], int(o) << int(shift)) for a, b, o in zip(starts, stops, owners)]),
            pa.array([times[a:b].astype("<u4").tobytes() for a, b in zip(starts, stops)]), *lists],
            ["block", "owner", "hashes", "times", "keys", "digests", "rows"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, number = [], 0, 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= BLOCK_ROWS:
                yield messages(pa.Table.from_batches(held), number)
                held, count, number = [], 0, number + 1
        if count:
            yield messages(pa.Table.from_batches(held), number)

    return send


def _answer(owner_bits: int):
    """For one owner: a bitmap for each block, set where a fingerprint occurs elsewhere too."""
    shift = FINGERPRINT_BITS - owner_bits

    def answer(messages: pa.Table) -> pa.Table:
        start = messages["owner"][0].as_py() << shift
        lists = [hashlists.unpack(x.as_py(), start) for x in messages["hashes"]]
        times = np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in messages["times"]])
        _, which = np.unique(np.concatenate(lists), return_inverse=True)
        shared = np.bincount(which, weights=times)[which] > 1
        parts = np.split(shared, np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({"block": messages["block"], "owner": messages["owner"],
                         "shared": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})

    return answer


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document again, marked if its fingerprint is shared."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            times = np.frombuffer(row["times"][0].as_py(), "<u4")
            bits = np.unpackbits(np.frombuffer(row["shared"][0].as_py(), np.uint8), count=len(times))
            yield pa.RecordBatch.from_arrays(
                [row["keys"].flatten(), row["digests"].flatten(), row["rows"].flatten(),
                 pa.array(np.repeat(bits, times).astype(bool))], ["key", "digest", "row", "suspect"])


def find_copies(documents: DataFrame, key: str, text: str) -> DataFrame:
    """For every row: key, keep (key of the document that stays), group_size, kept and the
    SHA-256 ``digest`` of its text.

    Rows that repeat a key and a text are copies as well; one of them is kept.  Keys may
    have any type that has an order, null included; an empty table gives an empty result.
    """
    run = new_run_dir(documents.sparkSession, "exact_dedup")
    content = F.coalesce(F.col(text), F.lit(""))
    prints = documents.select(
        F.col(key).alias("key"), F.unhex(F.sha2(content, 256)).alias("digest"),
        F.shiftrightunsigned(F.xxhash64(content), 64 - FINGERPRINT_BITS).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part"))
    owner_bits = max(LEAST_OWNER_BITS, (documents.count() // OWNER_ROWS).bit_length())
    kind = prints.schema["key"].dataType.simpleString()
    blocks = write_parquet(prints.mapInArrow(
        _send(owner_bits), f"block string, owner long, hashes binary, times binary, keys array<{kind}>, "
        "digests array<binary>, rows array<long>"), f"{run}/blocks")
    answers = (blocks.select("block", "owner", "hashes", "times").groupBy("owner")
               .applyInArrow(_answer(owner_bits), "block string, owner long, shared binary"))
    marked = write_parquet(
        blocks.select("block", "owner", "times", "keys", "digests", "rows").join(answers, ["block", "owner"])
        .mapInArrow(_spread, f"key {kind}, digest binary, row long, suspect boolean"), f"{run}/marked")
    suspects = marked.filter("suspect").select("key", "digest", "row")
    possible, _ = sift(documents.select(F.col(key).alias("key"), content.alias("text")), "key", suspects, "key")
    texts = possible.join(suspects.select(F.col("key").alias("suspect")).distinct(), F.expr("key <=> suspect"), "left_semi")
    # Grouping by the text itself compares all bytes; tasks send each text on once.
    groups = (texts.groupBy("text").agg(F.max("key").alias("keep"), F.count("*").alias("group_size"))
              .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep", "group_size"))
    # Of rows that repeat the largest key, the last one stays.
    last = suspects.groupBy("digest").agg(F.max(F.struct("key", "row")).alias("last"))
    found = suspects.join(groups.join(last, "digest"), "digest").select(
        "key", "keep", "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "digest")
    alone = marked.filter("NOT suspect").select(
        "key", F.col("key").alias("keep"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return alone.unionByName(found)


def drop_copies(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``documents`` that stay, with their columns."""
    found = find_copies(documents, key, text).filter("group_size > 1")
    found = write_parquet(found.select("key", F.col("digest").alias("content"), "kept"),
                          f"{new_run_dir(documents.sparkSession, 'exact_dedup')}/copies")
    return chosen_rows(documents, found, key, F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
