"""Ranked search for many items in whole documents, without an index of the documents.

One automaton holds the terms of all items, each between two boundaries, and runs over
every text once.  It reports how often each term occurs there; the scores follow from
these counts and from how many documents have each term.  Every task keeps only the best
documents of each item.

A term is a run of ASCII letters and digits and of any characters beyond ASCII, with A-Z
in lower case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.token_blocks import small_batches
from areastats.session import new_run_dir
from areastats.sources.files import write_parquet

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Terms of one automaton; items with more text than that are searched in several passes.
PASS_BYTES = 4_000_000
# Scores that a task holds at once: documents times items.
SCORES_AT_ONCE = 4_000_000
# Weight of a document's length against the average one, in hundredths.
LENGTH_PERCENT = 90
SPACE = ord(" ")


def _byte_table() -> np.ndarray:
    """Each byte of a UTF-8 text as itself, in lower case, or as a space between terms."""
    table = np.full(256, SPACE, np.uint8)
    for byte in range(256):
        if byte >= 128 or chr(byte).isalnum():
            table[byte] = ord(chr(byte).lower()) if byte < 128 else byte
    return table


def _terms_of(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item, term``: the distinct terms of each item."""
    found = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(TERM), F.lit(0))
    return items.select(F.col(key).alias("item"), F.explode(found).alias("term")).distinct()


def _scan(terms: list[str]):
    """Turn batches (key, text) into (key, size, terms, times): the number of terms of each
    text and how often it has each of the searched ones."""
    table = _byte_table()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
        automaton.make_automaton()
        number_of = itemgetter(1)
        for batch in batches:
            texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
            bounds = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
            body = table[np.frombuffer(b"".join(texts.to_pylist()), np.uint8)]
            begins = body != SPACE
            begins[1:] &= body[:-1] == SPACE
            starts = bounds[:-1][bounds[:-1] < len(body)]
            begins[starts] = body[starts] != SPACE
            sizes = np.diff(np.append(0, np.cumsum(begins))[bounds])
            found = [np.fromiter(map(number_of, automaton.iter(f" {body[a:b].tobytes().decode('latin-1')} ")), np.int64)
                     for a, b in zip(bounds[:-1], bounds[1:])]
            document = np.repeat(np.arange(len(found)), [len(x) for x in found])
            cells, times = np.unique(document * len(terms) + np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(found) + 1) * len(terms)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array((cells % len(terms)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(times))], ["key", "size", "terms", "times"])

    return scan


def _best(pairs: list[tuple[int, int]], items: int, weights: np.ndarray, documents: int, total_size: int, top: int):
    """Turn scanned batches into ``item, key, score`` of the best documents of a task.
    ``pairs`` lists (term, item), sorted."""
    terms, wanted_by = (np.array(x, np.int64) for x in zip(*pairs))
    first = np.searchsorted(terms, np.arange(len(weights) + 1))

    def scores(size: np.ndarray, ends: np.ndarray, held: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Scores of a few documents for all items."""
        document = np.repeat(np.arange(len(size)), np.diff(ends))
        length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * size * documents) // total_size
        worth = weights[held] * ((1_000_000_000 * times) // (1000 * times + 8 * length[document]))
        fans = first[held + 1] - first[held]
        skip = np.repeat(first[held] - np.append(0, np.cumsum(fans)[:-1]), fans)
        cell = np.repeat(document * items, fans) + wanted_by[np.arange(len(skip)) + skip]
        worth = np.repeat(worth, fans)
        # Two halves, as sums of floating-point numbers are exact only up to 53 bits.
        high, low = (np.bincount(cell, x, len(size) * items).astype(np.int64) for x in (worth >> 24, worth & 0xFFFFFF))
        return ((high << 24) + low).reshape(len(size), items)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, least, step = None, np.zeros(items, np.int64), max(1, SCORES_AT_ONCE // items)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ends = np.append(0, np.cumsum(pc.list_value_length(part["terms"]).to_numpy()))
                found = scores(part["size"].to_numpy(), ends, part["terms"].flatten().to_numpy().astype(np.int64),
                               part["times"].flatten().to_numpy())
                row, item = np.nonzero((found > 0) & (found >= least))
                new = pa.table({"item": item, "key": part["key"].take(pa.array(row)), "score": found[row, item]})
                held = pa.concat_tables([held, new]) if held else new
                held = held.sort_by([("item", "ascending"), ("score", "descending"), ("key", "ascending")])
                item = held["item"].to_numpy()
                rank = np.arange(len(item)) - np.searchsorted(item, item)
                held = held.filter(pa.array(rank < top))
                full = rank == top - 1
                least[item[full]] = held["score"].to_numpy()[rank[rank < top] == top - 1]
        if held:
            yield from held.combine_chunks().to_batches()

    return best


def rank_documents(documents: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str,
                   top: int = 10) -> DataFrame:
    """The ``top`` best documents of every item: item, rank (from 1), key and score.

    A term that df of N documents have weighs floor(1000 ln((2N + 2) / (2 df + 1))); its
    part of the score grows with its occurrences, less so in long documents.  Documents
    without any term count nowhere.  Equal scores stand by ascending key, a null key last.

    Null and empty texts have no terms, and items without terms have no documents.  Rows
    that repeat an item's key add their terms to it.  Repeated documents are ranked one by one.
    """
    spark = documents.sparkSession
    run = new_run_dir(spark, "lexical_search")
    wanted = write_parquet(_terms_of(items, item_key, item_text), f"{run}/terms")
    size = wanted.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    found = []
    for number in range(passes):
        part = wanted.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).collect()
        terms, keys = sorted({row.term for row in part}), list({row.item: None for row in part})
        if not terms:
            continue
        with small_batches(spark):
            scanned = write_parquet(texts.mapInArrow(_scan(terms), f"key {kind}, size long, terms array<int>, times array<long>")
                                    .filter("size > 0"), f"{run}/scanned-{number}")
        counted = scanned.agg(F.count("*"), F.sum("size")).first()
        having = dict(scanned.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * counted[0] + 2) / (2 * having.get(k, 0) + 1)))
                            for k in range(len(terms))], np.int64)
        term_number, item_number = ({x: k for k, x in enumerate(names)} for names in (terms, keys))
        pairs = sorted((term_number[t], item_number[i]) for i, t in part)
        best = scanned.mapInArrow(_best(pairs, len(keys), weights, counted[0], counted[1] or 1, top),
                                  f"item long, key {kind}, score long")
        names = spark.createDataFrame(list(enumerate(keys)), f"item long, name {wanted.schema['item'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        found.append(ranked.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "rank", "key", "score"))
    if not found:
        return wanted.select("item", F.lit(0).alias("rank"), F.lit(None).cast(kind).alias("key"), F.lit(0).cast("long").alias("score")).limit(0)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
