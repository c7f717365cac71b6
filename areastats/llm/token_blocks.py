"""Words of documents in blocks, and counts of word sequences over the whole corpus.

A block holds the words of some megabytes of consecutive documents as numbers.  To learn
how often its sequences occur in the corpus, a block hashes them, sorts the hashes and
sends them in compressed lists to the owners of the hash ranges.  An owner adds up what
all blocks sent and answers each block in the order of its list.  Every block sends a
sequence once, however often it has it, so frequent ones don't gather in one place.

Words are runs of characters other than space and the control characters 9 to 13, with
A-Z in lower case.  A null text counts as empty and has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import hashlists
from areastats.llm.memory import gives_back
from areastats.sources.files import write_parquet

# Text of one block, and text whose sequences one owner should add up.
BLOCK_BYTES = 6_000_000
OWNER_BYTES = 12_000_000
LEAST_OWNER_BITS = 5
# Of a billion distinct words, fewer than one in 200,000 share such a hash.
WORD_BITS = 48
MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values (one to one)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that end at each place, the first ``length`` - 1
    places left out."""
    size = max(len(hashes) - length + 1, 0)
    found = np.zeros(size, np.uint64)
    for k in range(length):
        found *= MIX
        found += hashes[k:k + size]
        found = scramble(found)
    return found


def distinct_values(values: np.ndarray) -> np.ndarray:
    """Sorted values, each once.  Sorting takes a fraction of the time that ``numpy.unique``
    needs for millions of hashes, most of them different."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


@dataclass
class Block:
    """Consecutive documents: number of words of each, the words as indexes into
    ``hashes``, the hash of each distinct word."""

    lengths: np.ndarray
    words: np.ndarray
    hashes: np.ndarray

    @staticmethod
    def read(texts: pa.Array) -> Block:
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
        words = lists.flatten()
        filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
        before = np.append(0, np.cumsum(filled))
        offsets = lists.offsets.to_numpy()
        coded = words.filter(pa.array(filled)).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
        return Block(np.diff(before[offsets - offsets[0]]), coded.indices.to_numpy().astype(np.int32),
                     cut(pd.util.hash_array(distinct, categorize=False), WORD_BITS))

    def pack(self) -> bytes:
        # Bytes of equal weight stand together, which compresses better.
        words = self.words.astype("<i4").view(np.uint8).reshape(-1, 4).T
        hashes = self.hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BITS // 8]
        parts = [self.lengths.astype("<i8").tobytes(), words.tobytes(), hashes.tobytes()]
        sizes = np.array([len(x) for x in parts], "<i8").tobytes()
        return zstandard.ZstdCompressor(level=3).compress(sizes + b"".join(parts))

    @staticmethod
    def unpack(packed: bytes) -> Block:
        data = zstandard.ZstdDecompressor().decompress(packed)
        a, b, _ = np.frombuffer(data, "<i8", 3)
        words = np.frombuffer(data[24 + a:24 + a + b], np.uint8).reshape(4, -1)
        hashes = np.frombuffer(data[24 + a + b:], np.uint8).reshape(-1, WORD_BITS // 8)
        hashes = np.pad(hashes, ((0, 0), (0, 8 - WORD_BITS // 8)))
        return Block(np.frombuffer(data[24:24 + a], "<i8"), np.ascontiguousarray(words.T).view("<i4").ravel(),
                     hashes.view("<u8").ravel())


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in one byte each, those from 255 on in full after them, compressed."""
    return zstandard.ZstdCompressor(level=1).compress(
        np.array([len(counts)], "<u8").tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes()
        + counts[counts >= 255].astype("<u8").tobytes())


def unpack_counts(packed: bytes) -> np.ndarray:
    packed = zstandard.ZstdDecompressor().decompress(packed)
    end = 8 + int(np.frombuffer(packed, "<u8", 1)[0])
    counts = np.frombuffer(packed[8:end], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(packed[end:], "<u8")
    return counts


@dataclass(frozen=True)
class Question:
    """Sorted distinct hashes of a block and, for each fold of the corpus, how often the
    block itself has them.  ``level`` keeps sequences of different kinds apart, and only
    the lowest ``bits`` of a hash count."""

    level: int
    bits: int
    hashes: np.ndarray
    counts: list[np.ndarray]

    @staticmethod
    def of(level: int, bits: int, hashes: np.ndarray, folds: list[np.ndarray]) -> Question:
        """The question for a block with ``hashes`` at its places; ``folds`` mark those
        that count."""
        hashes = cut(hashes, bits)
        distinct, counts = distinct_values(hashes), []
        for fold in folds:
            found, times = np.unique(hashes[fold], return_counts=True)
            counts.append(np.zeros(len(distinct), np.int64))
            counts[-1][np.searchsorted(distinct, found)] = times
        return Question(level, bits, distinct, counts)


def cut(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes & np.uint64((1 << bits) - 1)


def enough_bits(text_bytes: int, spare: int) -> int:
    """Bits of a hash with which fewer than one in 2 ** ``spare`` sequences share theirs
    with another one, at four bytes for each word."""
    return min(64, max(text_bytes // 4, 1 << LEAST_OWNER_BITS).bit_length() + spare)


def cut_blocks(documents: DataFrame, columns: dict[str, str], text: str, folder: str,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut ``documents`` into blocks and store them in ``folder``: one row for each block with
    its name, its packed ``words``, the bytes of its texts and the listed columns (name to
    type) as arrays."""
    def row(held: list[pa.RecordBatch], size: int, number: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        arrays = [table[c].combine_chunks() for c in columns]
        return pa.RecordBatch.from_arrays([
            pa.array([f"{TaskContext.get().partitionId()}-{number}"]), pa.array([size]),
            pa.array([Block.read(table[text].combine_chunks()).pack()], pa.binary()),
            *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in arrays]], ["block", "bytes", "words", *columns])

    @gives_back
    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                done = ends[start - 1] if start else 0
                stop = min(int(np.searchsorted(ends, done + block_bytes - size, "right")) + 1, batch.num_rows)
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - done)
                start = stop
                if size >= block_bytes:
                    yield row(held, size, number)
                    held, size, number = [], 0, number + 1
        if held:
            yield row(held, size, number)

    fields = "".join(f", {name} array<{kind}>" for name, kind in columns.items())
    with small_batches(documents.sparkSession):
        return write_parquet(documents.select(*columns, text).mapInArrow(
            cut_up, f"block string, bytes long, words binary{fields}"), folder)


def text_size(blocks: DataFrame) -> int:
    """Bytes of all texts."""
    return blocks.agg(F.sum("bytes")).first()[0] or 0


def _owner_bits(text_bytes: int) -> int:
    return max(LEAST_OWNER_BITS, (text_bytes // OWNER_BYTES).bit_length())


def ask(blocks: DataFrame, columns: list[str], questions: Callable[[Block, dict[str, np.ndarray]], Iterator[Question]],
        text_bytes: int) -> DataFrame:
    """The questions of all blocks, in rows for the owners.  ``questions`` gets a block and the
    listed columns."""
    owner_bits = _owner_bits(text_bytes)

    @gives_back
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                own = {c: batch[c][k].values.to_numpy(zero_copy_only=False) for c in columns}
                for q in questions(Block.unpack(batch["words"][k].as_py()), own):
                    shift = q.bits - owner_bits
                    owners, starts = np.unique(q.hashes >> np.uint64(shift), return_index=True)
                    stops = np.append(starts[1:], len(q.hashes))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch["block"][k].as_py()] * len(owners), pa.string()),
                        pa.array([q.level] * len(owners), pa.int64()), pa.array(owners.astype(np.int64)),
                        pa.array([hashlists.pack(q.hashes[a:b], int(o) << shift) for a, b, o in zip(starts, stops, owners)], pa.binary()),
                        pa.array([pack_counts(np.concatenate([c[a:b] for c in q.counts])) for a, b in zip(starts, stops)], pa.binary())],
                        ["block", "level", "owner", "hashes", "counts"])

    return blocks.select("block", "words", *columns).mapInArrow(
        rows, "block string, level long, owner long, hashes binary, counts binary")


def total(asked: DataFrame, folds: int, bits: dict[int, int], text_bytes: int) -> DataFrame:
    """Answers of the owners: for each row sent to them the counts of the whole corpus, then
    those of each fold but the first, for the sequences that the block has in that fold
    (0 for others, which it doesn't need).  ``distinct`` and ``occurrences`` sum up to the number of sequences of a
    level that some fold has, and to how often."""
    owner_bits = _owner_bits(text_bytes)

    @gives_back
    def answer(sent: pa.Table) -> pa.Table:
        start = sent["owner"][0].as_py() << (bits[sent["level"][0].as_py()] - owner_bits)
        lists = [hashlists.unpack(x.as_py(), start) for x in sent["hashes"]]
        ends = np.cumsum([len(x) for x in lists])[:-1]
        values = distinct_values(np.concatenate(lists))
        at = np.concatenate([np.searchsorted(values, x) for x in lists])
        own = [unpack_counts(x.as_py()).reshape(folds, -1) for x in sent["counts"]]
        sums = [np.bincount(at, weights=np.concatenate([x[k] for x in own]), minlength=len(values)).astype(np.int64)
                for k in range(folds)]
        everywhere, rest = sum(sums), [0] * (len(lists) - 1)
        asked_for = [np.concatenate([x[k] for x in own]) > 0 for k in range(folds)]
        back = [np.split(everywhere[at], ends), *[np.split(sums[k][at] * asked_for[k], ends) for k in range(1, folds)]]
        return pa.table({
            "block": sent["block"], "level": sent["level"], "owner": sent["owner"],
            "counts": pa.array([pack_counts(np.concatenate(x)) for x in zip(*back)], pa.binary()),
            "distinct": pa.array([int((everywhere > 0).sum()), *rest], pa.int64()),
            "occurrences": pa.array([int(everywhere.sum()), *rest], pa.int64())})

    return (asked.groupBy("level", "owner")
            .applyInArrow(answer, "block string, level long, owner long, counts binary, distinct long, occurrences long"))


def gathered(answers: pa.Table, level: int, folds: int) -> list[np.ndarray]:
    """Counts of one level for a block, as ``total`` gives them, in the order of its question."""
    mine = answers.filter(pc.equal(answers["level"], level)).sort_by("owner")["counts"]
    parts = [unpack_counts(x.as_py()).reshape(folds, -1) for x in mine]
    return [np.concatenate([x[k] for x in parts]) if parts else np.zeros(0, np.int64) for k in range(folds)]


@contextmanager
def small_batches(spark: SparkSession, size: int = BLOCK_BYTES) -> Iterator[None]:
    """While this holds, a written table sends its rows to Python in batches of about
    ``size`` bytes; the session's own limit suits short rows."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)
