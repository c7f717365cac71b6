"""Byte-level byte-pair encoding and decoding.

Merging pairs one after another is not needed to find the tokens of a text.  The
encoding of every prefix of a word ends in exactly one token, so one pass over the
word settles them all: an automaton lists the vocabulary tokens that end at each
byte, and the right one is the token that merging would leave standing next to the
last token of the prefix before it.  Following those last tokens backwards from the
end of the word gives the ids.

Null texts count as empty; empty texts have no tokens and decode to an empty text.
"""

from __future__ import annotations

import json
import re
import threading
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from areastats.llm.memory import give_back

# How byte-level vocabularies split a text before merging, and the same for ASCII texts, where
# the standard library is faster.
WORDS = r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ASCII_WORDS = r" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
# What a worker remembers saves time and changes no result.  Words are limited by their
# estimated size, the entry's own included; longer words are never kept, nor are those that
# come up for the first time.  Both tables of marks have a power of two of places.
REMEMBERED_BYTES = 45_000_000
ENTRY_BYTES = 200
LONGEST_REMEMBERED = 50
WORD_MARKS = 1 << 21
PAIR_MARKS = 1 << 19
PAIR_PLACE = PAIR_MARKS - 1
# Workers also serve other queries, so a coder that rests for so long gives up its memory.
REST_SECONDS = 3.0
NEVER = 1 << 62


def _bytes_by_character() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself where it
    prints, otherwise the next free character from 256 on."""
    table, free = {}, 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte <= 255:
            table[chr(byte)] = byte
        else:
            table[chr(free)] = byte
            free += 1
    return table


class BytePairCoder:
    """Encoder and decoder for one vocabulary, given as the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        byte_of = _bytes_by_character()
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self._merge_rank[pair] = rank
            self._made_of.setdefault(vocabulary[left + right], (*pair, rank))
        self._automaton = ahocorasick.Automaton()
        for i, token in self.token_bytes.items():
            self._automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self._automaton.make_automaton()
        self._special = {}
        for token in spec.get("added_tokens") or []:
            if token["lstrip"] or token["rstrip"] or token["single_word"]:
                raise ValueError(f"added token {token['content']!r} takes its surroundings with it")
            self._special[token["content"]] = array("I", [token["id"]]).tobytes()
            self.token_bytes[token["id"]] = token["content"].encode()
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = (regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
                                 if longest_first else None)
        self._split, self._split_ascii = regex.compile(WORDS).findall, re.compile(ASCII_WORDS).findall
        self._width = 1 + max(self.token_bytes)
        # Whether tokens stay apart, after left token * width + right token; a new pair takes the
        # place of an older one.
        self._pairs = array("q", [-1]) * PAIR_MARKS
        self._met = bytearray(WORD_MARKS)  # by hash
        # Words seen of late and before; those not seen again are forgotten with the older half.
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stand at one edge of a token while it is being merged, each
        with the rank of the merge that takes it in."""
        parts, taken_in = [], NEVER
        while True:
            parts.append((token, taken_in))
            if token not in self._made_of:
                return parts
            taken_in = self._made_of[token][2]
            token = self._made_of[token][side]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.  They would grow
        together if a merge over their border came up while both of its parts still
        stand there; of two equal merges the one further left goes first."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self._merge_rank.get((a, b), NEVER)
                if rank < a_until and rank <= b_until and rank != NEVER:
                    return False
        return True

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian unsigned 32-bit integers."""
        text = word if word.isascii() else word.encode().decode("latin-1")
        # Last token of the prefix that ends at each byte, times the width, and its length.
        last, lengths = [0] * len(text), [0] * len(text)
        pairs, width, settled = self._pairs, self._width, -1
        for end, (token, length) in self._automaton.iter(text):
            if end == settled:
                continue
            if length <= end:
                pair = last[end - length] + token
                known = pairs[pair & PAIR_PLACE]
                if known >> 1 != pair:
                    known = pairs[pair & PAIR_PLACE] = pair << 1 | self._stay_apart(*divmod(pair, width))
                if not known & 1:
                    continue
            last[end] = token * width
            lengths[end] = length
            settled = end
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at] // width)
            at -= lengths[at]
        ids.reverse()
        return array("I", ids).tobytes()

    def _new_word(self, word: str) -> bytes:
        """Ids of a word that wasn't seen of late, to be remembered if it is short."""
        ids = self._words.get(word) or self._older.get(word)
        if ids is None:
            ids = self._encode_word(word)
        if len(word) <= LONGEST_REMEMBERED:
            mark = hash(word) & WORD_MARKS - 1
            if not self._met[mark]:
                self._met[mark] = 1
                return ids
            self._words[word] = ids
            self._held += ENTRY_BYTES + len(word) + len(ids)
            if self._held > REMEMBERED_BYTES / 2:
                self._older, self._words, self._held = self._words, {}, 0
                self._met = bytearray(WORD_MARKS)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        parts = self._special_pattern.split(text) if self._special_pattern else [text]
        split, out = self._split_ascii if text.isascii() else self._split, []
        known, new = self._words.get, self._new_word
        for k, part in enumerate(parts):
            if k % 2:
                out.append(self._special[part])
                continue
            out += [known(word) or new(word) for word in split(part)]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of such ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")


_coders: dict[str, BytePairCoder] = {}
_rest: list[threading.Timer] = []


def _forget() -> None:
    _coders.clear()
    give_back()


@contextmanager
def _coder(definition: str) -> Iterator[BytePairCoder]:
    """The worker's coder for a vocabulary.  Building it takes a moment, so it stays for the next
    batch or task, but not for longer than it rests."""
    while _rest:
        _rest.pop().cancel()
    if definition not in _coders:
        _coders[definition] = BytePairCoder(definition)
    try:
        yield _coders[definition]
    finally:
        timer = threading.Timer(REST_SECONDS, _forget)
        timer.daemon = True
        _rest.append(timer)
        timer.start()


class Tokenizer:
    """Column functions for one vocabulary.

    ``path`` names a tokenizer file in JSON form on the machine that builds the query;
    its text (a few MB at most) is broadcast, so executors need no copy.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            shipped = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            with _coder(shipped.value) as coder:
                return pa.array((coder.encode(x.as_py() or "") for x in texts), pa.binary(), size=len(texts))

        def texts_of(ids: pa.Array) -> pa.Array:
            with _coder(shipped.value) as coder:
                return pa.array((coder.decode(x.as_py() or b"") for x in ids), pa.string(), size=len(ids))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return texts_of(ids)

        @F.arrow_udf("ids binary, text string")
        def decode_and_keep(ids: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays([ids, texts_of(ids)], ["ids", "text"])

        self._encode, self._decode, self._decode_and_keep = encode, decode, decode_and_keep

    def encode(self, text: Column) -> Column:
        """Token ids as binary: little-endian unsigned 32-bit integers, ready for
        ``numpy.frombuffer(ids, '<u4')``."""
        return self._encode(text)

    def decode(self, ids: Column, keep_ids: bool = False) -> Column:
        """Text of ids in the form that ``encode`` gives.

        With ``keep_ids``, a struct of the ids and their text.  Take both from there if the ids
        come straight from ``encode``: Spark encodes again for every other use of them."""
        return (self._decode_and_keep if keep_ids else self._decode)(ids)


def count_tokens(ids: Column) -> Column:
    """Number of tokens in encoded ids."""
    return (F.octet_length(ids) / 4).cast("long")
