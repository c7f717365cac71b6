"""Scores of an n-gram language model with deleted interpolation.

The probability of a word after its context mixes maximum-likelihood estimates of all
orders with a uniform one.  The weights of the mix depend on how often the context was
seen.  They are learned by expectation-maximisation on a part of the training documents
whose own counts are deleted from the estimates meanwhile; the final estimates use all
training documents.

Counts cover every document.  Blocks of documents ask the owners of hash ranges for the
counts of their n-grams (see ``token_blocks``), then score their own texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.llm import token_blocks
from areastats.llm.memory import gives_back
from areastats.llm.token_blocks import Block, Question
from areastats.session import new_run_dir
from areastats.sources.files import write_parquet

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
# Bits beyond the number of n-grams: fewer than one in 4,000 share their hash.  Single
# words keep all bits of theirs.
SPARE_BITS = 12
# Expectation-maximisation sees probabilities rounded to a quarter of an octave.
STEPS_PER_OCTAVE = 4
UNSEEN = -1
ROUNDS = 60
KEPT, TUNING, HELD_OUT = 0, 1, 2
# Every block asks once for an n-gram that it has, so larger blocks send fewer of them.
BLOCK_BYTES = 12_000_000
FOLDS = 2
# Tokens of a block that are looked up or scored at once.
PIECE_TOKENS = 200_000


def _ngrams(block: Block, order: int) -> tuple[np.ndarray, Iterator[np.ndarray], np.ndarray]:
    """For every token (the words of each text, then one end): the number of its document,
    the hash of the n-gram of each order that ends there, and whether a text begins.
    Hashes are made when their order comes up, since those of a block are large."""
    sizes = block.lengths + order  # order - 1 starts before the words, one end after them
    ends = np.cumsum(sizes)
    hashes = np.full(int(ends[-1]) if len(ends) else 0, START, np.uint64)
    document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    place = np.arange(len(hashes)) - (ends - sizes)[document]
    token = place >= order - 1
    hashes[ends - 1] = END
    hashes[token & (place < sizes[document] - 1)] = block.hashes[block.words]
    levels = (token_blocks.sequence_hashes(hashes, length)[token[length - 1:]] if length > 1 else hashes[token]
              for length in range(1, order + 1))
    return document[token], levels, place[token] == order - 1


def _estimates(counts: list[np.ndarray], first: np.ndarray, texts: int, tokens: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Maximum-likelihood probability of every token by order, and how often its longest
    context was seen.  ``counts`` has the count of each token's n-gram by order.

    N-grams that share a hash share their count, so none counts more often than its context."""
    found, seen, own = [counts[0] / max(tokens, 1)], np.full(len(first), tokens), counts[0]
    for longer in counts[1:]:
        seen = np.where(first, texts, np.append(0, own[:-1]))
        own = np.minimum(longer, seen)
        found.append(own / np.maximum(seen, 1))
    return found, seen


def _bucket(seen: np.ndarray) -> np.ndarray:
    """Contexts by frequency: never seen, once, 2 to 3, 4 to 7 and so on."""
    return np.where(seen > 0, np.log2(np.maximum(seen, 1)).astype(np.int64) + 1, 0)


def _step(probability: np.ndarray) -> np.ndarray:
    """Logarithm of a probability in whole steps."""
    with np.errstate(divide="ignore"):
        steps = np.floor(-np.log2(probability) * STEPS_PER_OCTAVE)
    return np.where(probability > 0, steps, UNSEEN).astype(np.int64)


def _pack_kinds(bucket: np.ndarray, steps: Iterable[np.ndarray]) -> np.ndarray:
    """One number for a bucket and the steps of all orders, a byte for each.  Steps stay
    below 255, since counts have less than 64 bits."""
    packed = bucket
    for step in steps:
        packed = packed << 8 | step - UNSEEN
    return packed


def _unpack_kinds(packed: np.ndarray, order: int) -> np.ndarray:
    """A row for each number with the bucket and the step of each order."""
    kinds = packed[:, None] >> np.arange(8 * order, -1, -8) & 255
    kinds[:, 1:] += UNSEEN
    return kinds


def learn_weights(buckets: np.ndarray, probabilities: np.ndarray, times: np.ndarray) -> dict[int, np.ndarray]:
    """Weights of the mixed estimates for each bucket by expectation-maximisation.

    ``probabilities`` has a row for each kind of event and a column for each estimate,
    ``times`` says how often the event occurred.  The key -1 has the weights for buckets
    without events.
    """
    found = {}
    for bucket in [-1, *np.unique(buckets)]:
        mine = slice(None) if bucket == -1 else buckets == bucket
        p, n = probabilities[mine], times[mine].astype(float)
        weights = np.full(p.shape[1], 1 / p.shape[1])
        for _ in range(ROUNDS if n.sum() else 0):
            share = p * weights
            weights = (n[:, None] * share / share.sum(1, keepdims=True)).sum(0) / n.sum()
        found[int(bucket)] = weights
    return found


def _places(hashes: np.ndarray, chosen: np.ndarray | slice) -> np.ndarray:
    """Places of the chosen hashes in the sorted list of all distinct ones."""
    distinct, hashes = token_blocks.distinct_values(hashes), hashes[chosen]
    found = np.empty(len(hashes), np.int64)
    for start in range(0, len(hashes), PIECE_TOKENS):
        piece = hashes[start:start + PIECE_TOKENS]
        ascending = np.argsort(piece)  # searches for neighbours read the same part of the list
        found[start + ascending] = np.searchsorted(distinct, piece[ascending])
    return found


def _counted(row: dict, order: int, bits: dict[int, int], tuning: bool) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every token of a block: its document, whether a text begins there, and how often
    the training documents have its n-grams, by order.  With ``tuning``, only for tokens of
    tuning documents, and without the counts of those."""
    document, levels, first = _ngrams(Block.unpack(row["words"]), order)
    chosen = np.array(row["fold"])[document] == TUNING if tuning else slice(None)
    counts = []
    for level, packed in enumerate(row["counts"], 1):
        places = _places(token_blocks.cut(next(levels), bits[level]), chosen)
        every, own = token_blocks.unpack_counts(packed).reshape(FOLDS, -1)
        counts.append(every[places] - own[places] if tuning else every[places])
    return document[chosen], first[chosen], counts


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch[name][k].as_py() for name in ("words", "counts", "fold")} | {"key": batch["key"][k].values}


def _pieces(first: np.ndarray) -> Iterator[slice]:
    """Cut the tokens of a block into whole texts of about ``PIECE_TOKENS`` tokens together."""
    starts = np.flatnonzero(first)
    chosen = np.searchsorted(starts, np.arange(0, len(first), PIECE_TOKENS), "right") - 1
    bounds = np.append(np.unique(starts[chosen]), len(first))
    return map(slice, bounds[:-1], bounds[1:])


def _score_block(row: dict, order: int, bits: dict[int, int], weights: np.ndarray, known: int, tokens: int) -> list[np.ndarray]:
    """For every text of a block: its tokens, those seen in training, and both scores."""
    document, first, every = _counted(row, order, bits, tuning=False)
    texts, found = every[0][-1], []
    for piece in _pieces(first):  # the arrays of a whole block are large
        counts = [x[piece] for x in every]
        probabilities, seen = _estimates(counts, first[piece], texts, tokens)
        bucket = _bucket(seen)
        chance = weights[bucket, 0] / (known + 1)
        for k, p in enumerate(probabilities, 1):
            chance += weights[bucket, k] * p
        text = document[piece] - document[piece.start]
        found.append([np.bincount(text), np.bincount(text, counts[0] > 0).astype(np.int64),
                      np.bincount(text, np.log10((counts[0] + 1) / (tokens + known + 1))), np.bincount(text, np.log10(chance))])
    return [np.concatenate(x) for x in zip(*found)]


def score_texts(documents: DataFrame, key: str, text: str, held_out: Column, tuning: Column, order: int = 2) -> DataFrame:
    """Score every text with a model learned from the documents that are not held out.

    ``tuning`` marks the training documents that teach the mixture weights.  Returns key,
    held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (unigrams, one added to each count) and score, both as log10
    of the probability of the text.

    A null or empty text has only its end.  Null keys and repeated rows are documents like
    any other; without training documents every word is unknown.
    """
    run = new_run_dir(documents.sparkSession, "language_model")
    fold = F.when(F.coalesce(held_out, F.lit(False)), HELD_OUT).when(F.coalesce(tuning, F.lit(False)), TUNING).otherwise(KEPT)
    rows = documents.select(F.col(key).alias("key"), fold.alias("fold"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    blocks = token_blocks.cut_blocks(rows, {"key": kind, "fold": "int"}, "text", f"{run}/blocks", BLOCK_BYTES)
    size = token_blocks.text_size(blocks)
    bits = {1: token_blocks.WORD_BITS} | {level: token_blocks.enough_bits(size, SPARE_BITS) for level in range(2, order + 1)}

    def questions(block: Block, own: dict[str, np.ndarray]) -> Iterator[Question]:
        document, levels, _ = _ngrams(block, order)
        of = own["fold"][document]
        for level, hashes in enumerate(levels, 1):
            yield Question.of(level, bits[level], hashes, [of == KEPT, of == TUNING])

    @gives_back
    def join(group: pa.Table) -> pa.Table:
        counts = [token_blocks.pack_counts(np.concatenate(token_blocks.gathered(group, level, FOLDS)))
                  for level in range(1, order + 1)]
        words = pc.sum(pc.if_else(pc.equal(group["level"], 1), group["distinct"], 0))
        tokens = pc.sum(pc.if_else(pc.equal(group["level"], 1), group["occurrences"], 0))
        own = group.filter(pc.equal(group["level"], 0)).select(["words", "key", "fold"])
        return (own.append_column("counts", pa.array([counts], pa.list_(pa.binary())))
                .append_column("distinct", pa.array([words.as_py()], pa.int64()))
                .append_column("occurrences", pa.array([tokens.as_py()], pa.int64())))

    asked = token_blocks.ask(blocks, ["fold"], questions, size)
    answered = write_parquet(
        blocks.select("block", F.lit(0).cast("long").alias("level"), "words", "key", "fold")
        .unionByName(token_blocks.total(asked, FOLDS, bits, size), allowMissingColumns=True).groupBy("block")
        .applyInArrow(join, f"words binary, key array<{kind}>, fold array<int>, counts array<binary>, "
                            "distinct long, occurrences long"), f"{run}/answered")
    known, tokens = answered.agg(F.sum("distinct"), F.sum("occurrences")).first()
    known, tokens = known or 0, tokens or 0
    answered = answered.select("words", "key", "fold", "counts")

    @gives_back
    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, first, kept = _counted(row, order, bits, tuning=True)
            if not len(first):
                continue
            # The last token of a document is its end, which occurs once in each.
            probabilities, seen = _estimates(kept, first, kept[0][-1], tokens)
            kinds, times = np.unique(_pack_kinds(_bucket(seen), map(_step, probabilities)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(times)], ["kind", "times"])

    # Buckets and rounded probabilities bound the number of kinds, whatever the corpus.
    with token_blocks.small_batches(answered.sparkSession):
        seen = answered.mapInArrow(events, "kind long, times long").groupBy("kind").agg(F.sum("times").alias("times")).toArrow()
    kinds = _unpack_kinds(seen["kind"].to_numpy(), order)
    chances = np.where(kinds[:, 1:] == UNSEEN, 0, 2.0 ** (-(kinds[:, 1:] + 0.5) / STEPS_PER_OCTAVE))
    learned = learn_weights(kinds[:, 0], np.column_stack([np.full(len(kinds), 1 / (known + 1)), chances]),
                            seen["times"].to_numpy())
    weights = np.array([learned.get(bucket, learned[-1]) for bucket in range(65)])

    @gives_back
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            n_tokens, n_known, base, scored = _score_block(row, order, bits, weights, known, tokens)
            yield pa.RecordBatch.from_arrays([
                row["key"], pa.array(np.array(row["fold"]) == HELD_OUT), pa.array(n_tokens), pa.array(n_known),
                pa.array(np.full(len(n_tokens), tokens)), pa.array(base), pa.array(scored)],
                ["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scores = answered.mapInArrow(score, f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                        "base_score double, score double").withColumnRenamed("key", key)
    with token_blocks.small_batches(answered.sparkSession):  # one block at a time
        return write_parquet(scores, f"{run}/scores")
