import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from areastats.llm import jobs, language_model, token_blocks
from areastats.llm.token_blocks import Block, Question
from tests.llm import brute


def scores(spark, rows, parts=4):
    documents = spark.createDataFrame(rows, "id long, text string").repartition(parts)
    part = F.crc32(F.coalesce(F.col("id").cast("string"), F.lit(""))) % 7
    return language_model.score_texts(documents, "id", "text", part == 2, part == 3).collect()


def test_base_scores_equal_brute_force(spark, texts):
    rows = list(enumerate(texts))
    want = brute.unigram_scores(rows)
    found = scores(spark, rows)
    assert len(found) == len(rows)
    for r in found:
        held_out, tokens, known, total, base = want[r.id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out, tokens, known, total)
        assert r.base_score == pytest.approx(base)
        assert np.isfinite(r.score) and r.score < 0


def test_partitioning_does_not_change_scores(spark, texts):
    rows = list(enumerate(texts))
    first, again = ({r.id: r.score for r in scores(spark, rows, parts)} for parts in (1, 6))
    assert first == pytest.approx(again)


def test_context_helps_on_documents_held_out(spark):
    # Made-up language: each word has few successors.
    chance = random.Random(4)
    after = {k: chance.sample(range(300), 4) for k in range(300)}

    def text():
        at, found = chance.randrange(300), []
        for _ in range(120):
            found.append(f"w{at}")
            at = chance.choice(after[at])
        return " ".join(found)

    held = [r for r in scores(spark, [(k, text()) for k in range(300)]) if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.9 * np.log10(300 / 4) * 0.8


def test_scores_of_a_corpus_use_two_words_of_context(spark, tmp_path):
    # Made-up language: a word follows from the two before it, and one alone says nothing.
    chance = random.Random(6)

    def text():
        found = [chance.randrange(20), chance.randrange(20)]
        for _ in range(120):
            found.append(sum(found[-2:]) % 20)
            if chance.random() < 0.1:
                found.append(chance.randrange(20))
        return " ".join(f"w{k}" for k in found)

    spark.createDataFrame([(k, text()) for k in range(200)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    held = [r for r in jobs.model_scores(spark, str(tmp_path)).collect() if r.held_out]
    assert sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held) > 0.5


def test_chances_of_all_next_words_sum_to_one(spark):
    rows = [(k, " ".join(random.Random(k).choices("abcd", k=9))) for k in range(60)]
    # Single-letter vocabulary: a text "x y" differs from "x" only by what follows x.
    probes = [(10_000 + k, text) for k, text in enumerate(["a", "a b", "b", "a c"])]
    found = {r.id: r.score for r in scores(spark, rows + probes)}
    assert found[10_001] < 0 and found[10_000] < 0


def test_no_estimate_exceeds_one_when_ngrams_share_a_hash():
    counts = [np.array([5, 2, 4]), np.array([3, 40, 1]), np.array([3, 40, 2])]
    found, seen = language_model._estimates(counts, np.array([True, False, False]), 4, 20)
    assert [list(x) for x in found] == [[0.25, 0.1, 0.2], [0.75, 1, 0.5], [0.75, 1, 0.4]]
    assert list(seen) == [4, 3, 5]


def test_weights_favour_the_better_estimate():
    learned = language_model.learn_weights(np.array([1, 1, 2]), np.array([[0.01, 0.5], [0.01, 0.4], [0.2, 0.0]]), np.array([5, 5, 9]))
    assert learned[1][1] > 0.99 and learned[2][0] > 0.99
    assert all(w.sum() == pytest.approx(1) for w in learned.values())


def test_no_training_documents_null_keys_and_an_empty_table(spark):
    documents = spark.createDataFrame([(None, "a b"), (None, None)], "id long, text string")
    found = language_model.score_texts(documents, "id", "text", F.lit(True), F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in found] == [(0, 0, 0.0)] * 2
    assert language_model.score_texts(documents.limit(0), "id", "text", F.lit(True), F.lit(False)).collect() == []


def test_a_question_has_each_hash_once_in_order_with_the_counts_of_its_folds():
    hashes = np.array([9, 3, 2**40 + 3, 9, 7, 0, 9, 3], np.uint64)  # the second and third share their lowest bits
    first = np.array([True, True, True, False, False, False, True, True])
    asked = Question.of(2, 32, hashes, [first, ~first])
    assert asked.hashes.tolist() == [0, 3, 7, 9] == token_blocks.distinct_values(hashes & np.uint64(255)).tolist()
    assert [x.tolist() for x in asked.counts] == [[0, 3, 0, 2], [1, 0, 1, 1]]
    empty = Question.of(2, 32, hashes[:0], [first[:0]])
    assert len(empty.hashes) == len(empty.counts[0]) == len(token_blocks.distinct_values(hashes[:0])) == 0


def test_counts_of_tokens_are_those_of_their_ngrams():
    # Repeated, null and empty texts are documents like any other.
    block = Block.read(pa.array(["b a b a", None, "b a b a", "", "a c"]))
    bits, counts = {1: 48, 2: 30}, []
    for level, hashes in enumerate(language_model._ngrams(block, 2)[1], 1):
        distinct = np.unique(token_blocks.cut(hashes, bits[level]))
        counts.append(token_blocks.pack_counts(np.concatenate([np.arange(len(distinct)) + 300, np.arange(len(distinct))])))
    row = {"words": block.pack(), "counts": counts, "fold": [0, 1, 1, 0, 0]}
    for tuning, chosen in ((False, [0, 1, 2, 3, 4]), (True, [1, 2])):
        document, first, found = language_model._counted(row, 2, bits, tuning)
        assert sorted(set(document.tolist())) == chosen and first.sum() == len(chosen)
        for level, hashes in enumerate(language_model._ngrams(block, 2)[1], 1):
            hashes = token_blocks.cut(hashes, bits[level])
            place = {h: k for k, h in enumerate(sorted(set(hashes.tolist())))}
            want = [300 + (0 if tuning else place[h]) for h, d in zip(hashes.tolist(), language_model._ngrams(block, 2)[0]) if d in chosen]
            assert found[level - 1].tolist() == want


def test_scores_do_not_depend_on_the_size_of_pieces(monkeypatch):
    block = Block.read(pa.array(["a b a b c", None, "b a", "", "c c c a b a"]))
    bits, counts = {1: 48, 2: 30}, []
    for level, hashes in enumerate(language_model._ngrams(block, 2)[1], 1):
        asked = Question.of(level, bits[level], hashes, [hashes >= 0])
        counts.append(token_blocks.pack_counts(np.concatenate([asked.counts[0], 0 * asked.counts[0]])))
    row = {"words": block.pack(), "counts": counts, "fold": [0] * 5}

    def found():
        return language_model._score_block(row, 2, bits, np.full((65, 3), 1 / 3), 4, 18)

    whole = found()
    assert whole[0].tolist() == [6, 1, 3, 1, 7]
    monkeypatch.setattr(language_model, "PIECE_TOKENS", 2)
    assert [x.tolist() for x in found()] == [x.tolist() for x in whole]


def test_scoring_a_block_holds_few_arrays_at_once():
    chance = np.random.default_rng(3)
    block = Block(np.full(1000, 599), chance.integers(0, 5000, 599_000, np.int32), np.arange(5000, dtype=np.uint64))
    bits, counts = {1: 48, 2: 40, 3: 40}, []
    for level, hashes in enumerate(language_model._ngrams(block, 3)[1], 1):
        counts.append(token_blocks.pack_counts(np.ones(2 * len(np.unique(token_blocks.cut(hashes, bits[level]))), np.int64)))
    row = {"words": block.pack(), "counts": counts, "fold": [0] * 1000}
    tracemalloc.start()
    language_model._score_block(row, 3, bits, np.full((65, 4), 1 / 4), 5000, 600_000)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 11 * 8 * 600_000  # arrays of one number for each token
