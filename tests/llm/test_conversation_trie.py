import random

import pytest

from areastats.llm import conversation_trie
from tests.llm import brute


def rolled_up(spark, conversations):
    """The same rows as ``brute.openings``, from turns in any order with gaps in their numbers."""
    rows = [(key, 7 * at, role, text, "x") for key, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv long, turn long, role string, text string, node string")
    everyone = spark.createDataFrame([(key,) for key in conversations], "conv long")
    nodes, endings = conversation_trie.build_trie(turns, "conv", "turn", "role", "text", everyone)
    digests = {tuple(r.node): r.digest for r in conversation_trie.list_digests(endings).collect()}
    return sorted(((r.first_conv, r.depth, r.parent_conv, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                    digests.get(tuple(r.node), brute.sha256(""))) for r in nodes.collect()), key=str)


@pytest.fixture
def conversations():
    """Made-up chats with few different turns, so many begin alike."""
    chance = random.Random(11)
    said = [("user", "hello there"), ("user", "hello"), ("bot", "yes we can"), ("", ""), ("user", "")]
    found = {key: chance.choices(said, k=chance.choice([0, 1, 2, 3, 5, 9])) for key in range(80)}
    found[200] = [("user", f"turn {k}") for k in range(70)]
    found[201] = found[200][:40] + [("bot", "other end")]
    return found | {key: found[200][:33] for key in range(300, 320)}


def test_totals_equal_a_plain_version(spark, conversations):
    assert rolled_up(spark, conversations) == brute.openings(conversations)


def test_low_bands_and_short_runs_change_nothing(spark, conversations, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BAND", 3)
    monkeypatch.setattr(conversation_trie, "RUN", 20)
    assert rolled_up(spark, conversations) == brute.openings(conversations)


def test_nulls_repeats_and_empty_tables(spark):
    schema = "conv long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 2, "user", "a b"), (1, 2, "user", "a b"), (2, 0, "", ""), (None, 0, "", "")]
    nodes, endings = conversation_trie.build_trie(spark.createDataFrame(rows, schema), "conv", "turn", "role", "text")
    assert sorted((r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect()) == [
        (0, 3, 1, 1, 0), (1, 3, 1, 1, 0), (2, 1, 1, 1, 0), (3, 1, 0, 1, 0)]
    assert endings.count() == 3
    nodes, endings = conversation_trie.build_trie(spark.createDataFrame([], schema), "conv", "turn", "role", "text")
    assert nodes.count() == endings.count() == conversation_trie.list_digests(endings).count() == 0
