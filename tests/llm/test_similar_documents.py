import random

import numpy as np

from areastats.llm import jaccard_join, token_blocks
from areastats.llm.prefix_tree import linked_groups
from tests.llm import brute


def test_tree_finds_the_groups_of_brute_force():
    chance = random.Random(2)
    for _ in range(60):
        base = [sorted(chance.sample(range(60), chance.randint(1, 25))) for _ in range(4)]
        sets = [sorted(set(chance.choice(base)) ^ set(chance.sample(range(70), chance.randint(0, 3)))) or [1] for _ in range(30)]
        sizes = np.array([len(x) + chance.randint(0, 1) for x in sets])
        root = list(range(30))
        for a in range(30):
            for b in range(a):
                both = len(set(sets[a]) & set(sets[b]))
                if 100 * both >= 75 * (sizes[a] + sizes[b] - both):
                    old, new = root[a], root[b]
                    root = [new if x == old else x for x in root]
        found = linked_groups([np.array(x, np.uint64) for x in sets], sizes, 75).tolist()
        assert len(set(zip(found, root))) == len(set(found)) == len(set(root))


def similar(spark, rows, parts=5):
    found = jaccard_join.find_similar(spark.createDataFrame(rows, "id long, text string").repartition(parts), "id", "text")
    return found.collect()


def test_groups_equal_brute_force(spark, texts):
    rows = list(enumerate(texts))
    found = similar(spark, rows)
    assert sorted((r.id, r.n_shingles, r.component) for r in found) == brute.similar(rows)
    assert all(r.kept == (r.id == r.component) for r in found)


def test_large_families_and_small_blocks_change_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FAMILY_BYTES", 20_000)
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 3_000)
    rows = list(enumerate(texts))
    assert sorted((r.id, r.n_shingles, r.component) for r in similar(spark, rows)) == brute.similar(rows)


def test_exactly_three_quarters_is_enough(spark):
    words = [f"w{k}" for k in range(40)]
    # 16 shingles against 12 of them, and against 11 of them.
    rows = [(1, " ".join(words[:20])), (2, " ".join(words[:16])), (3, " ".join(words[20:40])), (4, " ".join(words[20:35]))]
    assert {r.id: r.component for r in similar(spark, rows)} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_one_row_of_each_group_stays_with_its_columns(spark):
    long = " ".join(f"w{k}" for k in range(50))
    rows = spark.createDataFrame([(2, long, "a"), (1, long + " x", "b"), (1, long + " x", "b"), (None, long, "c"), (5, None, "d"), (6, None, "e")],
                                 "key long, text string, content string")
    kept = jaccard_join.drop_similar(rows, "key", "text")
    assert kept.columns == rows.columns
    assert sorted((r.key, r.content) for r in kept.collect()) == [(1, "b"), (5, "d"), (6, "e")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id long, text string")
    assert jaccard_join.find_similar(empty, "id", "text").collect() == []
    assert jaccard_join.drop_similar(empty, "id", "text").collect() == []
