import random

import pytest
from pyspark.sql import functions as F

from areastats.llm import mixing
from areastats.llm.flow import Network


def test_flow_takes_the_cheapest_way():
    network = Network()
    cheap, dear = network.connect("a", "b", 3, 1), network.connect("a", "b", 9, 5)
    network.connect("b", "c", 7)
    network.send("a", "c")
    assert (network.flow(cheap), network.flow(dear)) == (3, 4)


def test_flow_moves_earlier_choices():
    network = Network()
    for a, b, cost in (("s", "x", 0), ("s", "y", 0), ("x", "p", 1), ("x", "q", 2), ("y", "p", 1), ("p", "t", 0), ("q", "t", 0)):
        network.connect(a, b, 5, cost)
    network.send("s", "t")
    assert sum(network._edges[k + 1][1] for k in (10, 12)) == 10


def test_targets_stop_at_the_most_and_share_the_rest():
    assert mixing.targets({"a": 100, "b": 100}, {"a": 3, "b": 1}, 200, 3) == {"a": 150, "b": 50}
    found = mixing.targets({"a": 10, "b": 100, "c": 90}, {"a": 5, "b": 2, "c": 1}, 200, 3)
    assert found == pytest.approx({"a": 30, "b": 340 / 3, "c": 170 / 3})
    assert mixing.targets({}, {}, 0, 3) == {}


def mixed(rows, weigh=lambda names: [[5, 2, 1][k % 3] for k in range(len(names))]):
    return mixing.mix_sources(rows, "id", F.col("sources"), F.col("size"), weigh).collect()


def test_each_source_comes_near_its_target(spark):
    chance = random.Random(5)
    rows = spark.createDataFrame([(k, [chance.choice(["a", "b", "b", "b", None])], chance.choice([0, 1, 40, 300, None])) for k in range(900)],
                                 "id long, sources array<string>, size long")
    found, again = (sorted(mixed(x), key=lambda r: r.id) for x in (rows, rows.repartition(5)))
    assert len(found) == 900
    assert [(r.id, r.taken) for r in found] == [(r.id, r.taken) for r in again]
    for source in ("a", "b", None):
        own = [r for r in found if r.sources == [source]]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 300 / 2  # half of the largest document
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in own)


def test_overlapping_sources_share_their_documents(spark):
    rows = spark.createDataFrame([(k, ["a", "b"] if k < 50 else ["a"], 10) for k in range(100)],
                                 "id long, sources array<string>, size long")
    found = mixed(rows, lambda names: [1, 1])
    # Source b has only documents that a has too: they serve b, and the others serve a.
    assert sum(r.taken for r in found if r.id < 50) == sum(r.taken for r in found if r.id >= 50) == 500


def test_one_source_with_repeated_keys_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, ["a"], 10)] * 4 + [(None, ["a"], 5)], "id long, sources array<string>, size long")
    assert sum(r.taken for r in mixed(rows)) == 45
    assert mixed(rows.limit(0)) == []
