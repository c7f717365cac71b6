from collections import defaultdict

from areastats.llm import sharding


def deal(rows, shards=8, seed=0):
    found = defaultdict(list)
    for row in sharding.shard_rows(rows, "id", shards, seed).collect():
        found[row.shard].append(row.slot)
    return found


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    for size in (0, 1, 7, 64, 65, 1001):
        found = deal(spark.range(size))
        counts = [len(found[k]) for k in range(8)]
        assert sum(counts) == size and max(counts) - min(counts) <= 1
        assert all(sorted(slots) == list(range(len(slots))) for slots in found.values())


def test_same_places_for_any_partitioning_and_others_for_another_seed(spark):
    rows = spark.range(500)
    first, again, other = (sharding.shard_rows(x, "id", 8, seed).orderBy("id").collect()
                           for x, seed in ((rows.repartition(7), 0), (rows.coalesce(1), 0), (rows, 1)))
    assert first == again != other


def test_neighbours_are_spread(spark):
    found = sharding.shard_rows(spark.range(800), "id", 8).orderBy("id").collect()
    assert 60 < sum(a.shard == b.shard for a, b in zip(found, found[1:])) < 140


def test_nulls_repeated_rows_and_clashing_names(spark):
    rows = spark.createDataFrame([(None, "a", 9)] * 5 + [(1, None, 9)] * 6 + [(1, "b", 9)] * 3,
                                 "id long, number string, slot int")
    found = sharding.shard_rows(rows, "id", 3).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(k % 3, k // 3) for k in sorted(range(14), key=lambda k: (k % 3, k))]
    assert sum(r.number is None for r in found) == 6
