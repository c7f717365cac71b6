import numpy as np
import pytest

from areastats.llm import exact_dedup, hashlists
from tests.llm import brute


@pytest.mark.parametrize("values", [[], [0], [5, 6, 7], [2**40, 2**47 + 3], list(range(0, 10**6, 977))])
def test_coded_lists_come_back(values):
    found = hashlists.unpack(hashlists.pack(np.array(values, np.uint64)))
    assert found.tolist() == values
    assert hashlists.length(hashlists.pack(np.array(values, np.uint64))) == len(values)


def test_coded_lists_are_near_the_least_size():
    values = np.sort(np.random.default_rng(1).integers(0, 2**48, 10_000, np.uint64))
    assert 8 * len(hashlists.pack(values)) / len(values) < 48 - np.log2(10_000) + 2


def test_groups_equal_brute_force(spark, texts):
    rows = list(enumerate(texts))
    found = exact_dedup.find_copies(spark.createDataFrame(rows, "id long, text string").repartition(5), "id", "text").collect()
    assert sorted((r.key, r.keep, r.group_size) for r in found) == brute.copies(rows)
    assert all(r.kept == (r.key == r.keep) for r in found)
    assert {r.key: bytes(r.digest).hex() for r in found} == {k: brute.sha256(x or "") for k, x in rows}


def test_one_row_of_each_text_stays_with_its_columns(spark):
    rows = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "y"), (2, "b", None), (None, "b", "z"), (None, None, "n"), (3, "", "e"), (3, "c", "c")],
        "key long, text string, digest string")
    kept = exact_dedup.drop_copies(rows, "key", "text")
    assert kept.columns == rows.columns
    found = [(r.key, r.text or "") for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, "a"), (2, "b"), (3, ""), (3, "c")], key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "key long, text string")
    assert exact_dedup.find_copies(empty, "key", "text").collect() == []
    assert exact_dedup.drop_copies(empty, "key", "text").collect() == []
