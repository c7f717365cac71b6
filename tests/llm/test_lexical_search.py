import pytest

from areastats.llm import jobs, lexical_search
from tests.llm import brute


def search(spark, documents, items, top=3):
    docs = spark.createDataFrame([(k, x, 1.5) for k, x in documents], "key long, text string, size double").repartition(3)
    wanted = spark.createDataFrame(items, "name long, text string")
    return sorted(map(tuple, lexical_search.rank_documents(docs, wanted, "key", "text", "name", "text", top).collect()))


@pytest.fixture
def items(texts):
    return [(k, text) for k, text in enumerate(texts) if k % 9 == 0] + [(990, None), (991, ""), (992, " .. "), (993, "Zz9 emoji A")]


def test_ranks_equal_a_plain_search(spark, texts, items):
    documents = list(enumerate(texts))
    assert search(spark, documents, items) == brute.ranked(documents, items, 3)


def test_several_passes_and_small_blocks_change_nothing(spark, texts, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 300)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 50)
    documents = list(enumerate(texts))
    assert search(spark, documents, items) == brute.ranked(documents, items, 3)


def test_terms_end_at_ascii_signs_only(spark):
    documents = [(1, "café-au-lait"), (2, "cafe au lait"), (3, "État"), (4, "état"), (5, "x_y"), (6, None), (7, "")]
    items = [(1, "CAFé"), (2, "état"), (3, "Y")]
    assert [row[:3] for row in search(spark, documents, items)] == [(1, 1, 1), (2, 1, 4), (3, 1, 5)]


def test_equal_scores_stand_by_key_and_repeated_rows_count(spark):
    documents = [(5, "same words"), (4, "same words"), (None, "same words"), (4, "same words"), (9, "other")]
    found = search(spark, documents, [(1, "words")], 4)
    assert [row[2] for row in found] == [4, 4, 5, None]
    assert len({row[3] for row in found}) == 1


def test_no_documents_or_no_items(spark, items):
    assert search(spark, [], items) == []
    assert search(spark, [(1, "a")], []) == []
    assert search(spark, [(1, "a")], [(1, None)]) == []


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_benchmark_matches(spark, data_root, size):
    import pandas as pd
    read = [pd.read_parquet(f"{data_root}/{size}/{name}.parquet")[[key, "text"]] for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    documents, items = ([(int(k), text) for k, text in table.itertuples(index=False)] for table in read)
    assert sorted(map(tuple, jobs.benchmark_matches(spark, f"{data_root}/{size}").collect())) == brute.ranked(documents, items, 10)
