from areastats.llm.token_totals import TokenTotals, deleted, inserted, revised
from areastats.session import new_run_dir

COUNTS = "source string, lang string, tokenizer string, n_tokens long, other int"


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_totals_follow_changes_and_repeated_batches_change_nothing(spark):
    path = new_run_dir(spark, "token_totals_test")
    totals = TokenTotals(spark, path)
    assert rows(totals.totals()) == []
    first = spark.createDataFrame([("a", "en", "v1", 5, 0), ("a", "en", "v1", 7, 0), (None, "en", "v1", None, 0), ("b", None, "v1", 2, 0)], COUNTS)
    assert totals.commit("one", inserted(first))
    assert not totals.commit("one", inserted(first))
    assert rows(totals.totals()) == sorted([("a", "en", "v1", 2, 12), (None, "en", "v1", 1, 0), ("b", None, "v1", 1, 2)], key=str)

    before, after = first.filter("n_tokens = 7"), spark.createDataFrame([("a", "en", "v2", 6, 0)], COUNTS)
    changes = revised(before, after).unionByName(deleted(first.filter("source = 'b'")))
    again = TokenTotals(spark, path)
    assert again.commit("two", changes)
    assert not totals.commit("two", changes)
    assert rows(totals.totals()) == sorted([("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 6), (None, "en", "v1", 1, 0)], key=str)


def test_a_batch_without_changes(spark):
    totals = TokenTotals(spark, new_run_dir(spark, "token_totals_test"))
    assert totals.commit("none", inserted(spark.createDataFrame([], COUNTS)))
    assert rows(totals.totals()) == []
