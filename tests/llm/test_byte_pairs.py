import hashlib
import os
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from areastats.llm import bpe, jobs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def coders():
    with open(PATH, encoding="utf-8") as file:
        return bpe.BytePairCoder(file.read()), Library.from_file(PATH)


def test_ids_and_text_equal_the_library(coders, texts):
    own, library = coders
    for text in [x or "" for x in texts] + ["  don't   stop\n\n\n ", "Donaudampfschifffahrtsgesellschaft" * 3, "\u0301e\u0301", "aaaaaaaaaaaaaaaaaaa"]:
        ids = library.encode(text, add_special_tokens=False).ids
        found = own.encode(text)
        assert found == struct.pack(f"<{len(ids)}I", *ids), text[:50]
        assert own.decode(found) == library.decode(ids, skip_special_tokens=False)


def test_cut_characters_decode_as_in_the_library(coders):
    own, library = coders
    ids = library.encode("\U0001f680 \u4e2d\u9f98", add_special_tokens=False).ids
    for start in range(len(ids)):
        for stop in range(start, len(ids) + 1):
            packed = struct.pack(f"<{stop - start}I", *ids[start:stop])
            assert own.decode(packed) == library.decode(ids[start:stop], skip_special_tokens=False)


def test_columns_round_trip(spark, texts):
    coder = bpe.Tokenizer(spark, PATH)
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string").repartition(3)
    found = rows.select("text", coder.encode(F.col("text")).alias("ids")).select(
        "text", "ids", coder.decode(F.col("ids")).alias("again"), bpe.count_tokens(F.col("ids")).alias("count")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.again == (row.text or "") and len(row.ids) == 4 * row["count"]
    assert hashlib.sha256(found[0].ids).digest()


def test_the_round_trip_encodes_each_text_once(spark, tmp_path, capsys):
    rows = [(1, "one two"), (1, "one two"), (None, "odd \ufffd\n"), (3, None), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.token_round_trip(spark, str(tmp_path))
    found.explain()
    assert capsys.readouterr().out.count("encode(text") == 1
    library = Library.from_file(PATH)

    def digests(text):
        ids = library.encode(text, add_special_tokens=False).ids
        return len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((key, *digests(text or ""))) for key, text in rows)


def test_ids_can_be_kept_beside_their_text(spark):
    coder = bpe.Tokenizer(spark, PATH)
    ids = spark.createDataFrame([("a b",), (None,)], "text string").select(coder.encode(F.col("text")).alias("ids"))
    rows = ids.union(spark.createDataFrame([(None,)], "ids binary")).select("ids", coder.decode(F.col("ids")).alias("text"),
                                                                          coder.decode(F.col("ids"), keep_ids=True).alias("both"))
    found = rows.collect()
    assert [r.text for r in found] == ["a b", "", ""] and all(tuple(r.both) == (r.ids, r.text) for r in found)


def test_empty_table(spark):
    coder = bpe.Tokenizer(spark, PATH)
    assert spark.createDataFrame([], "text string").select(coder.encode(F.col("text"))).collect() == []


def test_only_words_that_come_again_are_remembered():
    with open(PATH, encoding="utf-8") as file:
        coder = bpe.BytePairCoder(file.read())
    once = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300))
    ids = coder.encode(once)
    assert len(coder._words) < 5  # a few share a mark
    assert coder.encode(once) == ids and len(coder._words) == 300
    assert coder.encode(once) == ids
