"""Each corpus operator applied to a whole table: jobs taking (spark, base_dir).

``base_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id, text) and
``labels.parquet`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import (
    bpe, exact_dedup, jaccard_join, language_model, lexical_search, main_text, mixing, page_layouts, quality, sharding, toxicity,
    url_rules,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
# A word is a run of characters other than space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 8
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
MIX_WEIGHTS = [5, 2, 1]


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/pages.parquet")


def tokenizer(spark: SparkSession, path: str | None = None) -> bpe.Tokenizer:
    """The vocabulary at ``path``, or the byte-level one in the folder TOKENIZER_DIR names."""
    return bpe.Tokenizer(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (UTF-8).  A null text counts as empty.
    """
    coder = tokenizer(spark)
    coded = _documents(spark, base_dir).select(
        "doc_id", coder.decode(coder.encode(F.col("text")), keep_ids=True).alias("coded"))
    return coded.select(
        "doc_id", bpe.count_tokens(F.col("coded.ids")).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards with equal row counts.

    Columns: doc_id, size (bytes of the text and one), text_crc32, law (``rows``: counts
    differ by one at most), shard, slot, grown_shard (null: shards of this law are dealt
    anew when one is added).
    """
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the address of each page is allowed or blocked, and by which rule.

    Columns: page_id, host, path, rule, verdict.
    """
    pages = _pages(spark, base_dir).select("page_id", "url")
    judged = url_rules.judge_urls(pages, "url", url_rules.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def mix_weights(sources: list) -> list[int]:
    """Weights 5, 2, 1 in turn for sources in code-point order."""
    return [MIX_WEIGHTS[k % len(MIX_WEIGHTS)] for k in range(len(sources))]


def mixed_documents(documents: DataFrame) -> DataFrame:
    """How many words of each document a mix of all sources takes (see ``mixing``)."""
    words = F.regexp_count("text", F.lit(WORD))
    return mixing.mix_sources(documents, "doc_id", F.array("source"), words, mix_weights)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from each document, repeats counted.

    Columns: doc_id, size (words), source_size, target (words due to its source), taken.
    """
    return mixed_documents(_documents(spark, base_dir)).select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays.

    Columns: doc_id, keep_id (largest doc_id with this text), group_size, kept, text_sha256.
    """
    found = exact_dedup.find_copies(_documents(spark, base_dir), "doc_id", "text")
    return found.select(F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document's text and whether it passes the quality rules.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept.
    """
    return _documents(spark, base_dir).select("doc_id", quality.judge(F.col("text")).alias("v")).select("doc_id", "v.*")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, without navigation, adverts, comments and the like.

    Columns: page_id, url, text (empty if there is none), n_chars.
    """
    model = main_text.MainTextModel.train(page_layouts.example_pages())
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return pages.select("page_id", "url", main_text.extract_main_text(F.col("html"), model).alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a trigram model of the corpus.

    One document in seven, chosen by a hash of its id, is held out of the training;
    another seventh teaches the mixture weights.  Columns: doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score.
    """
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return language_model.score_texts(_documents(spark, base_dir), "doc_id", "text", part == 2, part == 3, order=3)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles.

    Columns: doc_id, n_shingles, component_id (smallest doc_id of the group), kept.
    """
    return jaccard_join.find_similar(_documents(spark, base_dir), "doc_id", "text").select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), "kept")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the terms they share.

    Columns: item_id, rank, doc_id, score.
    """
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return lexical_search.rank_documents(_documents(spark, base_dir), items, "doc_id", "text", "item_id", "text").select(
        F.col("item").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned from labelled documents.

    One document in three, chosen by a hash of its id, teaches nothing and can test the
    scores.  Columns: doc_id, held_out, score, predicted (1 from a score of 0.7 on).
    """
    documents = _documents(spark, base_dir).select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    labels = toxicity.some_labels(spark.read.parquet(f"{base_dir}/labels.parquet").filter(~held_out), "doc_id", "toxic")
    model = toxicity.learn(documents.join(labels, "doc_id"), "text", "toxic")
    return documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))
